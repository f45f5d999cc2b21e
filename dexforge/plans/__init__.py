"""Table loaders, the catalogue build, the overview and the analytical queries."""
