"""Generic DataFrame operators: relational, constraints, writes, graphs, similarity."""
