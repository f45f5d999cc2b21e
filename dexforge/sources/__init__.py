"""Readers of raw feeds: Parquet with stored order, strict CSV, assets, id lists."""
