"""Operators for preparing language-model training text: filtering, deduplication, packing and search."""
