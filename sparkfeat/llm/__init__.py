"""Operators for preparing language-model training data: deduplication, filtering, scoring, encoding, packing, search."""
