"""Operators for preparing language-model training data: search, filtering,
deduplication, tokenization, packing, sharding and token files."""
