"""Preparation of language-model training data: filters, deduplication, search, encoding, packing."""
