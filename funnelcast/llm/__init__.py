"""Preparation of language-model training data: cleaning, deduplication, tokenising, packing."""
