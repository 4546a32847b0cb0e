"""Operators for preparing text as training data: cleaning, deduplication, tokens and packing."""
