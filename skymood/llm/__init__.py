"""Operators for preparing text corpora: quality, toxicity, near duplicates, tokens, packing and search."""
