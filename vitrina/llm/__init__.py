"""Operators for preparing text corpora: deduplication, filtering, classification and tokenization."""
