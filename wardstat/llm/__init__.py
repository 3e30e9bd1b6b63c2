"""Operators for preparing text corpora: filtering, deduplication, masking, mixing, scoring and search."""
