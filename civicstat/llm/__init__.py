"""Operators for preparing text corpora: identification, filtering, duplicates, scoring and packing."""
