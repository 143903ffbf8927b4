"""Operators for preparing text corpora: cleaning, de-duplication, filtering and packing."""
