"""Preparing text corpora for language-model training: deduplication, filtering, cleaning and packing."""
