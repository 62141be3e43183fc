"""Preparation of text corpora for language models: filters, near-duplicates, token counts, search and packing."""
