"""Readers: wiki dump files and the wiki tables stored as Parquet."""
