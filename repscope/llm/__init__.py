"""Preparing text corpora for training language models: cleaning, filtering, deduplication and encoding."""
