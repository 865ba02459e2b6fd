"""Corpus preparation for language-model training: counting, deduplication, filtering, mixing, encoding."""
