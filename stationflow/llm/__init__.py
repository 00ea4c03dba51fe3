"""Preparing text corpora for language-model training: filtering, deduplication, mixing, tokenising."""
