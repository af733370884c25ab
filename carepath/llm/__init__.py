"""Operators for preparing language-model training text: cleaning, deduplication, tokenising and scoring."""
