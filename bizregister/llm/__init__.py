"""Preparation of language-model training data: filters, deduplication, tokens, formats."""
