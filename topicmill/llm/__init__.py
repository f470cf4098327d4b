"""Preparation of language-model training data: filters, near-duplicate groups, search, mixing, encoding."""
