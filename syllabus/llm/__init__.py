"""Preparation of language-model training data: filters, joins, search, mixing and packing."""
