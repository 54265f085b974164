"""Preparation of language-model training data: cleaning, matching and packing of texts."""
