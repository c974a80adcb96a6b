"""Operators for preparing language-model training data: sharding, cleaning, de-duplication, scoring and packaging."""
