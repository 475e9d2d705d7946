"""Operators for preparing large language-model training data, and the named queries that apply them."""
