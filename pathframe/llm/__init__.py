"""Operators for preparing text and embeddings as model training data."""
