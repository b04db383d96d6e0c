"""Operators for preparing text corpora and embeddings at scale."""
