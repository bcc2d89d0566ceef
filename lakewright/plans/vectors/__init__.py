"""Corpus embedding, vector indexing and retrieval."""
