"""Preparation of training data for language models: whole-corpus jobs over documents,
raw web pages and embedding vectors. Nothing else in the library imports this package."""
