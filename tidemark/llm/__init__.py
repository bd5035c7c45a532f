"""Preparing text corpora and embeddings for language-model training.

Each module holds one operator that works on any DataFrame; ``jobs`` applies
them to a folder of tables. Nothing outside this package depends on it.
"""
