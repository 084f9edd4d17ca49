"""Preparation of text corpora and embeddings for language-model training.

Every operator takes and returns DataFrames.  Nothing else in the library
imports this subpackage.
"""
