"""Preparation of text corpora for language-model training.

Every module holds one operator on a table of documents (or of embeddings)
and the job that applies it to a folder of parquet tables.
"""
