"""Operators that prepare text, pages and embeddings for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries`` applies them to a folder of tables.
"""
