"""Corpus preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Each operator takes DataFrames and returns DataFrames or writes files. `jobs` runs them on a directory of tables.
"""
