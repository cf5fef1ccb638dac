"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (DataFrames in,
DataFrames out) and the query that applies it to a folder of corpus tables.
"""
