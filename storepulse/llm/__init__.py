"""Preparation of text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the
query that applies it to the tables of a source folder. Nothing else in the
library imports this package.
"""
