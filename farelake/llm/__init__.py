"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames plus a thin job that applies it
to the tables of one folder. Nothing outside this subpackage imports it.
"""
