"""Operators that prepare large text corpora for language-model training.

Each module holds one operator on DataFrames plus a small job that applies it
to the ``documents`` or ``pages`` table of a folder.
"""
