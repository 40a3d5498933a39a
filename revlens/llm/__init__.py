"""Operators that prepare text corpora for training language models.

Nothing outside this subpackage imports it. Each module holds one operator on
DataFrames; ``jobs`` applies them to the tables of a folder.
"""
