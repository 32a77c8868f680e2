"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (a function from
DataFrame to DataFrame) and, below it, a query that applies the operator to a
whole table of a source folder.
"""
