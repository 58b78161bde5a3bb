"""Operators that prepare large text collections for language-model training.

Every module takes a DataFrame and returns one; the queries that apply them to whole
tables are in ``queries``.  Only this package uses these modules.
"""
