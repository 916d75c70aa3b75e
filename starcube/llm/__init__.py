"""Operators for preparing language-model training data.

Each module holds one operator with its own DataFrame interface, and the query that applies it to a
whole table of an extract folder. Nothing else in the library imports this subpackage.
"""
