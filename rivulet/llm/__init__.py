"""Operators that prepare text for training language models, each a DataFrame function.

Every module holds one operator and the query that applies it to the tables of a folder.
"""
