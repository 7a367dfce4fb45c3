"""Operators that prepare text for training language models.

Each module holds one operator over DataFrames: a table with ``doc_id`` and
``text`` goes in, a DataFrame comes out. ``queries`` applies the operators to the
tables of a data folder.
"""
