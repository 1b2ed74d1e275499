"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and a thin
``*_query`` function over a folder of Parquet tables. Operators read only the
columns they are told to read and return the document id with their own
columns, so further columns of a corpus never clash with theirs.
"""
