"""Operators that prepare text corpora for training language models.

Every module holds one operator on a ``documents``-like DataFrame and a thin job that
applies it to a folder of corpus tables.  ``words`` and ``corpus`` hold what they share.
"""
