"""Operators that prepare text, pages and vectors for training language models.

Each module holds one operator and works on any DataFrame with the columns it
names. ``jobs`` applies the operators to the tables of an input folder. Tasks
that run Python need this package on the executors (``--py-files`` or installed).
"""
