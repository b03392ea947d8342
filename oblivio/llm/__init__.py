"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents; ``queries`` applies them to a folder of
tables. Operators take the names of the columns they read, keep rows whose text is null or empty
with a stated result, and replace a column that already has the name of one they add.
"""
