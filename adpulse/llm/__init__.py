"""Operators that prepare text collections for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any
other columns) and returns a DataFrame.  Columns that an operator does not
name never clash with its own: it selects what it reads.  A NULL text counts
as empty, and an empty table gives an empty result.
"""
