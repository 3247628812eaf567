"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``) or of embeddings, and beside it the query
that applies the operator to the tables of a folder.  A word is a run of
characters other than space and the controls U+0009 to U+000D everywhere.
"""
