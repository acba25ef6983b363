"""Prepare a text corpus for language-model training: filter, deduplicate, tokenize and pack.

The operators take DataFrames with a bigint ``doc_id`` column and a ``text`` column. Other columns
pass through unchanged, unless an operator adds a column of the same name, which overwrites it.
"""
