"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame of documents with an integer `doc_id`
and a string `text`. Nothing else in the library imports this package.
"""
