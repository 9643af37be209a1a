"""Operators that turn a corpus of documents into training data.

Every operator takes a DataFrame of documents (``doc_id``, ``text``, ``source``, ...)
and returns a DataFrame. The module ``queries`` applies each one to a folder of tables.
"""
