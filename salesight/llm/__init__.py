"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames; ``queries`` applies them to stored
tables. Documents are rows with an integer ``doc_id`` and a ``text``; nothing
else in the library imports this subpackage.
"""
