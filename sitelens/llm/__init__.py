"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages or
conversations; ``queries`` applies them to the stored tables. Nothing outside
this subpackage depends on it.
"""
