"""Operators that turn a raw text corpus into language-model training data.

Every operator takes a DataFrame of documents and names the columns it reads,
so extra columns never clash. `queries` holds one job per operator over the
``documents`` table of a data folder.
"""
