"""Corpus preparation for language-model training, as Spark jobs over a ``documents`` table.

Each module holds one operator that takes and returns DataFrames; ``queries`` applies
them to whole tables of a data folder. Nothing else in the library imports this package.
"""
