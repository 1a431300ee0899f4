"""Preparation of text corpora for language-model training, as Spark jobs.

Operators take a DataFrame of documents (``doc_id``, ``text`` and any further columns) and
return DataFrames; ``queries`` applies each of them to the tables of a folder.
"""
