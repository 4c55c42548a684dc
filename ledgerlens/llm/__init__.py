"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator on DataFrames of documents, pages, vectors or
conversations; ``queries`` applies them to the tables of a data folder.
"""
