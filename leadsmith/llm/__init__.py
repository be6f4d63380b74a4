"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (or web pages, or
embeddings) as Spark jobs; :mod:`leadsmith.llm.queries` runs each over a
data folder.  Nothing else in the library imports this package.
"""
