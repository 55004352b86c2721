"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a table of documents; ``queries`` applies
them to ``<tables_dir>/documents.parquet``.
"""
