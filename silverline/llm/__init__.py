"""Preparing text corpora for language-model training.

Each module holds one operator: a general function over a DataFrame of
documents, and a job ``(spark, tables_dir) -> DataFrame`` that applies it to
the ``documents`` (or ``embeddings``) table of a folder.
"""
