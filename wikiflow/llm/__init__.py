"""Operators for preparing language-model training data at scale.

Each module holds one operator with a general interface over DataFrames, and
one function of ``(spark, tables_dir)`` that applies it to a folder of stored
tables (``documents``, ``embeddings``, ``labels``, ``benchmark``).
"""
