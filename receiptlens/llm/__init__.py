"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames and a ``*_job(spark, base_dir)``
that applies it to the tables stored as ``<base_dir>/<table>.parquet``. Nothing
outside this subpackage imports it.
"""
