"""Predefined queries: each takes a SparkSession and a directory of Parquet tables.

Queries that run jobs work on copies in a new directory under ``spark.checkpoint.dir`` and return
the data they wrote, so the input directory is never modified. The ``*_SQL`` constants are independent
reference implementations in DuckDB SQL; the tests compare the two.
"""
