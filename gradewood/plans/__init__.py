"""Predefined queries. Each takes a SparkSession and the input directory and returns a DataFrame.

Queries that write data also take a ``work_dir``. Reusing a ``work_dir`` resumes or overwrites the
previous run. If it is omitted, a new directory under ``spark.checkpoint.dir`` is used.

Each module has a matching ``*_sql`` module with DuckDB reference queries for the tests.
"""
