"""Runnable jobs: each takes a SparkSession and a directory of input tables, and returns its result.

Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide DuckDB SQL reference queries for the tests.
"""
