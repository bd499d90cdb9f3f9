"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Output tables are written to a new
directory under ``spark.checkpoint.dir``. Queries that can be expressed in plain SQL have a DuckDB
reference query defined alongside them, and the tests compare the two results.
"""
