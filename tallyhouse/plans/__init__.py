"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in SQL
have a matching constant with DuckDB reference SQL, and the tests compare the two results.
"""
