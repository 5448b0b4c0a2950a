"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Those that also write tables or models take
an optional ``output_dir``, which defaults to the application's scratch directory. Each ``*_sql`` module holds
DuckDB reference queries for the corresponding Spark module, and the tests compare their results.
"""
