"""Predefined queries over a directory of the standard input tables.

Each query is a function ``(spark, data_dir) -> DataFrame``. Queries that write tables also take
``output``; if it is omitted, they write to a new directory under ``spark.checkpoint.dir``. Amounts are
summed as exact decimals and cast to double only in the result. The ``*_sql`` modules contain equivalent
DuckDB SQL queries, which the tests use as a reference.
"""
