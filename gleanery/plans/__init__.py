"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that publish output write it
to a scratch directory and return the published data, so the source tables are never modified.
The ``*_sql`` modules compute the same results in DuckDB SQL as an independent check.
"""
