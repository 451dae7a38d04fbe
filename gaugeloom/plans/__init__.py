"""Predefined queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that wrap an entire job
run it in a new scratch directory and return its stored output. Each module has a matching ``*_sql``
module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
