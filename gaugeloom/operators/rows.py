"""Small relational building blocks shared by all domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    After ``withColumns``, the optimizer inlines a column's expression into every filter on it, so a
    value would be parsed again for each predicate. A generator blocks that predicate pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(values)))


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value per key. Tied rows must be exact duplicates.

    Uses an aggregate rather than a window, so a hot key is reduced to one row per task before the shuffle.
    """
    latest_values = [
        F.max_by(name, order_by).alias(name)
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*latest_values).select(*rows.columns)


def get_top_k(rows: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``rank``. Each task emits at most ``k`` rows."""
    return (
        rows.orderBy(*order_by)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))
    )


def find_duplicate_keys(
    rows: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the keys that occur more than once, with ``n_rows`` and any ``extra_aggs``."""
    return (
        rows.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"), *extra_aggs)
        .filter(F.col("n_rows") > 1)
    )
