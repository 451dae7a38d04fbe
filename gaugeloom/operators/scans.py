"""Running aggregates (prefix scans) over a total order, without sending a whole key to one task.

A plain window puts each key, or the whole table if there is no key, into a single task. Here the rows
are range partitioned at quantiles into blocks of similar size. Each block is aggregated and given one
seed row holding the aggregate of all preceding blocks, and all blocks are then scanned in parallel.
Keys no larger than a block are not split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.operators.joins import equi_join
from gaugeloom.scratch import Checkpoint, ensure_checkpointed
from gaugeloom.session import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
# Rows sampled per block to estimate the boundaries, which affect load balancing but never the result.
_ROWS_PER_BOUNDARY = 1_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate whose partial results can be combined by the same function."""

    combine: Callable[[Column | str], Column]
    value: Column
    initial: int | None = None


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum of ``value`` over preceding rows, 0 if there are none."""
    return RunningAggregate(F.sum, value, 0)


def count_before(condition: Column | None = None) -> RunningAggregate:
    """Return a running count of preceding rows, optionally only those that match ``condition``."""
    return sum_before(F.lit(1) if condition is None else condition.cast("int"))


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum of ``value`` over preceding rows, null if there are none."""
    return RunningAggregate(F.max, value)


def with_running_aggregates(
    rows: DataFrame | Checkpoint,
    order_by: Column,
    *,
    keys: Sequence[str] = (),
    ties: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add ``aggregates`` to each row, computed over the preceding rows with the same ``keys``.

    ``order_by`` must be numeric, non-null and mostly distinct within a key; ``ties`` are the tie-breaker columns.
    """
    values = {name: agg.value for name, agg in aggregates.items()}
    with_blocks = _assign_blocks(ensure_checkpointed(rows), order_by, keys).withColumns(
        {**values, "_order": order_by}
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], *order_cols: str
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg.combine(name).over(window) for name, agg in aggregates.items()
        }

    block_summaries = (
        with_blocks.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(*(agg.combine(name).alias(name) for name, agg in aggregates.items()))
    )
    # A key has at most one summary per block. Seed rows have a null ``_order``, so they sort first.
    seed_rows = block_summaries.withColumns(aggregate_preceding(keys, "_block"))
    return (
        with_blocks.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_block"], "_order", *ties))
        .filter(F.col("_order").isNotNull())
        .withColumns(
            {
                name: F.coalesce(name, F.lit(agg.initial))
                for name, agg in aggregates.items()
            }
        )
        .drop("_block", "_order")
    )


def compute_quantile_boundaries(
    rows: DataFrame, n_rows: int, order_by: Column, n_blocks: int
) -> list[float]:
    """Return ascending ``order_by`` values that split ``n_rows`` rows into up to ``n_blocks`` blocks of similar size."""
    sample_fraction = min(1.0, _ROWS_PER_BOUNDARY * n_blocks / max(n_rows, 1))
    sampled = rows.select(order_by.cast("double").alias("place")).sample(
        sample_fraction, seed=0
    )
    probabilities = [block / n_blocks for block in range(1, n_blocks)]
    return (
        sorted(set(sampled.approxQuantile("place", probabilities, 0.1 / n_blocks)))
        if probabilities
        else []
    )


def with_quantile_block(
    rows: DataFrame, n_rows: int, order_by: Column, n_blocks: int, output_col: str
) -> DataFrame:
    """Add a block index, non-decreasing in ``order_by``, that splits ``n_rows`` rows into blocks of similar size.

    The boundaries are constants in the query plan, so a recomputed partition gets the same indices.
    """
    boundaries = compute_quantile_boundaries(rows, n_rows, order_by, n_blocks)
    if not boundaries:
        return rows.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="_place",
        outputCol="_bucket",
    )
    bucketed = bucketizer.transform(rows.withColumn("_place", order_by.cast("double")))
    return bucketed.withColumn(output_col, F.col("_bucket").cast("int")).drop(
        "_place", "_bucket"
    )


def _assign_blocks(
    checkpoint: Checkpoint, order_by: Column, keys: Sequence[str]
) -> DataFrame:
    """Add ``_block``, which is null for the keys that are not split."""
    n_blocks = _BLOCKS_PER_PARTITION * get_shuffle_partitions(
        checkpoint.rows.sparkSession
    )
    with_blocks = with_quantile_block(
        checkpoint.rows, checkpoint.count, order_by, n_blocks, "_block"
    )
    if not keys:
        return with_blocks
    is_large = (F.count("*") > checkpoint.count / n_blocks).alias("_is_large")
    # Fewer than ``n_blocks`` keys can be this large, which bounds the broadcast size.
    large_keys = F.broadcast(
        checkpoint.rows.groupBy(*keys).agg(is_large).filter("_is_large")
    )
    flagged = equi_join(with_blocks, large_keys, keys, "left", nulls_match=True)
    return flagged.withColumn(
        "_block", F.when(F.col("_is_large"), F.col("_block"))
    ).drop("_is_large")
