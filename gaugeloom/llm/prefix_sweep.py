"""A sort-merge range join between keys and their matching prefixes.

In sorted order, the keys that share a prefix form an interval, and any two such intervals are nested or
disjoint. A sweep line that pushes a prefix at the start of its interval and pops it at the end therefore has
exactly the current key's prefixes on its stack. The key space is range-partitioned into blocks of similar
size. Each prefix is replicated to every block it overlaps, so blocks can be swept independently, however
many keys a prefix covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeloom.scratch import save
from gaugeloom.session import get_shuffle_partitions

_BLOCKS_PER_PARTITION = 4
# Truncated positions sampled per block to estimate range boundaries. They affect load balance, never the result.
_SAMPLES_PER_BLOCK = 20
_BOUNDARY_LENGTH = 256
# Positions are hex-encoded keys. These suffixes sort before and after every hex digit, respectively.
_AT_KEY, _AFTER_EXTENSIONS = "!", "~"


def with_prefix_stack(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column to ``points`` with the ``frame`` of each prefix matching its ``key``, shortest first.

    Keys must be non-null, unique in ``prefixes`` and mostly unique in ``points``.
    """
    hex_key = F.hex(F.col("key").cast("binary"))
    points_checkpoint = save(points)
    prefixes_checkpoint = save(prefixes)
    keys = points_checkpoint.rows.select("key").union(
        prefixes_checkpoint.rows.select("key")
    )
    boundaries = _sample_range_boundaries(
        keys.select(hex_key.alias("position")),
        points_checkpoint.count + prefixes_checkpoint.count,
    )

    interval_start = hex_key
    interval_end = F.concat(hex_key, F.lit(_AFTER_EXTENSIONS))
    overlapping_blocks = F.explode(
        F.sequence(
            _find_block_index(interval_start, boundaries),
            _find_block_index(interval_end, boundaries),
        )
    )
    stack_ops = prefixes_checkpoint.rows.withColumn("block", overlapping_blocks).select(
        "block",
        "frame",
        F.stack(F.lit(2), interval_start, F.lit(1), interval_end, F.lit(-1)).alias(
            "position", "move"
        ),
    )
    events = save(
        stack_ops.withColumn("height", F.sum("move").over(_cumulative_window())),
        tallest=F.max("height"),
    )

    def get_frame_at(height: int) -> Column:
        is_push_at_height = (F.col("move") == 1) & (F.col("height") == height)
        return F.last(F.when(is_push_at_height, F.col("frame")), ignorenulls=True).over(
            _cumulative_window()
        )

    frames = F.array(
        *(get_frame_at(height + 1) for height in range(events.facts["tallest"] or 1))
    )
    height = F.zeroifnull(
        F.last("height", ignorenulls=True).over(_cumulative_window())
    ).cast("int")
    return (
        points_checkpoint.rows.withColumn("position", F.concat(hex_key, F.lit(_AT_KEY)))
        .withColumn("block", _find_block_index(F.col("position"), boundaries))
        .unionByName(events.rows, allowMissingColumns=True)
        .withColumn("stack", F.slice(frames, 1, height))
        .filter(F.col("move").isNull())
        .select(*points.columns, "stack")
    )


def _cumulative_window() -> WindowSpec:
    return (
        Window.partitionBy("block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _sample_range_boundaries(positions: DataFrame, n_positions: int) -> list[str]:
    sample_size = (
        _SAMPLES_PER_BLOCK
        * _BLOCKS_PER_PARTITION
        * get_shuffle_partitions(positions.sparkSession)
    )
    sample = positions.sample(min(1.0, sample_size / max(n_positions, 1)), seed=0)
    sampled_positions = sorted(
        row[0]
        for row in sample.select(F.substring("position", 1, _BOUNDARY_LENGTH)).collect()
    )
    return ["", *sampled_positions[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]]


def _find_block_index(position: Column, boundaries: list[str]) -> Column:
    """Return the index of the last boundary at or before ``position``, using binary search."""
    boundary_array = F.split(F.lit(",".join(boundaries)), ",")

    def advance(block: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, block + stride) <= position, block + stride
        ).otherwise(block)

    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)
