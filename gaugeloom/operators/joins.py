"""Skew-resistant joins that keep tasks balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.scratch import Checkpoint, save, ensure_checkpointed
from gaugeloom.session import get_hot_key_threshold, get_shuffle_partitions

# Caps the broadcast list of salted keys. Any key past the cap holds under 1/10,000 of the rows.
_MOST_BROADCAST_KEYS = 10_000


@dataclass(frozen=True)
class Salting:
    """A salting plan that distributes a table's hot keys across tasks."""

    keys: tuple[str, ...]
    hot_keys: Checkpoint | None

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], *, every_hot_key: bool = False
    ) -> Salting:
        """Count the rows per key and allocate each hot key one salt per ``get_hot_key_threshold`` rows.

        Salting the hottest keys is enough to balance tasks; ``every_hot_key`` also bounds each group's size.
        """
        n_salts = F.ceil(F.count("*") / get_hot_key_threshold(df.sparkSession))
        hot_keys = (
            df.groupBy(*keys).agg(n_salts.alias("_salts")).filter(F.col("_salts") > 1)
        )
        checkpoint = save(
            hot_keys
            if every_hot_key
            else hot_keys.orderBy(F.desc("_salts")).limit(_MOST_BROADCAST_KEYS)
        )
        return cls(tuple(keys), checkpoint if checkpoint.count else None)

    @property
    def join_keys(self) -> list[str]:
        """The join keys for the salted and replicated sides, including the salt if there are hot keys."""
        return list(self.keys) if self.hot_keys is None else [*self.keys, "_salt"]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts by hashing its content, so task retries are deterministic."""
        return self._with_salt(df, _hash_salt("_salts", df))

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key."""
        return self._with_salt(lookup, _explode_salts("_salts"))

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if self.hot_keys is None:
            return df
        if self.hot_keys.count <= _MOST_BROADCAST_KEYS:
            joined = equi_join(
                df, F.broadcast(self.hot_keys.rows), self.keys, "left", nulls_match=True
            )
        else:
            salt_counts = self.hot_keys.select(*self.keys, _wanted="_salts")
            joined = attach(
                df, salt_counts, self.keys, "left", nulls_match=True
            ).withColumnRenamed("_wanted", "_salts")
        return joined.withColumn("_salt", salt).drop("_salts")


def attach(
    df: DataFrame,
    lookup: DataFrame | Checkpoint,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` with a ``lookup`` table that has one row, or a few, per key.

    The lookup's size is measured first. If it is under the session's broadcast threshold, ``df`` is not
    shuffled; otherwise both sides are, with hot keys salted. The salt is a hash of the row's content,
    so exact duplicates should be aggregated into counts before the join rather than passed through it.
    """
    lookup = ensure_checkpointed(lookup)
    if lookup.fits_broadcast:
        return equi_join(
            df, F.broadcast(lookup.rows), keys, how, nulls_match=nulls_match
        )
    salting = Salting.of(df, keys)
    left = salting.scatter(df)
    right = salting.replicate(lookup.rows)
    return equi_join(
        left, right.hint("merge"), salting.join_keys, how, nulls_match=nulls_match
    ).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    condition: Column | None = None,
    pair_cost: int = 1,
) -> DataFrame:
    """Run a many-to-many inner or semi join, splitting large keys into tiles. Both sides are read twice.

    The optional ``condition`` is evaluated inside the join, so pairs that fail it are never materialized.
    ``pair_cost`` is its cost per pair, measured in rows; tiles shrink by that factor. A semi join returns a
    left row once for each tile in which it has a match.
    """
    left, right, tile_keys = partition_by_tile(
        left,
        right,
        key,
        math.isqrt(get_hot_key_threshold(left.sparkSession) // pair_cost) or 1,
    )
    right_aliases = {name: f"_right_{name}" for name in tile_keys}
    join_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    joined = left.join(
        right.withColumnsRenamed(right_aliases).hint("merge"), join_conditions, how
    )
    return joined.drop("_row", "_column", *right_aliases.values())


def partition_by_tile(
    left: DataFrame, right: DataFrame, key: str, tile_size: int
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Repartition both sides by tile and return them with the tile key columns.

    Each key's cross product is split into tiles of about ``tile_size`` rows per side. The tiles go to
    different tasks, which balances the join work as well as the input.
    """
    spark = left.sparkSession
    # Tiles are hash partitioned, which only balances well with several tiles per task.
    max_splits = 4 * get_shuffle_partitions(spark)

    def count_splits(side_filter: Column) -> Column:
        return F.least(F.ceil(F.count_if(side_filter) / tile_size), F.lit(max_splits))

    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).union(
        right.select(key, F.lit(False))
    )
    grid_sizes = save(
        tagged_keys.groupBy(key)
        .agg(
            count_splits(F.col("_is_left")).alias("_down"),
            count_splits(~F.col("_is_left")).alias("_across"),
        )
        .filter(F.col("_down") * F.col("_across") > 1)
    )
    tile_keys = [key]
    if grid_sizes.count:
        tile_keys += ["_row", "_column"]

        def assign_tiles(
            df: DataFrame, tile_row: Column, tile_column: Column
        ) -> DataFrame:
            with_grid = attach(df, grid_sizes, [key], "left")
            return (
                with_grid.withColumn("_row", tile_row)
                .withColumn("_column", tile_column)
                .drop("_down", "_across")
            )

        left = assign_tiles(left, _hash_salt("_down", left), _explode_salts("_across"))
        right = assign_tiles(
            right, _explode_salts("_down"), _hash_salt("_across", right)
        )
    # Use a fixed partition count: AQE coalescing would size tasks by their input, which is far smaller than the work.
    left, right = (
        df.repartition(get_shuffle_partitions(spark), *tile_keys)
        for df in (left, right)
    )
    return left, right, tile_keys


def equi_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named ``keys``, keeping the left side's key columns."""
    if not nulls_match:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def _hash_salt(n_salts_col: str, df: DataFrame) -> Column:
    return F.when(F.col(n_salts_col).isNull(), 0).otherwise(
        F.pmod(F.xxhash64(*df.columns), F.col(n_salts_col))
    )


def _explode_salts(n_salts_col: str) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.coalesce(F.col(n_salts_col), F.lit(1)) - 1)
    )
