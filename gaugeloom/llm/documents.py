"""Helpers that add result columns to a document table while preserving its other columns.

Temporary columns get unique names that cannot collide with the input, and a result column replaces an input
column of the same name. Ids may be null or duplicated, so rows are identified by id and text together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from gaugeloom.llm.arrays import iter_batch_slices
from gaugeloom.scratch import Checkpoint
from gaugeloom.session import limit_arrow_batches

BlockFunction = Callable[[list[bytes]], Mapping[str, Any]]

_BATCH_BYTES = 4 << 20
# Texts are processed in blocks of this size so that the working arrays roughly fit in the CPU cache.
BLOCK_BYTES = 256 << 10


def annotate(
    docs: DataFrame, text_col: str, block_fn: BlockFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``, computed from the texts by ``block_fn``, without a shuffle.

    ``block_fn`` receives a block of whole texts as UTF-8 bytes, empty for nulls, and returns one array per column.
    """
    limit_arrow_batches(docs.sparkSession, _BATCH_BYTES)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @F.arrow_udf(schema)
    def annotate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = [text or b"" for text in batch.to_pylist()]
            for block in iter_batch_slices(
                [len(text) + 1 for text in texts], BLOCK_BYTES
            ):
                outputs = block_fn(texts[block])
                yield pa.StructArray.from_arrays(
                    [_to_arrow_array(outputs[f.name], f.type) for f in fields],
                    fields=fields,
                )

    result_col = temp_column_name()
    annotated = docs.withColumn(
        result_col, annotate_batches(F.col(text_col).cast("binary"))
    ).drop(*schema.names)
    # The generator blocks predicate pushdown, which could otherwise evaluate the UDF twice.
    return annotated.select("*", F.inline(F.array(result_col))).drop(result_col)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a row key from its ``id`` and a ``digest``. The key is never null and sorts by id, nulls first."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("digest")
    )


def join_lookup(
    df: DataFrame,
    key: Column,
    lookup: Checkpoint,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add columns by applying ``build_columns`` to the matched row (null if none)."""
    key_col = temp_column_name()
    match_col = temp_column_name()
    lookup_df = _apply_join_hint(
        lookup, F.struct(*lookup.rows.columns).alias(match_col)
    )
    # Project the join key first, so that text needed only to compute it is not shuffled.
    joined = df.withColumn(key_col, key).join(
        lookup_df, F.col(key_col) == F.col(match_col)["key"], "left"
    )
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )


def filter_by_key(
    df: DataFrame, key: Column, lookup: Checkpoint, *, keep: bool
) -> DataFrame:
    """Keep (semi join) or drop (anti join) the rows whose ``key`` is in ``lookup``."""
    match_col = temp_column_name()
    lookup_df = _apply_join_hint(lookup, F.col("key").alias(match_col))
    return df.join(
        lookup_df, key == F.col(match_col), "left_semi" if keep else "left_anti"
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid4().hex}"


def _apply_join_hint(lookup: Checkpoint, column: Column) -> DataFrame:
    """Broadcast a small lookup; otherwise hint a sort-merge join, whose skewed partitions AQE can split."""
    return lookup.rows.select(column).hint(
        "broadcast" if lookup.fits_broadcast else "merge"
    )


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
