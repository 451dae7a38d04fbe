"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated before the search. Two fingerprints within Hamming distance ``r`` match on
at least one of any ``r + 1`` disjoint sets of bits, so each is assigned to ``r + 1`` buckets, and every
matching pair shares a bucket. Oversized buckets are split recursively on the bits that vary within them.
Tasks search their buckets with a Gray-order index and emit one edge per matched fingerprint, not per pair.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.documents import (
    annotate,
    document_key,
    filter_by_key,
    temp_column_name,
)
from gaugeloom.llm.gray_index import GrayIndex
from gaugeloom.operators.graph.components import connected_components
from gaugeloom.operators.joins import attach
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup
from gaugeloom.session import get_hot_key_threshold, get_shuffle_partitions

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
# Small buckets are searched together, in batches of about this many fingerprints.
_ROWS_PER_SEARCH = 100_000


def with_fingerprints(
    docs: DataFrame, *, shingle_words: int = 3, text_col: str = "text"
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each full text.

    Text is split on ASCII whitespace, with A-Z lower-cased. A bit is set if it is set in the XXH64 hash of more
    than half the shingles, including duplicates. A text shorter than ``shingle_words`` is treated as one shingle.
    Null and blank texts have fingerprint zero.
    """

    def fingerprint_batch(texts: list[bytes]) -> dict[str, list[int]]:
        return {
            "fingerprint": [_compute_simhash(text, shingle_words) for text in texts]
        }

    return annotate(docs, text_col, fingerprint_batch, "fingerprint bigint")


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts are
    clustered like any other, and duplicate rows are preserved. Null ids are skipped when labelling a cluster, so
    ``component_id`` is null only if all of the cluster's ids are null. Other columns are ignored.
    """
    doc_fingerprints = _materialise_fingerprints(
        docs, F.col(id_col), shingle_words, text_col
    )
    clusters = _with_canonical_key(doc_fingerprints, max_distance)
    return clusters.select(
        F.col("key").alias(id_col), "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each cluster found by ``cluster_near_duplicates``.

    The row with the smallest id is kept (nulls first), with ties broken by a hash of the text. Among rows with
    the same id and text, an arbitrary one is kept.
    """
    key = document_key(id_col, text_col)

    def find_duplicate_keys() -> DataFrame:
        clusters = _with_canonical_key(
            _materialise_fingerprints(docs, key, shingle_words, text_col), max_distance
        )
        key_counts = clusters.groupBy(
            "key", (F.col("key") == F.col("least")).alias("stays")
        ).count()
        return key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")

    duplicate_keys = checkpoint_with_cleanup(
        find_duplicate_keys, n_repeated=F.count_if("stays")
    )
    unique_docs = filter_by_key(docs, key, duplicate_keys, keep=False)
    if not duplicate_keys.facts["n_repeated"]:
        return unique_docs
    key_col = temp_column_name()
    canonical_duplicates = filter_by_key(
        docs,
        key,
        duplicate_keys.reduced(duplicate_keys.rows.filter("stays")),
        keep=True,
    )
    return unique_docs.union(
        canonical_duplicates.withColumn(key_col, key)
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def build_fingerprint_edges(fingerprints: Checkpoint, max_distance: int) -> DataFrame:
    """Return an edge from each distinct ``fingerprint`` to its component ``root`` in every bucket where it has a match.

    Roots are included as self-loops. These edges give the same connected components as all matching pairs would.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be between 0 and 63")
    n_rows = fingerprints.count * (max_distance + 1)
    n_groups = max(
        4 * get_shuffle_partitions(fingerprints.rows.sparkSession),
        n_rows // _ROWS_PER_SEARCH,
    )
    bucketed_df = _assign_buckets(
        fingerprints.rows.select("fingerprint"), max_distance + 1
    )

    def find_edges(table: pa.Table) -> pa.Table:
        index = GrayIndex(
            table["cell"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
        )
        nodes = index.leaves.view(np.int64)
        roots = index.roots(max_distance)
        has_match = np.bincount(roots)[roots] > 1
        return pa.table(
            {"fingerprint": nodes[has_match], "root": nodes[roots[has_match]]}
        )

    return bucketed_df.groupBy(F.pmod("cell", F.lit(n_groups))).applyInArrow(
        find_edges, "fingerprint bigint, root bigint"
    )


def _materialise_fingerprints(
    docs: DataFrame, key: Column, shingle_words: int, text_col: str
) -> DataFrame:
    texts = docs.select(key.alias("key"), F.col(text_col).alias("text"))
    return save(with_fingerprints(texts, shingle_words=shingle_words).drop("text")).rows


def _with_canonical_key(doc_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the smallest key in each row's cluster as ``least``."""

    def build_canonical_lookup() -> DataFrame:
        distinct_fingerprints = save(
            doc_fingerprints.groupBy("fingerprint").agg(
                F.min("key").alias("least"), F.count("*").alias("n_rows")
            )
        )
        components = _with_component(
            build_fingerprint_edges(distinct_fingerprints, max_distance)
        )
        # Most fingerprints belong to a single document and have no match, so they need no lookup entry.
        duplicates = save(
            distinct_fingerprints.rows.join(components, "fingerprint", "left")
            .filter(F.col("component").isNotNull() | (F.col("n_rows") > 1))
            .select(
                "fingerprint",
                "least",
                F.coalesce("component", "fingerprint").alias("component"),
            )
        )
        canonical_keys = duplicates.reduced(
            duplicates.rows.groupBy("component").agg(F.min("least").alias("least"))
        )
        return attach(
            duplicates.rows.drop("least"), canonical_keys, ["component"]
        ).drop("component")

    joined = attach(
        doc_fingerprints,
        checkpoint_with_cleanup(build_canonical_lookup),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("least", F.coalesce("least", "key"))


def _with_component(edges: DataFrame) -> DataFrame:
    """Map each ``fingerprint`` to its ``component``. Only roots are iterated over, regardless of cluster size."""
    fingerprint_roots = save(
        edges.groupBy("fingerprint").agg(F.collect_set("root").alias("roots"))
    ).rows
    min_root = F.array_min("roots")
    components = connected_components(
        fingerprint_roots.select(min_root.alias("src"), F.explode("roots").alias("dst"))
    )
    fingerprint_nodes = fingerprint_roots.select("fingerprint", min_root.alias("node"))
    return attach(
        fingerprint_nodes, components.select("node", "component"), ["node"]
    ).drop("node")


def _assign_buckets(fingerprints: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per ``fingerprint`` and bucket (``cell``), splitting oversized buckets recursively."""
    spark = fingerprints.sparkSession
    initial_masks = (
        spark.range(1, numPartitions=1)
        .select(_build_partition_masks(F.lit(-1).cast("long"), n_bands))
        .first()[0]
    )
    pending_df = _split_by_masks(
        fingerprints, F.lit(initial_masks).cast("array<bigint>")
    )
    completed_dfs = []
    while True:
        varying_bits = (
            F.bit_or("fingerprint")
            .bitwiseXOR(F.bit_and("fingerprint"))
            .alias("varying")
        )
        bucket_stats = pending_df.groupBy("cell").agg(
            varying_bits, F.count("*").alias("size")
        )
        should_split = (F.col("size") > get_hot_key_threshold(spark)) & (
            F.bit_count("varying") >= n_bands
        )
        hot_buckets = save(
            bucket_stats.filter(should_split).select(
                "cell", _build_partition_masks(F.col("varying"), n_bands).alias("masks")
            )
        )
        if not hot_buckets.count:
            return reduce(DataFrame.unionByName, completed_dfs, pending_df)
        completed_dfs.append(attach(pending_df, hot_buckets, ["cell"], "left_anti"))
        pending_df = save(
            _split_by_masks(
                attach(pending_df, hot_buckets, ["cell"]), F.col("masks")
            ).distinct()
        ).rows


def _build_partition_masks(varying_bits: Column, n_bands: int) -> Column:
    """Assign ``varying_bits`` to bands round-robin. Each mask covers one band plus all constant bits."""
    bit_positions = F.filter(
        F.sequence(F.lit(0), F.lit(63)),
        lambda position: F.bit_get(varying_bits, position) == 1,
    )

    def set_bit(mask: Column, position: Column) -> Column:
        return mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
        )

    def build_mask(band: Column) -> Column:
        return F.aggregate(
            F.filter(bit_positions, lambda _, i: i % n_bands == band),
            F.bitwise_not(varying_bits),
            set_bit,
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_bands - 1)), build_mask)


def _split_by_masks(df: DataFrame, masks: Column) -> DataFrame:
    bucket_id = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    return df.select("fingerprint", F.explode(masks).alias("mask")).select(
        bucket_id.alias("cell"), "fingerprint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(digests) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )
