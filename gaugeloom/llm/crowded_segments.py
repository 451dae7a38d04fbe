"""Split the skewed buckets of an edit-distance join, using only DataFrame functions.

Lines generated from one template share whole segments without being near-duplicates, and comparing all
pairs would take quadratic time. But ``k`` edits leave one of *any* ``k + 1`` disjoint substrings intact.
So each line in a hot bucket is split into many short substrings and re-indexed under the rarest ones in
that bucket, and the bucket's queries probe those positions at every possible shift. No matches are lost.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.joins import attach
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup
from gaugeloom.session import get_hot_key_threshold

_PIECES_PER_LINE = 24
# Comparing all pairs is cheaper than splitting a bucket, up to this many pairs per row of the hot-key threshold.
_PAIRS_PER_HOT_ROW = 200


def refine_skewed_probes(
    queries: DataFrame, index: DataFrame, max_edits: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``queries`` (probe, entry) and ``index`` (probe, earlier) with more selective keys for hot probes.

    Lines on both sides have a unique ``place``, a ``length`` and the ``line``. Two lines within ``max_edits``
    that shared a probe key still share one. Buckets are split repeatedly for as long as that saves work.
    """
    query_parts, index_parts = [queries], []
    while (hot_probes := save(_find_hot_probes(queries, index))).count:
        reassignments = checkpoint_with_cleanup(
            lambda: _select_rarest_substrings(
                attach(index, hot_probes, ["probe"]), max_edits
            )
        )
        if not reassignments.count:
            break
        keyed_index = index.withColumn("place", F.col("earlier.place"))
        join_keys = ["probe", "place"]
        index_parts.append(
            keyed_index.join(reassignments.rows, join_keys, "left_anti").drop("place")
        )
        index = save(
            keyed_index.join(reassignments.rows, join_keys).select(
                F.explode("rarest.piece").alias("probe"), "earlier"
            )
        ).rows
        queries = checkpoint_with_cleanup(
            lambda: _match_query_substrings(queries, reassignments, max_edits)
        ).rows
        query_parts.append(queries)
    return reduce(DataFrame.unionByName, query_parts), reduce(
        DataFrame.unionByName, index_parts, index
    )


def _find_hot_probes(queries: DataFrame, index: DataFrame) -> DataFrame:
    """Return each ``probe`` that is hot on both sides, with its index row count ``n_listed`` and substring ``width``."""
    both_sides = index.select("probe", "earlier.length").unionByName(
        queries.select("probe"), allowMissingColumns=True
    )
    bucket_sizes = both_sides.groupBy("probe").agg(
        F.count("length").alias("n_listed"),
        F.count_if(F.isnull("length")).alias("n_seekers"),
        F.ceil(F.min("length") / _PIECES_PER_LINE).cast("int").alias("width"),
    )
    max_lines = math.isqrt(
        _PAIRS_PER_HOT_ROW * get_hot_key_threshold(index.sparkSession)
    )
    return bucket_sizes.filter(F.least("n_listed", "n_seekers") > max_lines)


def _select_rarest_substrings(indexed_lines: DataFrame, max_edits: int) -> DataFrame:
    """Select each indexed line's ``rarest`` substrings, if they are expected to match fewer queries than its probe."""
    substring_idx = F.explode(
        F.sequence(F.lit(0), (F.col("earlier.length") / F.col("width")).cast("int") - 1)
    )
    substrings = indexed_lines.withColumn("number", substring_idx).select(
        "probe",
        "n_listed",
        "width",
        "earlier.place",
        "number",
        _hash_substring(F.col("earlier.line"), F.lit(0)),
    )
    duplicate_counts = substrings.groupBy("piece").count().filter(F.col("count") > 1)
    substring_struct = F.struct(
        F.coalesce("count", F.lit(1)).alias("n_alike"), "number", "piece"
    )
    selected = (
        attach(substrings, duplicate_counts, ["piece"], "left")
        .groupBy("probe", "n_listed", "width", "place")
        .agg(
            F.slice(
                F.sort_array(F.collect_list(substring_struct)), 1, max_edits + 1
            ).alias("rarest")
        )
    )
    n_candidates = F.aggregate(
        "rarest.n_alike", F.lit(0).cast("long"), lambda acc, x: acc + x
    ) * (2 * max_edits + 1)
    return selected.filter(
        (F.size("rarest") > max_edits) & (n_candidates < F.col("n_listed"))
    )


def _match_query_substrings(
    queries: DataFrame, reassignments: Checkpoint, max_edits: int
) -> DataFrame:
    """Key each query ``entry`` by every selected substring it contains within ``max_edits`` of the indexed position."""
    selected = reassignments.rows.select("probe", "width", F.inline("rarest"))
    layouts = selected.groupBy("probe", "width").agg(
        F.collect_set("number").alias("numbers")
    )
    hot_queries = attach(queries, layouts, ["probe"])
    substrings = (
        hot_queries.withColumn("number", F.explode("numbers"))
        .withColumn("shift", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))))
        .select("entry.place", _hash_substring(F.col("entry.line"), F.col("shift")))
    )
    matched = attach(
        substrings, selected.select("piece").distinct(), ["piece"], "left_semi"
    ).distinct()
    entries = hot_queries.select("entry").distinct()
    return matched.join(entries, F.col("place") == F.col("entry.place")).select(
        F.col("piece").alias("probe"), "entry"
    )


def _hash_substring(line: Column, shift: Column) -> Column:
    start = F.greatest(F.col("number") * F.col("width") + shift, F.lit(0))
    return F.xxhash64(
        "probe", "number", F.substring(line, start + 1, F.col("width"))
    ).alias("piece")
