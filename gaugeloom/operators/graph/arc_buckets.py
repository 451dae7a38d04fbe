"""Arcs partitioned by source node, so that a small frontier scans only a small part of a large graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.scratch import save
from gaugeloom.session import get_hot_key_threshold

# Limits the number of partition directories that Spark has to list.
_MAX_BUCKETS = 20_000


class ArcBuckets:
    """Stores approximately ``n_arcs`` arcs (``src``, ``dst``, ...), partitioned by hash bucket of ``src``."""

    def __init__(self, arcs: DataFrame, n_arcs: int):
        self._n_buckets = min(
            _MAX_BUCKETS, 1 + n_arcs // get_hot_key_threshold(arcs.sparkSession)
        )
        self._is_own = F.col("src") == F.col("node")
        # With a single bucket there are no partitions to prune.
        if self._n_buckets == 1:
            self._arcs = save(arcs).rows
        else:
            self._arcs = save(
                arcs.withColumn("bucket", self._bucket_of("src")), folder_by="bucket"
            ).rows
            self._is_own &= F.col("bucket") == self._bucket_of("node")

    def arcs_from(self, frontier: DataFrame) -> DataFrame:
        """Join each row of ``frontier`` to the outgoing arcs of its ``node``.

        ``frontier`` must be small enough to broadcast. If it is the result of a filter, dynamic partition
        pruning reads only the buckets that contain its nodes.
        """
        return self._arcs.join(F.broadcast(frontier), self._is_own).drop(
            "src", "bucket"
        )

    def _bucket_of(self, node_col: str) -> Column:
        return F.pmod(F.xxhash64(node_col), F.lit(self._n_buckets))
