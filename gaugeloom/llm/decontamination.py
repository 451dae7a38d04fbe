"""Detect and remove documents that contain benchmark items.

Windows of roughly each item's size slide over every text, one word at a time. Multi-index hashing finds
all windows whose SimHash is within a Hamming radius of an item's window, and an exact similarity check
verifies the candidates. The benchmark is split into size-bounded partitions, each taking one pass over
the documents, so corpus text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.documents import annotate, document_key, filter_by_key, join_lookup
from gaugeloom.llm.hamming_blocks import entries_per_code
from gaugeloom.llm.leak_search import LeakSearch
from gaugeloom.operators.joins import attach
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup

# An index has at most one window per word of its items, and a word takes at least two bytes.
_MIN_WORD_BYTES = 2
_ENTRY_BYTES = 4


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    radius: int = 9,
    max_index_bytes: int = 512 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Checkpoint:
    """Return the ``key`` and ``leaks`` of each contaminated document. ``benchmark`` has ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item's
    similarity to a passage of the same length is the fraction of its distinct shingles found in the passage,
    weighted by shingle length so that sequences of short common words count less. A verbatim copy of an
    item, or of an excerpt that reaches ``threshold``, is always detected. An edited copy is detected if at
    least one window's fingerprint stays within ``radius`` bits.

    Each leak holds the ``item_id``, its best ``similarity`` and that passage's ``first_word``; the array is
    sorted. Null texts and items shorter than one shingle never match. Duplicate rows count once. Each benchmark
    partition is sized so that its worst-case index fits in ``max_index_bytes``, or holds a single item.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = docs.select(
        document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
    )
    items = benchmark.filter(F.col("text").isNotNull()).select(
        "item_id", "text", F.sha2("text", 256).alias("item")
    )
    partition_bytes = (
        _MIN_WORD_BYTES * max_index_bytes // (_ENTRY_BYTES * entries_per_code(radius))
    )

    def compute_leaks() -> DataFrame:
        search_params = shingle_words, threshold, radius
        matches = (
            save(_find_matches(texts, partition, search_params)).rows
            for partition in _partition_benchmark(items, partition_bytes)
        )
        distinct_matches = reduce(DataFrame.union, matches).distinct()
        matches_with_ids = attach(
            distinct_matches, items.select("item", "item_id").distinct(), ["item"]
        )
        leak = F.struct("item_id", "similarity", "first_word")
        return matches_with_ids.groupBy("key").agg(
            F.sort_array(F.collect_set(leak)).alias("leaks")
        )

    return checkpoint_with_cleanup(compute_leaks)


def add_long_line_items(benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """Add each line of at least ``min_words`` words as an extra benchmark item with the same ``item_id``.

    Use this for a line-deduplicated corpus, where a copy of an item may be missing some of its lines.
    """
    long_lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.regexp_count(line, F.lit(r"\S+")) >= min_words,
    )
    return benchmark.select(
        "item_id", F.explode(F.array_union(F.array("text"), long_lines)).alias("text")
    )


def with_leaks(
    docs: DataFrame,
    leaks: Checkpoint,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``leaks`` column with the results of ``find_leaks``. Clean rows get an empty array."""
    key = document_key(id_col, text_col)
    return join_lookup(
        docs, key, leaks, lambda row: {"leaks": F.coalesce(row["leaks"], F.array())}
    )


def drop_contaminated(
    docs: DataFrame,
    leaks: Checkpoint,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows flagged by ``find_leaks``, leaving the rest unchanged."""
    return filter_by_key(docs, document_key(id_col, text_col), leaks, keep=False)


def _partition_benchmark(
    items: DataFrame, max_bytes: int
) -> Iterator[dict[str, bytes]]:
    """Yield partitions of the distinct texts, keyed by digest. Always yields at least one partition."""
    partition, size = {}, 0
    for digest, text in (
        items.select("item", F.col("text").cast("binary")).distinct().toLocalIterator()
    ):
        if partition and size + len(text) > max_bytes:
            yield partition
            partition, size = {}, 0
        partition[digest], size = bytes(text), size + len(text)
    yield partition


def _find_matches(
    texts: DataFrame, partition: dict[str, bytes], search_params: tuple[int, float, int]
) -> DataFrame:
    digests, search_cache = list(partition), []

    def search_block(block: list[bytes]) -> dict[str, list]:
        # Only the items are pickled with the task; their much larger index is built lazily, once per task.
        if not search_cache:
            search_cache.append(LeakSearch(list(partition.values()), *search_params))
        matches = [[] for _ in block]
        for text_idx, item_idx, first_word, similarity in search_cache[0].find(block):
            matches[text_idx].append((digests[item_idx], first_word, similarity))
        return {"matches": matches}

    schema_ddl = (
        "matches array<struct<item: string, first_word: bigint, similarity: double>>"
    )
    return annotate(texts, "text", search_block, schema_ddl).select(
        "key", F.inline("matches")
    )
