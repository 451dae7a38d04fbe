"""Shared training utilities: size-limited sampling, held-out folds and the Adam optimiser."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.operators.joins import attach
from gaugeloom.scratch import save, short_lived


@dataclass(frozen=True)
class Sample:
    """UTF-8 texts with their labels and sampling weights (how many labelled corpus texts each represents)."""

    texts: list[bytes]
    labels: list
    weights: np.ndarray


def in_fold(id_col: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return (F.crc32(F.col(id_col).cast("string")) % n_folds).eqNullSafe(fold)


def build_examples(docs: DataFrame, text_col: str, *columns: Column | str) -> DataFrame:
    """Select each text's ``digest`` and ``size`` plus ``columns``, so that sampling does not shuffle the texts."""
    text = _text_bytes(text_col)
    return docs.select(
        F.xxhash64(text).alias("digest"), F.length(text).alias("size"), *columns
    )


def build_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str, text_col: str
) -> DataFrame:
    """Join a 0/1 ``label`` from ``labels`` onto ``build_examples``, dropping rows with other labels or a null id."""
    int_labels = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).try_cast("int").alias("label")
    )
    valid_labels = int_labels.filter(F.col("label").isin(0, 1)).distinct()
    return (
        build_examples(docs, text_col, F.col(id_col).alias("id"))
        .join(valid_labels, "id")
        .drop("id")
    )


def draw_sample(
    docs: DataFrame,
    text_col: str,
    examples: DataFrame,
    *,
    max_rows: int,
    max_bytes: int,
    balanced: bool,
) -> Sample:
    """Sample up to ``max_rows`` full texts, at most ``max_bytes`` in total, from the labelled ``examples`` of ``docs``.

    Sampling uses the content hash, so it is independent of ids and partitioning, and texts are deduplicated
    per label. A ``balanced`` sample has roughly equal class sizes, provided each class has enough examples.
    """
    with short_lived():
        candidates = save(
            examples.filter(F.col("label").isNotNull())
            .select("digest", "size", "label")
            .distinct()
        ).rows
        with_counts = attach(
            candidates,
            candidates.groupBy("label").agg(F.count("*").alias("n_alike")),
            ["label"],
        )
        sort_key = F.shiftrightunsigned("digest", 1).cast("double") * (
            F.col("n_alike") if balanced else 1
        )
        sampled_rows = (
            with_counts.orderBy(sort_key, "digest", "label").limit(max_rows).collect()
        )
    selected_rows, remaining_bytes = [], max_bytes
    for row in sampled_rows:
        if row.size <= remaining_bytes:
            selected_rows.append(row)
            remaining_bytes -= row.size
    texts = _fetch_texts(
        docs, text_col, {(row.digest, row.size) for row in selected_rows}
    )
    labels = [row.label for row in selected_rows]
    _, label_indices, label_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    weights = (
        np.array([row.n_alike for row in selected_rows]) / label_counts[label_indices]
    )
    return Sample(
        [texts[row.digest, row.size] for row in selected_rows], labels, weights
    )


def _fetch_texts(
    docs: DataFrame, text_col: str, keys: set[tuple[int, int]]
) -> dict[tuple[int, int], bytes]:
    keys_csv = F.lit(",".join(f"{digest} {size}" for digest, size in keys))
    join_keys = docs.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.split(keys_csv, ",")).alias("name")
    )
    texts = build_examples(docs, text_col, _text_bytes(text_col).alias("text"))
    matched = texts.join(
        F.broadcast(join_keys),
        F.concat_ws(" ", "digest", "size") == F.col("name"),
        "left_semi",
    )
    return {
        (row.digest, row.size): bytes(row.text) for row in matched.distinct().collect()
    }


def _text_bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


class Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015) whose learning rate decays to zero over ``n_steps``."""

    def __init__(
        self, parameters: list[np.ndarray], learning_rate: float, n_steps: int
    ):
        self._parameters = parameters
        self._rate = learning_rate
        self._n_steps = n_steps
        self._done = 0
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]

    def step(self, gradients: list[np.ndarray]) -> None:
        """Apply one gradient update to every parameter."""
        step_size = self._rate * min(1.0, 2 * (1 - self._done / self._n_steps))
        self._done += 1
        step_size *= (1 - 0.999**self._done) ** 0.5 / (1 - 0.9**self._done)
        for param, grad, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
