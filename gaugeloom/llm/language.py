"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive windows, which are processed in batches. The network classifies
every byte, and the probabilities are averaged over a text's letters to score the whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.arrays import find_run_starts
from gaugeloom.llm.documents import annotate
from gaugeloom.llm.gru import BiGru
from gaugeloom.llm.training import Adam, draw_sample, build_examples

UNDETERMINED = "und"

_WINDOW_BYTES = 64
_WINDOW_BATCH_SIZE = 1024
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.03
_LETTER = regex.compile(r"\p{L}")
# Spaces, digits and punctuation carry little language signal. Any non-ASCII byte may be part of a letter.
_BYTE_WEIGHTS = np.array(
    [byte >= 128 or bytes([byte]).isalpha() for byte in range(256)], np.float32
)


class LanguageModel(NamedTuple):
    """A language classifier. ``languages`` maps the network's class indices to language labels."""

    languages: list[str]
    network: BiGru

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return language probabilities mean-pooled over each full text."""
        windows, text_ids = _split_into_windows(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = windows[start : start + _WINDOW_BATCH_SIZE].T
            batch_text_ids = text_ids[start : start + _WINDOW_BATCH_SIZE]
            batch = np.ascontiguousarray(batch, np.intp)
            pooled = np.einsum(
                "scl,sl->lc", self.network.probabilities(batch), _BYTE_WEIGHTS[batch]
            )
            run_starts = find_run_starts(batch_text_ids)
            totals[batch_text_ids[run_starts]] += np.add.reduceat(
                pooled, run_starts, dtype=np.float64
            )
        return totals / totals.sum(axis=1, keepdims=True).clip(min=1e-9)


def train_language_model(
    docs: DataFrame,
    *,
    hidden: int = 8,
    n_steps: int = 200,
    max_rows: int = 2_000,
    max_bytes: int = 16 << 20,
    lang_col: str = "lang",
    text_col: str = "text",
) -> LanguageModel:
    """Train a classifier on a language-balanced sample of at most ``max_rows`` texts and ``max_bytes`` bytes.

    Rows with no language label or no letters are ignored. The defaults suit a handful of languages;
    for dozens, increase ``hidden``, ``n_steps`` and the sample size.
    """
    examples = build_examples(
        docs, text_col, F.nullif(F.col(lang_col), F.lit(UNDETERMINED)).alias("label")
    )
    sample = draw_sample(
        docs, text_col, examples, max_rows=max_rows, max_bytes=max_bytes, balanced=True
    )
    valid_indices = [i for i, text in enumerate(sample.texts) if _has_letter(text)]
    languages, labels = np.unique(
        [sample.labels[i] for i in valid_indices], return_inverse=True
    )
    rng = np.random.default_rng(0)
    network = BiGru(len(languages), hidden, rng)
    if valid_indices:
        _fit(network, [sample.texts[i] for i in valid_indices], labels, n_steps, rng)
    return LanguageModel(languages.tolist(), network)


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties resolve to the language that sorts first. All rows and other columns are preserved; existing columns
    with an output column's name are overwritten.
    """

    def predict_batch(texts: list[bytes]) -> dict[str, list]:
        languages = [UNDETERMINED] * len(texts)
        scores = [0.0] * len(texts)
        valid_indices = [
            i for i, text in enumerate(texts) if model.languages and _has_letter(text)
        ]
        for i, probs in zip(
            valid_indices, model.probabilities([texts[i] for i in valid_indices])
        ):
            languages[i], scores[i] = model.languages[probs.argmax()], round(
                probs.max(), 5
            )
        return {"lang_pred": languages, "score": scores}

    return annotate(docs, text_col, predict_batch, "lang_pred string, score double")


def _fit(
    network: BiGru,
    texts: list[bytes],
    labels: np.ndarray,
    n_steps: int,
    rng: np.random.Generator,
) -> None:
    """Train on mini-batches of windows, sampled uniformly across languages and across texts within a language."""
    windows, text_ids = _split_into_windows(texts)
    sampling_weights = (
        1 / (np.bincount(labels)[labels] * np.bincount(text_ids))[text_ids]
    )
    optimizer = Adam(network.parameters, _LEARNING_RATE, n_steps)
    for window_ids in rng.choice(
        len(windows),
        (n_steps, _WINDOWS_PER_STEP),
        p=sampling_weights / sampling_weights.sum(),
    ):
        batch = np.ascontiguousarray(windows[window_ids].T, np.intp)
        _, gradients = network.loss_and_gradients(
            batch, labels[text_ids[window_ids]], _BYTE_WEIGHTS[batch] / batch.size
        )
        optimizer.step(gradients)


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split ``texts`` into fixed-size, space-padded byte windows and return them with each window's text index."""
    padded = [text + b" " * (-len(text) % _WINDOW_BYTES) for text in texts]
    text_ids = np.repeat(
        np.arange(len(texts)), [len(text) // _WINDOW_BYTES for text in padded]
    )
    return (
        np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _WINDOW_BYTES),
        text_ids,
    )


def _has_letter(text: bytes) -> bool:
    return _LETTER.search(text.decode(errors="replace")) is not None
