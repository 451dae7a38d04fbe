"""License notice detection using exact phrase matching and a set-similarity join against templates.

Tokens are word bigrams. The first pass computes the document frequency of each template token, which
sets the token order for the join. The second pass splits each text into overlapping blocks and joins
them with the templates, which are shipped in the task closure. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.arrays import Vocabulary
from gaugeloom.llm.containment import ContainmentIndex
from gaugeloom.llm.documents import annotate
from gaugeloom.llm.license_notices import PHRASES, TEMPLATES
from gaugeloom.llm.words import Words, shingle_hashes

Notices = Sequence[tuple[str, str]]

_MAX_NOTICE_BYTES = 8 << 20
_OUTPUT_SCHEMA = (
    "n_words bigint, phrase_hits array<struct<label: string, first_word: bigint>>, "
    "template_hits array<struct<label: string, template: int, first_word: bigint, containment: double>>"
)


def scan_licenses(
    docs: DataFrame,
    *,
    phrases: Notices = PHRASES,
    templates: Notices = TEMPLATES,
    threshold: float = 0.8,
    text_col: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``phrase_hits`` and ``template_hits``, with offsets in words.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    ``phrases`` and ``templates`` are (label, text) pairs, limited to 8 MiB in total. A phrase matches wherever
    its words occur consecutively. A template matches every block that contains at least a ``threshold``
    fraction of its distinct tokens. Blocks are ``2 * n`` tokens long with stride ``n``, where ``n`` is the
    template length rounded up to a power of two, so any span of that length is fully contained in one block
    and may be reported for two.

    Null or empty texts have no words and no hits. All rows and other columns are preserved; existing columns
    with an output column's name are overwritten.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if (
        sum(len(text.encode()) for _, text in (*phrases, *templates))
        > _MAX_NOTICE_BYTES
    ):
        raise ValueError(
            "too many phrases and templates for one scan; scan for them in parts"
        )
    phrase_matcher = _PhraseMatcher(phrases)
    token_lists = [_tokens(_tokenize_notice(text, 2))[1] for _, text in templates]
    vocabulary = _rank_by_document_frequency(
        docs,
        text_col,
        np.unique(np.concatenate([np.empty(0, np.uint64), *token_lists])),
    )
    template_matcher = _TemplateMatcher(
        [vocabulary.find(tokens)[1] for tokens in token_lists], vocabulary, threshold
    )

    def scan_batch(texts: list[bytes]) -> dict:
        words = Words(texts)
        hashes = words.hashes()
        phrase_hits = [[] for _ in texts]
        template_hits = [[] for _ in texts]
        for text_id, *hit in phrase_matcher.find(words, hashes):
            phrase_hits[text_id].append(tuple(hit))
        for text_id, template_id, first_word, containment in template_matcher.find(
            words, hashes
        ):
            template_hits[text_id].append(
                (templates[template_id][0], template_id, first_word, containment)
            )
        return {
            "n_words": words.counts,
            "phrase_hits": phrase_hits,
            "template_hits": template_hits,
        }

    return annotate(docs, text_col, scan_batch, _OUTPUT_SCHEMA)


class _PhraseMatcher:
    def __init__(self, phrases: Notices):
        parsed = [(label, _tokenize_notice(text, 1)) for label, text in phrases]
        self._phrases = [(label, phrase, phrase.hashes()) for label, phrase in parsed]

    def find(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, str, int]]:
        """Yield (text index, label, word offset) for each occurrence, verifying hash matches against the words."""
        for label, phrase, phrase_hashes in self._phrases:
            starts = np.flatnonzero(
                hashes[: max(0, len(words) - len(phrase) + 1)] == phrase_hashes[0]
            )
            for offset in range(1, len(phrase)):
                starts = starts[hashes[starts + offset] == phrase_hashes[offset]]
            for start, text_id in zip(starts, words.owners[starts]):
                in_bounds = start + len(phrase) <= words.bounds[text_id + 1]
                if in_bounds and all(
                    words[start + offset] == phrase[offset]
                    for offset in range(len(phrase))
                ):
                    yield text_id, label, start - words.bounds[text_id]


class _TemplateMatcher:
    def __init__(
        self, token_lists: list[np.ndarray], vocabulary: Vocabulary, threshold: float
    ):
        self._vocabulary, self._groups = vocabulary, []
        strides = np.array(
            [1 << (len(tokens) - 1).bit_length() for tokens in token_lists]
        )
        for stride in np.unique(strides):
            template_ids = np.flatnonzero(strides == stride)
            index = ContainmentIndex(
                [token_lists[template_id] for template_id in template_ids],
                len(vocabulary),
                threshold,
            )
            self._groups.append((stride, template_ids, index))

    def find(
        self, words: Words, hashes: np.ndarray
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, template index, block word offset, containment) for each match."""
        starts, tokens = _tokens(words, hashes)
        in_vocab, tokens = self._vocabulary.find(tokens)
        starts = starts[in_vocab]
        text_starts = words.bounds[words.owners[starts]]
        for stride, template_ids, index in self._groups:
            # Blocks are keyed by start offset. Each token belongs to the last two that start at or before it.
            latest_starts = starts - (starts - text_starts) % stride
            block_starts = np.concatenate(
                [latest_starts, np.maximum(latest_starts - stride, text_starts)]
            )
            block_starts, local_ids, containments = index.join(
                block_starts, np.tile(tokens, 2)
            )
            text_ids = words.owners[block_starts]
            yield from zip(
                text_ids,
                template_ids[local_ids],
                block_starts - words.bounds[text_ids],
                containments,
            )


def _rank_by_document_frequency(
    docs: DataFrame, text_col: str, tokens: np.ndarray
) -> Vocabulary:
    """Build a vocabulary of ``tokens`` ordered by ascending document frequency."""
    unranked_vocab = Vocabulary(tokens)

    def extract_token_ids(texts: list[bytes]) -> dict[str, list[np.ndarray]]:
        words = Words(texts)
        starts, token_hashes = _tokens(words)
        in_vocab, token_ids = unranked_vocab.find(token_hashes)
        ids_by_text = np.split(
            token_ids, np.searchsorted(starts[in_vocab], words.bounds[1:-1])
        )
        return {"numbers": ids_by_text}

    doc_tokens = annotate(
        docs.select(text_col), text_col, extract_token_ids, "numbers array<bigint>"
    )
    frequencies = np.zeros(len(tokens), np.int64)
    for token_id, count in (
        doc_tokens.select(F.explode(F.array_distinct("numbers")))
        .groupBy("col")
        .count()
        .collect()
    ):
        frequencies[token_id] = count
    return Vocabulary(tokens[np.argsort(frequencies, kind="stable")])


def _tokens(
    words: Words, hashes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every word bigram that does not cross a text boundary."""
    starts = np.flatnonzero(words.starts_run(2))
    return (
        starts,
        shingle_hashes(words.hashes() if hashes is None else hashes, 2)[starts],
    )


def _tokenize_notice(text: str, min_words: int) -> Words:
    words = Words([text.encode()])
    if len(words) < min_words:
        raise ValueError(f"{text!r} needs at least {min_words} words")
    return words
