"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.documents import annotate

# The pre-tokenization pattern used to train the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# SPLIT_PATTERN never matches or looks ahead across a transition from non-whitespace to whitespace.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")
_TOKEN_BATCH_SIZE = 1 << 16


class Tokenizer:
    """A BPE tokenizer that applies ``ranks`` to chunks of about ``piece_chars`` characters, with no special tokens."""

    def __init__(self, ranks: dict[bytes, int], piece_chars: int = 1 << 15):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        self._ranks = ranks
        self._piece_chars = piece_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    @classmethod
    def from_rank_file(cls, path: str | Path, piece_chars: int = 1 << 15) -> Tokenizer:
        """Load one Base64 token and rank per line. Ranks are pickled with tasks, so executors don't need the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, piece_chars
        )

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_encodings": {}}

    def encode(self, text: str) -> np.ndarray:
        """Return the same token ids that tiktoken produces for the whole text."""
        ids = [self._encode_piece(chunk) for chunk in self._pieces(text)]
        return np.concatenate(ids).view(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode ``ids`` to raw bytes, which may end partway through a character."""
        batches = (
            ids[start : start + _TOKEN_BATCH_SIZE].tolist()
            for start in range(0, len(ids), _TOKEN_BATCH_SIZE)
        )
        return b"".join(map(self._encoding(SPLIT_PATTERN).decode_bytes, batches))

    def _pieces(self, text: str) -> Iterator[str]:
        start = 0
        while boundary := _SAFE_BOUNDARY.search(text, start + self._piece_chars):
            yield text[start : boundary.start()]
            start = boundary.start()
        yield text[start:]

    def _encode_piece(self, chunk: str) -> np.ndarray:
        if len(chunk) <= 2 * self._piece_chars:
            return self._encoding(SPLIT_PATTERN).encode_to_numpy(
                chunk, disallowed_special=()
            )
        # A long chunk with no safe boundary can overflow tiktoken's regex engine, so use tiktoken only for BPE merges.
        merge = self._encoding(r"[\s\S]+").encode_ordinary
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return np.fromiter(
            (token for match in matches for token in merge(match[0])), np.uint32
        )

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            encoding = tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
            self._encodings[pattern] = encoding
        return self._encodings[pattern]


def encode(
    docs: DataFrame, tokenizer: Tokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text into a ``token_ids`` column. Null or empty text gives an empty array.

    All rows and other columns are preserved; an existing ``token_ids`` column is replaced. Invalid UTF-8
    bytes are read as the replacement character.
    """

    def encode_block(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"token_ids": _to_list_array(_encode_batch(tokenizer, texts))}

    return annotate(docs, text_col, encode_block, "token_ids array<int>")


def decode(
    df: DataFrame, tokenizer: Tokenizer, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace the binary ``decoded`` column. It is null if the array is null or has a null or unknown id."""

    def try_decode(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return tokenizer.decode(ids.values.to_numpy())
        except (KeyError, OverflowError):
            return None

    @F.arrow_udf("binary")
    def decode_lists(id_lists: pa.Array) -> pa.Array:
        return pa.array([try_decode(ids) for ids in id_lists], pa.binary())

    return df.withColumn("decoded", decode_lists(F.col(ids_col).cast("array<bigint>")))


def round_trip(
    docs: DataFrame, tokenizer: Tokenizer, *, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in a single pass, adding both ``token_ids`` and ``decoded``."""

    def round_trip_block(texts: list[bytes]) -> dict[str, pa.Array | list[bytes]]:
        encoded = _encode_batch(tokenizer, texts)
        return {
            "token_ids": _to_list_array(encoded),
            "decoded": [tokenizer.decode(ids) for ids in encoded],
        }

    return annotate(
        docs, text_col, round_trip_block, "token_ids array<int>, decoded binary"
    )


def _encode_batch(tokenizer: Tokenizer, texts: list[bytes]) -> list[np.ndarray]:
    return [tokenizer.encode(text.decode(errors="replace")) for text in texts]


def _to_list_array(encoded: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, encoded)], dtype=np.int32), np.concatenate(encoded)
    )
