"""Convert raw documents to token ids: language filter, line dedup, near-dedup, decontamination, encoding.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory of the input tables. All stages but
the last return only the ``documents`` columns. Empty input produces empty output, and nulls in columns other
than ``text`` are preserved. See the operator docstrings for edge cases.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.llm.bpe import round_trip
from gaugeloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    add_long_line_items,
)
from gaugeloom.llm.language import identify_language, train_language_model
from gaugeloom.llm.line_dedup import remove_repeated_lines
from gaugeloom.llm.queries import load_tokenizer, read
from gaugeloom.llm.simhash import drop_near_duplicates
from gaugeloom.scratch import checkpoint_with_cleanup
from gaugeloom.session import build_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` with a model trained on the ``lang`` labels.

    Documents whose text is null or has no letters are dropped. If no row has a label, all are dropped.
    """
    scored_docs = identify_language(docs, train_language_model(docs))
    return scored_docs.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and recompute ``n_chars`` for changed documents.

    Documents left with only whitespace are dropped. Those that were already null or blank are kept unchanged.
    """
    is_changed = F.col("n_removed") > 0
    return (
        remove_repeated_lines(docs.select(DOCUMENT_COLUMNS))
        .filter(~is_changed | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars", F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item or one of its long lines. Null and empty texts are kept."""
    leaks = find_leaks(docs, add_long_line_items(read(spark, sf_dir, "benchmark")))
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), leaks)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null text) and flag whether the round trip is lossless."""
    is_lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    n_tokens = F.size("token_ids").cast("long")
    return round_trip(docs, load_tokenizer()).select(
        "doc_id",
        "lang",
        "source",
        n_tokens.alias("n_tokens"),
        "token_ids",
        is_lossless.alias("is_lossless"),
    )


STAGES = [
    ("language_id", keep_identified_language),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in the shared checkpoint directory."""
    docs = read(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = checkpoint_with_cleanup(partial(stage, spark, docs, sf_dir))
        if previous_checkpoint is not None:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.tables).write.parquet(options.output)
