"""Predefined queries that run each operator with production parameters on a full table in a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeloom.llm.bpe import Tokenizer, round_trip
from gaugeloom.llm.decontamination import find_leaks, with_leaks
from gaugeloom.llm.language import identify_language, train_language_model
from gaugeloom.llm.licenses import scan_licenses
from gaugeloom.llm.line_dedup import remove_repeated_lines
from gaugeloom.llm.neighbours import find_nearest_neighbours
from gaugeloom.llm.quality import score_quality, train_quality_model
from gaugeloom.llm.simhash import cluster_near_duplicates
from gaugeloom.llm.toxicity import score_toxicity, train_toxicity_model
from gaugeloom.llm.training import in_fold
from gaugeloom.llm.url_filters import apply_url_rules

RANK_FILE = "byte_bpe_50k.tiktoken"
# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the 50k byte-level BPE tokenizer. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Tokenizer.from_rank_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read(spark, data_dir, "documents"), shingle_words=3, max_distance=3
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 3 of an earlier line."""
    return remove_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict for each page's URL, with the matching rule."""
    literals = (F.lit(value) for rule in URL_RULES for value in rule)
    stacked_rules = F.stack(F.lit(len(URL_RULES)), *literals).alias(
        "host", "path", "verdict"
    )
    rules = spark.range(1, numPartitions=1).select(stacked_rules)
    return apply_url_rules(read(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model trained on a 75% training split."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 4, 2)
    model = train_quality_model(
        docs.filter(~is_held_out), read(spark, data_dir, "labels")
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", _predict_label(0.7)
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, by base phrase alone and by either phrase or template."""
    hit_positions = F.col("phrase_hits.first_word")
    base_labels = F.col("phrase_hits.label")
    max_containment = F.coalesce(F.array_max("template_hits.containment"), F.lit(0.0))

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(hit_positions).cast("long").alias("n_base"),
        F.array_min(hit_positions).alias("first_word"),
        F.array_max(hit_positions).alias("last_word"),
        format_labels(base_labels).alias("base_labels"),
        format_labels(F.concat(base_labels, "template_hits.label")).alias("labels"),
        F.when(F.size(hit_positions) > 0, 1.0)
        .otherwise(max_containment)
        .alias("score"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on a 75% training split."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 4, 2)
    predictions = identify_language(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    return round_trip(
        read(spark, data_dir, "documents"), load_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's toxicity score and toxic spans, using a model trained on an 80% training split."""
    docs = read(spark, data_dir, "documents")
    is_held_out = in_fold("doc_id", 5, 0)
    model = train_toxicity_model(
        docs.filter(~is_held_out), read(spark, data_dir, "labels")
    )
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", _predict_label(0.5), "spans"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and list the matched items with their positions."""
    docs = read(spark, data_dir, "documents")
    return with_leaks(
        docs, find_leaks(docs, read(spark, data_dir, "benchmark"))
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        "leaks",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding."""
    vectors = read(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def _predict_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


QUERIES = (
    simhash_near_duplicates,
    line_dedup,
    url_filters,
    quality_scores,
    license_scan,
    language_id,
    bpe_round_trip,
    toxicity_scores,
    benchmark_leaks,
    approximate_neighbours,
)
