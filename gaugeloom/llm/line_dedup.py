"""Exact and near-duplicate line removal, implemented entirely with DataFrame functions.

Exact duplicates are found by digest. The distinct lines then go through a segment-partition edit distance join
(Li et al., VLDB 2011): if a line is split into ``k + 1`` segments, ``k`` edits leave one intact and only slightly
shifted, so each line only needs to probe a few substrings against a segment index. This step uses only hashes.
The few lines that share a hash are then fetched and verified with banded edit distance inside semi joins, so
candidate pairs are never materialized. Skewed segments, shared by many lines, are replaced with finer ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.llm.crowded_segments import refine_skewed_probes
from gaugeloom.llm.documents import document_key, join_lookup
from gaugeloom.llm.edit_distance import bigram_parity, may_be_within_edits, within_edits
from gaugeloom.operators.joins import attach, tiled_join
from gaugeloom.operators.rows import with_columns_evaluated_once
from gaugeloom.scratch import Checkpoint, save, checkpoint_with_cleanup
from gaugeloom.session import prompt_shuffle_cleanup

# Two independent hashes, 96 bits in total, identify a line's text.
_LINE_DIGEST_COLUMNS = ["hash", "checksum"]
# Estimated cost of comparing two lines, relative to passing a row through.
_COMPARISON_COST = 12


def remove_repeated_lines(
    docs: DataFrame,
    *,
    max_edits: int = 3,
    min_length: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines within ``max_edits`` edits of an earlier line, and add ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Lines shorter than ``min_length`` characters only match exactly, and blank lines are always kept. Lines are
    ordered by document id (nulls first, ties broken by a hash of the text) and then by line number. A line
    is a duplicate even if the earlier line it matches is also removed.

    All rows and other columns are preserved; existing columns with an output column's name are overwritten.
    A null text stays null and has no lines. Rows with the same id and text are treated as one document and
    get the same result.
    """
    if min_length <= max_edits:
        raise ValueError(
            "min_length must exceed max_edits, so that no segment is empty"
        )
    key = document_key(id_col, text_col)
    text = F.col(text_col)
    texts = docs.select(key.alias("key"), text.alias("text"))

    def find_lines_to_remove() -> DataFrame:
        exact_duplicates, candidates = _find_duplicates_and_candidates(
            texts, max_edits, min_length
        )
        near_duplicates = _find_near_duplicates(
            save(_fetch_candidate_lines(texts, candidates.rows)).rows, max_edits
        )
        duplicates = exact_duplicates.rows.union(near_duplicates)
        return duplicates.groupBy("place.key").agg(
            F.collect_set("place.line_no").alias("line_nos")
        )

    def build_output_columns(removals: Column) -> dict[str, Column]:
        n_newlines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))
        return {
            text_col: F.when(removals.isNull(), text).otherwise(
                _remove_lines(text, removals["line_nos"])
            ),
            "n_lines": F.zeroifnull(n_newlines + 1),
            "n_removed": F.zeroifnull(F.array_size(removals["line_nos"])),
        }

    with prompt_shuffle_cleanup(docs.sparkSession):
        return join_lookup(
            docs,
            key,
            checkpoint_with_cleanup(find_lines_to_remove),
            build_output_columns,
        )


def _find_duplicates_and_candidates(
    texts: DataFrame, max_edits: int, min_length: int
) -> tuple[Checkpoint, Checkpoint]:
    """Return the ``place`` of every exact duplicate, and the distinct lines that share a segment with another."""
    occurrences = save(_explode_lines(texts, max_edits, min_length))
    distinct_lines = save(
        occurrences.rows.groupBy(*_LINE_DIGEST_COLUMNS).agg(
            F.min("place").alias("first"),
            F.count("*").alias("n_copies"),
            F.first("probes").alias("probes"),
        )
    )
    duplicate_groups = distinct_lines.rows.filter(F.col("n_copies") > 1).select(
        *_LINE_DIGEST_COLUMNS, "first"
    )
    copies = attach(
        occurrences.rows.drop("probes"), duplicate_groups, _LINE_DIGEST_COLUMNS
    )
    exact_duplicates = save(
        copies.filter(F.col("place") != F.col("first")).select("place")
    )
    occurrences.discard()
    candidates = save(_find_lines_sharing_segments(distinct_lines.rows, max_edits))
    distinct_lines.discard()
    return exact_duplicates, candidates


def _explode_lines(texts: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Return one row per non-blank line, with its ``place``, digest and ``probes``."""
    line, length = F.col("line"), F.col("length")
    lines = texts.select(
        "key",
        F.posexplode(F.transform(F.split("text", "\n"), _trim_line)).alias(
            "line_no", "line"
        ),
    )
    lines_with_length = with_columns_evaluated_once(
        lines.filter(line != ""), length=F.length(line)
    )
    # A near duplicate differs in length by at most max_edits, which rarely changes its segment width.
    match_lengths = {
        "width": length,
        "narrower": length - max_edits,
        "wider": length + max_edits,
    }
    widths = {
        name: _segment_width(F.greatest(size, F.lit(min_length)), max_edits)
        for name, size in match_lengths.items()
    }
    base_probes, *alternate_probes = (
        _probe_hashes(line, length, F.col(name), max_edits) for name in widths
    )
    width_differs = (F.col(name) != F.col("width") for name in ("narrower", "wider"))
    probes = F.concat(
        base_probes,
        *(
            F.when(condition, hashes).otherwise(F.array())
            for condition, hashes in zip(width_differs, alternate_probes)
        ),
    )
    return lines_with_length.withColumns(widths).select(
        F.struct("key", "line_no").alias("place"),
        F.xxhash64(line).alias("hash"),
        F.crc32(line.cast("binary")).alias("checksum"),
        F.when(length >= min_length, probes).alias("probes"),
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the even-split width, rounded down to three significant bits so similar lengths share an index."""
    width = (length / (max_edits + 1)).cast("int")
    dropped_bits = F.greatest(F.length(F.bin(width)) - 3, F.lit(0))
    return F.call_function(
        "shiftleft", F.call_function("shiftright", width, dropped_bits), dropped_bits
    )


def _probe_hashes(
    line: Column, length: Column, width: Column, max_edits: int
) -> Column:
    """Hash the substrings that could match an intact segment of a near duplicate, unshifted ones first.

    Half the segments are anchored to the start of the line and half to the end. At least one is intact
    and has no more edits on either side than it has segments on that side, which bounds its shift.
    """

    def hash_segment(segment: int, shift: int) -> Column:
        start = (
            width * segment
            if 2 * segment <= max_edits
            else length - width * (max_edits + 1 - segment)
        )
        return F.xxhash64(
            F.lit(segment), width, F.substring(line, start + (shift + 1), width)
        )

    max_shifts = {
        segment: min(segment, max_edits - segment) for segment in range(max_edits + 1)
    }
    shifted = [
        (segment, shift)
        for segment, max_shift in max_shifts.items()
        for shift in range(-max_shift, max_shift + 1)
        if shift
    ]
    return F.array(
        *(hash_segment(segment, 0) for segment in max_shifts),
        *(hash_segment(*segment_shift) for segment_shift in shifted),
    )


def _find_lines_sharing_segments(
    distinct_lines: DataFrame, max_edits: int
) -> DataFrame:
    """Group candidate ``lines`` by document ``digest``, keeping ``probes`` on either side of a segment match."""
    probes = distinct_lines.select(
        "first.key.digest",
        "first.line_no",
        F.posexplode("probes").alias("turn", "probe"),
    )
    probes = probes.withColumn("is_segment", F.col("turn") <= max_edits).drop("turn")
    is_shared = (F.count("*") > 1) & F.max("is_segment")
    shared = save(
        probes.groupBy("probe")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("probe")
    )
    return (
        probes.join(
            shared.rows.hint("broadcast" if shared.fits_broadcast else "shuffle_hash"),
            "probe",
            "left_semi",
        )
        .groupBy("digest", "line_no")
        .agg(F.collect_set(F.struct("probe", "is_segment")).alias("probes"))
        .groupBy("digest")
        .agg(F.collect_list(F.struct("line_no", "probes")).alias("lines"))
    )


def _fetch_candidate_lines(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate line as an ``entry`` struct of the fields needed for comparison, plus its ``probes``."""
    lines = (
        texts.join(candidates, F.col("key.digest") == F.col("digest"))
        .select("key", "lines", F.split("text", "\n").alias("all_lines"))
        .select("key", "all_lines", F.inline("lines"))
        .select(
            F.struct("key", "line_no").alias("place"),
            _trim_line(F.get("all_lines", F.col("line_no"))).alias("line"),
            "probes",
        )
        .distinct()
    )
    prefilter_cols = F.length("line").alias("length"), bigram_parity(
        F.col("line")
    ).alias("parity")
    return lines.select(
        F.struct("place", *prefilter_cols, "line").alias("entry"), "probes"
    )


def _find_near_duplicates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each candidate within ``max_edits`` edits of an earlier one. Rows may repeat."""
    later, earlier = F.col("entry"), F.col("earlier")
    is_near_duplicate = (
        (F.abs(later["length"] - earlier["length"]) <= max_edits)
        & may_be_within_edits(later["parity"], earlier["parity"], max_edits)
        & (earlier["place"] < later["place"])
        & within_edits(later["line"], earlier["line"], max_edits)
    )
    probes = candidates.select("entry", F.inline("probes"))
    index = probes.filter("is_segment").select("probe", later.alias("earlier"))
    # Comparing against the first line per segment resolves a near-duplicate cluster of any size in linear time.
    first_lines = index.groupBy("probe").agg(F.min("earlier").alias("earlier"))
    resolved = save(
        attach(probes, first_lines, ["probe"])
        .filter(is_near_duplicate)
        .select("entry.place")
        .distinct()
    ).rows
    unresolved = candidates.join(
        resolved, later["place"] == F.col("place"), "left_anti"
    )
    remaining = save(unresolved).rows.select(
        "entry", F.explode(F.array_distinct("probes.probe")).alias("probe")
    )
    matched = tiled_join(
        *refine_skewed_probes(remaining, index, max_edits),
        "probe",
        "left_semi",
        is_near_duplicate,
        _COMPARISON_COST,
    )
    return resolved.union(matched.select("entry.place"))


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))
