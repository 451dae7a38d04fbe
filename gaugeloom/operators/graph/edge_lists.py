"""Parse edges from the lines of edge-list files.

There are two parsing modes. *Lenient* mode accepts any unindented line that starts with two integers.
*Strict* mode accepts any non-comment line with exactly two tokens, numeric or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.text import INTEGER_PATTERN, to_integer
from gaugeloom.operators.rows import with_columns_evaluated_once

LINE_CLASSES = ("comment", "blank", "one_token", "not_integer", "extra_tokens", "clean")

_LINK_PATTERN = rf"\A({INTEGER_PATTERN})[ \t]++({INTEGER_PATTERN})(?![^ \t])"
_PAIR_PATTERN = r"\A(?!#)[ \t]*+([^ \t]++)[ \t]++([^ \t]++)[ \t]*+\z"
_FIRST_TOKENS_PATTERN = r"\A[ \t]*+([^ \t]*+)[ \t]*+([^ \t]*+)[ \t]*+([^ \t]?)"


def links(lines: DataFrame) -> DataFrame:
    """Parse lines in lenient mode, replacing ``line_text`` with bigint ``src`` and ``dst``."""
    parsed = with_columns_evaluated_once(
        lines,
        src=_extract_group(_LINK_PATTERN, 1).try_cast("long"),
        dst=_extract_group(_LINK_PATTERN, 2).try_cast("long"),
    )
    return parsed.drop("line_text").dropna(subset=["src", "dst"])


def pairs(lines: DataFrame) -> DataFrame:
    """Parse lines in strict mode, replacing ``line_text`` with the raw tokens ``citing`` and ``cited``."""
    tokens = with_columns_evaluated_once(
        lines,
        citing=_extract_group(_PAIR_PATTERN, 1),
        cited=_extract_group(_PAIR_PATTERN, 2),
    )
    return tokens.drop("line_text").filter(F.col("citing") != "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``line_class`` and flags for whether the lenient and strict modes accept it."""
    text, first, second, third = (
        F.col(name) for name in ("line_text", "first", "second", "third")
    )
    tokens = with_columns_evaluated_once(
        lines,
        first=_extract_group(_FIRST_TOKENS_PATTERN, 1),
        second=_extract_group(_FIRST_TOKENS_PATTERN, 2),
        third=_extract_group(_FIRST_TOKENS_PATTERN, 3),
    )
    has_ids = to_integer(first).isNotNull() & to_integer(second).isNotNull()
    line_class = (
        F.when(text.startswith("#"), "comment")
        .when(first == "", "blank")
        .when(second == "", "one_token")
        .when(~F.col("has_ids"), "not_integer")
        .when(third != "", "extra_tokens")
        .otherwise("clean")
    )
    return with_columns_evaluated_once(tokens, has_ids=has_ids).select(
        *lines.columns,
        line_class.alias("line_class"),
        (F.col("has_ids") & text.startswith(first)).alias("is_lenient"),
        (~text.startswith("#") & (second != "") & (third == "")).alias("is_strict"),
    )


def aggregate_lines(classified_lines: DataFrame) -> DataFrame:
    """Aggregate lines by class into ``n_lines`` counts, keeping malformed lines as individual rows."""
    detail_cols = {
        name: F.when(is_malformed(), F.col(name)) for name in ("line_no", "line_text")
    }
    return (
        classified_lines.withColumns(detail_cols)
        .groupBy(*classified_lines.columns)
        .agg(F.count("*").alias("n_lines"))
    )


def is_malformed() -> Column:
    """Return whether a classified line is a data line with a missing or non-integer node id."""
    return F.col("line_class").isin("one_token", "not_integer")


def count_line_classes(line_counts: DataFrame, *keys: str) -> DataFrame:
    """Count the lines in each class and the lines accepted by each parsing mode."""
    conditions = {name: F.col("line_class") == name for name in LINE_CLASSES}
    conditions |= {"lenient": F.col("is_lenient"), "strict": F.col("is_strict")}
    return line_counts.groupBy(*keys).agg(
        F.sum("n_lines").alias("n_lines"),
        *(
            F.sum(F.when(condition, F.col("n_lines")).otherwise(0)).alias(f"n_{name}")
            for name, condition in conditions.items()
        ),
    )


def _extract_group(pattern: str, index: int) -> Column:
    return F.regexp_extract("line_text", pattern, index)
