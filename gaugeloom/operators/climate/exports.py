"""Parse the lines of climate CSV exports into time series points.

Each file's layout is inferred from its header. A *wide* file has a row per variable and year range, and
columns for months; a *long* file has a row per date, and columns for variables. The header is
reduced to a list of value columns, so one query plan handles any number of files in both layouts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeloom.functions.text import (
    get_cell,
    find_first_column,
    header_names,
    is_number,
    default_if_empty,
    find_column_index,
    split_cells,
    to_number,
    trim_whitespace,
    unquoted,
)
from gaugeloom.functions.times import (
    DATE_FORMATS,
    midpoint_year,
    month_start,
    parse_timestamp,
)
from gaugeloom.operators.climate.series import (
    MEASUREMENT,
    MONTHS,
    POINT_KEY,
    STATISTICS,
    TAG_DEFAULTS,
    TAGS,
    field_prefix,
)
from gaugeloom.operators.joins import attach
from gaugeloom.operators.rows import with_columns_evaluated_once, get_latest_per_key
from gaugeloom.scratch import Checkpoint, save
from gaugeloom.sources.lines import strip_bom

# Header names of a long file's date column, in order of preference.
DATE_COLUMNS = ("date", "time", "timestamp", "datetime")
_METADATA_COLUMNS = (*TAGS, "type", "decade")
_MONTH_COLUMN = rf"\A(?:{'|'.join(MONTHS)})(?:{'|'.join(STATISTICS)})?\z"
_SKIPPED_LINE = r"\A[ \t]*+(?:#|\z)"


@dataclass(frozen=True)
class ClimateExports:
    """Numbered export ``lines``, with per-file metadata (layout and line counts) in ``files``."""

    lines: DataFrame
    files: Checkpoint

    @classmethod
    def parse(cls, lines: DataFrame, sites: DataFrame | None = None) -> ClimateExports:
        """Detect each file's layout. ``sites`` (file_name, site) maps long files to their community."""
        lines = strip_bom(lines.select("file_name", "line_no", "line_text"))
        lines = lines.withColumn("is_skipped", F.col("line_text").rlike(_SKIPPED_LINE))
        files = _describe_files(lines)
        if sites is None:
            files = files.withColumn("site", F.lit(None).cast("string"))
        else:
            files = files.join(sites.select("file_name", "site"), "file_name", "left")
        files = files.fillna({"site": TAG_DEFAULTS["community"]})
        return cls(lines, save(files, n_refused=F.count_if(F.col("layout") == "none")))

    @property
    def n_refused(self) -> int:
        """The number of rejected files; see ``refused_files``."""
        return self.files.facts["n_refused"]

    def refused_files(self) -> DataFrame:
        """Return the name and header of each file rejected for having neither month columns nor a date column."""
        return self.files.rows.filter(F.col("layout") == "none").select(
            "file_name", "header"
        )

    def points(self) -> DataFrame:
        """Return the points, deduplicated by series and timestamp to keep the last value in file order."""
        is_wide = F.col("layout") == "wide"
        tags = {
            tag: F.when(is_wide, default_if_empty(_cell(tag), default))
            for tag, default in TAG_DEFAULTS.items()
        }
        tags["community"] = tags["community"].otherwise(F.col("site"))
        cells = (
            self._data_rows()
            .filter(_has_time())
            .withColumns(
                {
                    **tags,
                    "prefix": F.when(is_wide, field_prefix(_cell("type"))).otherwise(
                        ""
                    ),
                }
            )
            .select("*", F.inline("value_columns"))
        )
        non_empty = with_columns_evaluated_once(
            cells, cell=get_cell(F.col("cells"), F.col("position"))
        ).filter(F.col("cell") != "")
        values = (
            with_columns_evaluated_once(non_empty, point_value=to_number(F.col("cell")))
            .filter(F.col("point_value").isNotNull())
            .select(
                *TAGS,
                F.concat("prefix", "label").alias("field"),
                F.coalesce("date", month_start(F.col("year"), F.col("month"))).alias(
                    "point_time"
                ),
                "point_value",
                (F.col("lines_before") + F.col("line_no")).alias("origin"),
            )
        )
        latest = get_latest_per_key(values, POINT_KEY, "origin")
        return latest.select(
            F.lit(MEASUREMENT).alias("measurement"), *POINT_KEY, "point_value"
        )

    def row_outcomes(self) -> DataFrame:
        """Return ``n_values`` per data row, plus the rejection ``reason`` and line text for rows with no values."""
        raw_cells = F.transform(
            "value_columns.position", lambda position: F.get("cells", position)
        )
        non_empty = F.transform(
            F.filter(raw_cells, lambda raw_cell: raw_cell != ""), unquoted
        )
        numbers = F.filter(non_empty, is_number)
        rows = with_columns_evaluated_once(
            self._data_rows(),
            n_values=F.when(_has_time(), F.size(numbers)).otherwise(0),
        )
        reason = (
            F.when(F.col("layout") == "none", "unknown_layout")
            .when(~_has_time(), "no_time")
            .when(F.col("n_values") == 0, "no_value")
        )
        dropped_text = F.when(F.col("n_values") == 0, F.col("line_text"))
        return rows.select(
            "file_name",
            "line_no",
            "n_values",
            reason.alias("reason"),
            dropped_text.alias("line_text"),
        )

    def audit(self, outcomes: DataFrame) -> DataFrame:
        """Aggregate the result of ``row_outcomes`` into per-file audit counts."""
        counts = outcomes.groupBy("file_name").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("reason") == "no_time").alias("n_no_time"),
            F.count_if(F.col("reason") == "no_value").alias("n_no_value"),
            F.sum("n_values").alias("n_values"),
        )
        files = self.files.rows.select(
            "file_name", "layout", "date_column", "n_skipped"
        )
        return files.join(counts, "file_name", "left").fillna(0)

    def _data_rows(self) -> DataFrame:
        """Return the data rows with their file metadata, split ``cells``, and parsed ``year`` or ``date``."""
        rows = attach(
            self.lines.filter(~F.col("is_skipped")), self.files, ["file_name"]
        )
        rows = rows.filter(F.col("line_no") > F.col("header_no")).withColumn(
            "cells", split_cells(F.col("line_text"))
        )
        rows = rows.withColumns(
            {
                "span": default_if_empty(_cell("daterange"), _cell("decade")),
                "date_text": trim_whitespace(_cell("date")),
            }
        )
        return with_columns_evaluated_once(
            rows,
            year=F.when(F.col("layout") == "wide", midpoint_year(F.col("span"))),
            date=parse_timestamp(F.col("date_text"), DATE_FORMATS),
        )


def _describe_files(lines: DataFrame) -> DataFrame:
    content_line_no = F.when(~F.col("is_skipped"), F.col("line_no"))
    names = F.col("names")
    is_wide = F.exists(names, lambda name: name.rlike(_MONTH_COLUMN))
    is_long = F.col("date_column").isNotNull()
    return (
        lines.groupBy("file_name")
        .agg(
            F.min(content_line_no).alias("header_no"),
            F.min_by("line_text", content_line_no).alias("header"),
            F.count_if("is_skipped").alias("n_skipped"),
            F.max("line_no").alias("n_lines"),
        )
        # This offset gives each line a global sequence number, so deduplication can aggregate without sorting.
        .withColumn(
            "lines_before",
            F.sum("n_lines").over(Window.orderBy("file_name")) - F.col("n_lines"),
        )
        .withColumn("names", header_names(F.col("header")))
        .withColumn(
            "date_column", F.when(~is_wide, find_first_column(names, DATE_COLUMNS))
        )
        .withColumns(
            {
                "layout": F.when(is_wide, "wide")
                .when(is_long, "long")
                .otherwise("none"),
                "value_columns": F.when(is_wide, _month_columns(names)).when(
                    is_long, _variable_columns(names)
                ),
                "date_position": find_column_index(names, F.col("date_column")),
                **{
                    f"{name}_position": find_column_index(names, name)
                    for name in _METADATA_COLUMNS
                },
            }
        )
        .drop("names", "n_lines")
    )


def _month_columns(names: Column) -> Column:
    """Return a wide header's value columns. A bare month is included only if it has no min, mean or max column."""

    def is_value_column(name: Column) -> Column:
        statistic_names = F.array(
            *(F.concat(name, F.lit(statistic)) for statistic in STATISTICS)
        )
        return name.rlike(_MONTH_COLUMN) & ~F.arrays_overlap(names, statistic_names)

    def build_column_spec(name: Column) -> Column:
        month = F.left(name, F.lit(3))
        statistic = F.substr(name, F.lit(4))
        suffix = F.when(statistic == "", "").otherwise(F.concat(F.lit("_"), statistic))
        return _value_column(
            find_column_index(names, name),
            suffix,
            F.array_position(F.lit(list(MONTHS)), month),
        )

    return F.transform(
        F.filter(F.array_distinct(names), is_value_column), build_column_spec
    )


def _variable_columns(names: Column) -> Column:
    """Return a long header's value columns: every column except the date."""
    variables = F.array_except(names, F.array("date_column"))
    return F.transform(
        variables,
        lambda name: _value_column(find_column_index(names, name), name, F.lit(None)),
    )


def _value_column(position: Column, label: Column, month: Column) -> Column:
    return F.struct(
        position.alias("position"),
        label.alias("label"),
        month.cast("int").alias("month"),
    )


def _cell(name: str) -> Column:
    return get_cell(F.col("cells"), F.col(f"{name}_position"))


def _has_time() -> Column:
    return F.col("year").isNotNull() | F.col("date").isNotNull()
