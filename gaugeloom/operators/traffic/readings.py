"""Parse the lines of vehicle-count CSV exports into readings.

Publishers rename and reorder columns between exports, so each file's header is matched against
lists of known aliases, and its rows are read using the resolved column positions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.text import (
    get_cell,
    find_first_column,
    header_names,
    default_if_empty,
    find_column_index,
    split_cells,
    to_count,
    trim_whitespace,
)
from gaugeloom.functions.times import TIMESTAMP_FORMATS, parse_timestamp
from gaugeloom.operators.joins import attach
from gaugeloom.operators.rows import with_columns_evaluated_once
from gaugeloom.scratch import Checkpoint, save
from gaugeloom.sources.lines import strip_bom

# Known header aliases for each field, in order of preference.
HEADER_ALIASES = {
    "sensor": (
        "atd device id",
        "atd_device_id",
        "detector id",
        "device id",
        "kits id",
        "camera id",
        "sensor id",
    ),
    "time": (
        "read date",
        "read_date",
        "reading datetime",
        "curdatetime",
        "published date",
        "timestamp",
        "datetime",
    ),
    "volume": ("volume", "vehicle count", "count", "total volume"),
}
# Optional columns that are passed through as strings.
EXTRA_HEADERS = (
    "intersection name",
    "direction",
    "movement",
    "speed average",
    "day of week",
    "time bin",
)
EXTRA_COLUMNS = tuple(header.replace(" ", "_") for header in EXTRA_HEADERS)

UNKNOWN_SENSOR = "unknown"


@dataclass(frozen=True)
class TrafficExports:
    """The data rows of CSV exports (``rows``) and each file's resolved column positions (``files``)."""

    rows: DataFrame
    files: Checkpoint

    @classmethod
    def parse(cls, lines: DataFrame) -> TrafficExports:
        """Resolve each file's header, which is its first line."""
        headers = F.col("names")
        files_df = (
            strip_bom(lines.filter(F.col("line_no") == 1))
            .select("file_name", header_names(F.col("line_text")).alias("names"))
            .withColumns(
                {
                    f"{field}_column": find_first_column(headers, aliases)
                    for field, aliases in HEADER_ALIASES.items()
                }
            )
            .withColumns(
                {
                    "extras": F.array_intersect(F.lit(sorted(EXTRA_HEADERS)), headers),
                    "usable": F.col("time_column").isNotNull()
                    & F.col("volume_column").isNotNull(),
                    **{
                        f"{field}_position": find_column_index(
                            headers, F.col(f"{field}_column")
                        )
                        for field in HEADER_ALIASES
                    },
                    **{
                        f"{field}_position": find_column_index(headers, header)
                        for field, header in zip(EXTRA_COLUMNS, EXTRA_HEADERS)
                    },
                }
            )
            .drop("names")
        )
        rows_df = lines.filter((F.col("line_no") > 1) & (F.col("line_text") != ""))
        return cls(rows_df, save(files_df, n_refused=F.count_if(~F.col("usable"))))

    @property
    def n_refused(self) -> int:
        """The number of rejected files; see ``refused_files``."""
        return self.files.facts["n_refused"]

    def refused_files(self) -> DataFrame:
        """Return the files rejected for a missing time or volume column."""
        return self.files.rows.filter(~F.col("usable")).select(
            "file_name", "time_column", "volume_column"
        )

    def header_report(self) -> DataFrame:
        """Return each file's resolved sensor, time and volume columns, and its row count."""
        row_counts_df = self.rows.groupBy("file_name").agg(F.count("*").alias("n_rows"))
        files_df = self.files.rows.select(
            "file_name",
            *(f"{field}_column" for field in HEADER_ALIASES),
            "extras",
            "usable",
        )
        return files_df.join(row_counts_df, "file_name", "left").fillna(0)

    def readings(self) -> DataFrame:
        """Return the rows with a valid time and volume. Optional columns missing from a file are null."""
        return (
            self._parsed()
            .filter(F.col("moment").isNotNull() & F.col("volume").isNotNull())
            .select(
                "file_name",
                "line_no",
                default_if_empty(
                    trim_whitespace(_get_cell("sensor")), UNKNOWN_SENSOR
                ).alias("sensor_id"),
                "moment",
                F.unix_millis("moment").alias("event_ts_ms"),
                "volume",
                *(_get_cell(field).alias(field) for field in EXTRA_COLUMNS),
            )
        )

    def rejects(self) -> DataFrame:
        """Return the invalid data rows, each with the first rejection ``reason`` that applies."""
        reject_reason = (
            F.when(~F.col("usable"), "unusable_file")
            .when(F.col("moment").isNull(), "bad_time")
            .when(F.col("volume").isNull(), "bad_volume")
        )
        classified_df = self._parsed().select(
            "file_name", "line_no", reject_reason.alias("reason"), "line_text"
        )
        return classified_df.filter(F.col("reason").isNotNull())

    def _parsed(self) -> DataFrame:
        cells_df = (
            attach(self.rows, self.files, ["file_name"])
            .withColumn("cells", split_cells(F.col("line_text")))
            .withColumns(
                {
                    "time_text": trim_whitespace(_get_cell("time")),
                    "volume_text": _get_cell("volume"),
                }
            )
        )
        event_time = parse_timestamp(F.col("time_text"), TIMESTAMP_FORMATS)
        volume = to_count(F.col("volume_text"))
        return with_columns_evaluated_once(cells_df, moment=event_time, volume=volume)


def _get_cell(field: str) -> Column:
    return get_cell(F.col("cells"), F.col(f"{field}_position"))
