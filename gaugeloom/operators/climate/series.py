"""Point data model: one row per series and timestamp, with each series keyed by four tags and a field.

Raw points arrive as an append-only write log. A later write to the same point overwrites an
earlier one, unless its value is invalid. Null is treated as an ordinary tag value.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import is_finite
from gaugeloom.functions.text import normalise_text, default_if_empty
from gaugeloom.functions.times import timestamp_literal
from gaugeloom.operators.rows import get_latest_per_key

MEASUREMENT = "climate"
TAGS = ("community", "scenario", "resolution", "daterange")
SERIES_KEY = (*TAGS, "field")
POINT_KEY = (*SERIES_KEY, "point_time")

# Default values for empty tags in a wide-format export.
TAG_DEFAULTS = {
    "community": "Fairbanks",
    "scenario": "historical",
    "resolution": "n/a",
    "daterange": "n/a",
}

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)
STATISTICS = ("min", "mean", "max")
MONTH_COLUMNS = tuple(month + statistic for month in MONTHS for statistic in STATISTICS)

# Time range covered by analyses: historical observations followed by projections.
RECORD_START = datetime(1900, 1, 1, tzinfo=UTC)
PROJECTIONS_END = datetime(2100, 1, 1, tzinfo=UTC)


def field_prefix(data_type: Column) -> Column:
    """Return the field name prefix for a variable, e.g. ``snow_depth`` for ``Snow Depth``."""
    return default_if_empty(
        F.replace(normalise_text(data_type), F.lit(" "), F.lit("_")), "value"
    )


def has_valid_value() -> Column:
    """Return a predicate that is true when ``point_value`` is not null, NaN or infinite."""
    return F.col("point_value").isNotNull() & is_finite(F.col("point_value"))


def filter_valid_writes(writes: DataFrame, measurement: str = MEASUREMENT) -> DataFrame:
    """Return the writes for ``measurement`` that have a valid value."""
    return writes.filter((F.col("measurement") == measurement) & has_valid_value())


def filter_time_range(
    points: DataFrame, start: datetime | None, stop: datetime | None
) -> DataFrame:
    """Filter points to ``[start, stop)``; ``None`` leaves that side unbounded."""
    if start is not None:
        points = points.filter(F.col("point_time") >= timestamp_literal(start))
    if stop is not None:
        points = points.filter(F.col("point_time") < timestamp_literal(stop))
    return points


def get_latest_points(
    writes: DataFrame,
    start: datetime | None,
    stop: datetime | None,
    measurement: str = MEASUREMENT,
) -> DataFrame:
    """Deduplicate a write log to the latest valid value of each point in ``[start, stop)``."""
    valid_writes = filter_time_range(
        filter_valid_writes(writes, measurement), start, stop
    )
    return get_latest_per_key(valid_writes, POINT_KEY, "write_seq").select(
        *POINT_KEY, "point_value"
    )


def compute_series_statistics(points: DataFrame) -> DataFrame:
    """Compute the count, time range, mean, sample standard deviation, min and max of each series."""
    return points.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("n_points"),
        F.min("point_time").alias("first_time"),
        F.max("point_time").alias("last_time"),
        F.avg("point_value").alias("mean_value"),
        F.stddev_samp("point_value").alias("sd_value"),
        F.min("point_value").alias("min_value"),
        F.max("point_value").alias("max_value"),
    )


def audit_writes(writes: DataFrame) -> DataFrame:
    """Count writes by outcome for each measurement and series.

    ``n_writes`` is the sum of four counts: rejected writes, the first value of each point, additional
    distinct values (revisions), and duplicates of a value already written to that point (resends).
    """
    value = F.when(has_valid_value(), F.col("point_value")).alias("value")
    n_rejected = F.sum("n_refused")
    n_values = F.sum("n_values")
    n_points = F.count_if(F.col("n_values") > 0)
    return (
        writes.groupBy("measurement", *POINT_KEY, value)
        .agg(
            F.count("*").alias("n_writes"),
            F.count_if(~has_valid_value()).alias("n_refused"),
        )
        .groupBy("measurement", *POINT_KEY)
        .agg(
            F.sum("n_writes").alias("n_writes"),
            n_rejected.alias("n_refused"),
            F.count("value").alias("n_values"),
            (F.max("value") - F.min("value")).alias("spread"),
        )
        .groupBy("measurement", *SERIES_KEY)
        .agg(
            F.sum("n_writes").alias("n_writes"),
            n_rejected.alias("n_refused"),
            n_points.alias("n_points"),
            (n_values - n_points).alias("n_revisions"),
            (F.sum("n_writes") - n_rejected - n_values).alias("n_resends"),
            F.max("spread").alias("largest_revision"),
        )
    )


def latest_writes(writes: DataFrame) -> DataFrame:
    """Return the latest write of the most recent point in each series."""
    selected = writes.select(*POINT_KEY, "point_value", "write_seq", "written_at")
    return get_latest_per_key(selected, SERIES_KEY, F.struct("point_time", "write_seq"))
