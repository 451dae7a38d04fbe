"""Anomaly detection for climate time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import is_outlier
from gaugeloom.operators.climate.series import POINT_KEY, SERIES_KEY
from gaugeloom.operators.joins import attach, equi_join
from gaugeloom.operators.scans import count_before, with_running_aggregates, sum_before
from gaugeloom.scratch import Checkpoint, save

# The relative rank error of the quantile sketches is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


def flag_outliers(
    points: DataFrame, group_cols: Sequence[str], sigmas: float = 2.0
) -> DataFrame:
    """Add the ``mean`` and sample ``sd`` per ``group_cols`` group, and an ``is_outlier`` flag.

    The statistics are aggregated and joined back, because a window would put a whole group into one task.
    If ``group_cols`` is empty, they are computed over all points.
    """
    aggregates = {"mean": F.avg("point_value"), "sd": F.stddev_samp("point_value")}
    if group_cols:
        points = save(points).rows
        group_stats = points.groupBy(*group_cols).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        with_stats = attach(points, group_stats, group_cols, nulls_match=True)
    else:
        checkpoint = save(points, **aggregates)
        with_stats = checkpoint.rows.withColumns(
            {
                name: F.lit(value).cast("double")
                for name, value in checkpoint.facts.items()
            }
        )
    exceeds_threshold = (F.col("sd") > 0) & is_outlier(
        F.col("point_value"), F.col("mean"), F.col("sd"), sigmas
    )
    return with_stats.withColumn("is_outlier", exceeds_threshold.eqNullSafe(True))


def find_field_anomalies(points: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Return the points that are outliers for their field, pooled over all tags."""
    return (
        flag_outliers(points.select(*POINT_KEY, "point_value"), ["field"], sigmas)
        .filter("is_outlier")
        .select(
            *POINT_KEY,
            "point_value",
            F.col("mean").alias("field_mean"),
            F.col("sd").alias("field_sd"),
        )
    )


def find_seasonal_anomalies(points: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Return the points that are outliers for their series and calendar month."""
    with_month = points.withColumn("month", F.month("point_time"))
    return (
        flag_outliers(with_month, [*SERIES_KEY, "month"], sigmas)
        .filter("is_outlier")
        .select(
            *POINT_KEY,
            "point_value",
            F.col("mean").alias("season_mean"),
            F.col("sd").alias("season_sd"),
            ((F.col("point_value") - F.col("mean")) / F.col("sd")).alias("z_score"),
        )
    )


def find_anomaly_episodes(points: DataFrame, sigmas: float = 2.0) -> DataFrame:
    """Return runs of consecutive outliers on the same side of their series' mean.

    Uses gaps and islands: two high points share a run if and only if the same number of non-high points precede them.
    """
    is_high = F.col("side") == "high"
    side = (
        F.when(~F.col("is_outlier"), "usual")
        .when(F.col("point_value") > F.col("mean"), "high")
        .otherwise("low")
    )
    classified = flag_outliers(points, SERIES_KEY, sigmas).select(
        *POINT_KEY, "point_value", side.alias("side")
    )
    with_counts = with_running_aggregates(
        classified,
        F.unix_micros("point_time"),
        keys=SERIES_KEY,
        not_high=count_before(~is_high),
        not_low=count_before(F.col("side") != "low"),
    )
    return (
        with_counts.filter(F.col("side") != "usual")
        .groupBy(
            *SERIES_KEY,
            "side",
            F.when(is_high, F.col("not_high")).otherwise(F.col("not_low")).alias("run"),
        )
        .agg(
            F.min("point_time").alias("start_time"),
            F.max("point_time").alias("end_time"),
            F.count("*").alias("n_points"),
            F.when(is_high, F.max("point_value"))
            .otherwise(F.min("point_value"))
            .alias("peak_value"),
        )
        .select(*SERIES_KEY, "start_time", "end_time", "side", "n_points", "peak_value")
    )


def compute_quantile_bands(points: DataFrame) -> DataFrame:
    """Approximate the 5th, 50th and 95th percentiles per field and calendar month with mergeable sketches."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    bands = F.percentile_approx(
        "point_value", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return points.groupBy("field", F.month("point_time").alias("month_no")).agg(
        F.count("*").alias("n_points"),
        *(bands[index].alias(name) for index, name in enumerate(quantiles)),
    )


def get_prior_stats(writes: DataFrame, stored_stats: DataFrame) -> DataFrame:
    """Return the running statistics of each series in ``writes``, as they were before those writes.

    The statistics are the series' first value as ``anchor``, and the count, sum and sum of squares of
    all offsets from it. Offsets keep the variance numerically stable when the values are large and close
    together, and exactly zero when they are equal. A series missing from ``stored_stats`` starts at zero.
    """
    first_values = writes.groupBy(*SERIES_KEY).agg(
        F.min_by("point_value", "write_seq").alias("first_value")
    )
    return (
        equi_join(first_values, stored_stats, SERIES_KEY, "left", nulls_match=True)
        .select(
            *SERIES_KEY,
            F.coalesce("anchor", "first_value").alias("anchor"),
            "n_seen",
            "total",
            "squares",
        )
        .fillna(0)
    )


def update_running_stats(writes: DataFrame, prior_stats: Checkpoint) -> DataFrame:
    """Return the statistics from ``get_prior_stats``, updated with ``writes``."""
    offset = F.col("point_value") - F.col("anchor")
    return (
        attach(writes, prior_stats, SERIES_KEY, nulls_match=True)
        .groupBy(*SERIES_KEY, "anchor")
        .agg(
            (F.max("n_seen") + F.count("*")).alias("n_seen"),
            (F.max("total") + F.sum(offset)).alias("total"),
            (F.max("squares") + F.sum(offset * offset)).alias("squares"),
        )
    )


def alerts(
    writes: DataFrame,
    prior_stats: Checkpoint,
    sigmas: float = 2.0,
    min_history: int = 30,
) -> DataFrame:
    """Return the writes that are outliers relative to all earlier writes of their series."""
    offset = F.col("point_value") - F.col("anchor")
    running_stats = with_running_aggregates(
        attach(
            writes.select("write_seq", *POINT_KEY, "point_value"),
            prior_stats,
            SERIES_KEY,
            nulls_match=True,
        ),
        F.col("write_seq"),
        keys=SERIES_KEY,
        n_recent=count_before(),
        recent_total=sum_before(offset),
        recent_squares=sum_before(offset * offset),
    )
    n = F.col("n_seen") + F.col("n_recent")
    total = F.col("total") + F.col("recent_total")
    sum_squares = F.col("squares") + F.col("recent_squares")
    mean_offset = F.try_divide(total, n)
    sd = F.sqrt(
        F.try_divide(F.greatest(sum_squares - total * mean_offset, F.lit(0.0)), n - 1)
    )
    return running_stats.filter(
        (n >= min_history) & is_outlier(offset, mean_offset, sd, sigmas)
    ).select(
        "write_seq",
        *POINT_KEY,
        "point_value",
        n.alias("n_history"),
        (F.col("anchor") + mean_offset).alias("history_mean"),
        sd.alias("history_sd"),
    )
