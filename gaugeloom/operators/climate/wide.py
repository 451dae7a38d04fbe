"""Operators for parsed wide-format climate rows, with 36 monthly columns per variable and date range.

Revised rows are redelivered. The *latest* row for a community, kind, scenario, resolution and
date range is the one with the highest ``row_id``; *kind* is the normalised ``data_type``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeloom.functions.text import (
    normalise_text,
    default_if_empty,
    to_number,
    trim_whitespace,
)
from gaugeloom.functions.times import midpoint_year, month_start
from gaugeloom.operators.climate.series import (
    MONTH_COLUMNS,
    MONTHS,
    POINT_KEY,
    STATISTICS,
    TAG_DEFAULTS,
    TAGS,
    field_prefix,
)
from gaugeloom.operators.joins import attach
from gaugeloom.operators.rows import with_columns_evaluated_once, get_latest_per_key

BASELINE_SPAN = "Historical"
NORMAL_KINDS = ("temperature", "precipitation")
VALIDATION_RULES = (
    "no_year",
    "no_values",
    "bad_number",
    "disorder",
    "bad_position",
    "superseded",
)
_KEY_COLUMNS = (*TAGS, "kind")
_MEAN_COLUMNS = tuple(f"{month}mean" for month in MONTHS)


def unpivot(wide_df: DataFrame) -> DataFrame:
    """Unpivot to one point per numeric monthly value, dated in the midpoint year of the row's date range."""
    long_df = (
        with_columns_evaluated_once(wide_df, year=midpoint_year(F.col("daterange")))
        .filter(F.col("year").isNotNull())
        .withColumns(
            {
                tag: default_if_empty(F.col(tag), default)
                for tag, default in TAG_DEFAULTS.items()
            }
        )
        .withColumn("prefix", field_prefix(F.col("data_type")))
        .select(
            "row_id",
            *TAGS,
            "prefix",
            "year",
            F.posexplode(F.array(*MONTH_COLUMNS)).alias("position", "cell"),
        )
    )
    month = (F.col("position") / len(STATISTICS)).cast("int") + 1
    statistic = F.get(F.lit(list(STATISTICS)), F.col("position") % len(STATISTICS))
    return (
        with_columns_evaluated_once(long_df, point_value=to_number(F.col("cell")))
        .filter(F.col("point_value").isNotNull())
        .select(
            "row_id",
            *TAGS,
            F.concat_ws("_", "prefix", statistic).alias("field"),
            month_start(F.col("year"), month).alias("point_time"),
            "point_value",
        )
    )


def find_rule_violations(wide_df: DataFrame) -> DataFrame:
    """Return ``row_id`` and ``rule_name`` for each validation rule that a row fails."""

    def is_in_range(col_name: str, limit: int) -> Column:
        return (F.abs(to_number(F.col(col_name))) <= limit).eqNullSafe(True)

    flagged = with_columns_evaluated_once(
        wide_df,
        no_year=midpoint_year(F.col("daterange")).isNull(),
        bad_position=~(is_in_range("latitude", 90) & is_in_range("longitude", 180)),
    )
    row_cols = ("row_id", "no_year", "bad_position")
    monthly = flagged.select(
        *row_cols, F.stack(F.lit(len(MONTHS)), *MONTH_COLUMNS).alias(*STATISTICS)
    )
    value_cols = {statistic: F.col(f"{statistic}_value") for statistic in STATISTICS}
    low, mean, high = value_cols.values()
    parse_errors = (
        (trim_whitespace(F.col(statistic)) != "") & value.isNull()
        for statistic, value in value_cols.items()
    )
    latest_ids = (
        _with_kind(wide_df)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.max("row_id").alias("standing_id"))
        .select("standing_id")
    )
    rule_results = (
        with_columns_evaluated_once(
            monthly,
            **{
                f"{statistic}_value": to_number(F.col(statistic))
                for statistic in STATISTICS
            },
        )
        .groupBy(*row_cols)
        .agg(
            (F.count(F.coalesce(low, mean, high)) == 0).alias("no_values"),
            F.bool_or(F.greatest(*parse_errors)).alias("bad_number"),
            F.bool_or((low > mean) | (low > high) | (mean > high)).alias("disorder"),
        )
        .join(latest_ids, F.col("row_id") == F.col("standing_id"), "left")
        .withColumn("superseded", F.col("standing_id").isNull())
    )
    failed_rules = F.array(*(F.when(F.col(rule), rule) for rule in VALIDATION_RULES))
    return rule_results.select(
        "row_id", F.explode(failed_rules).alias("rule_name")
    ).filter(F.col("rule_name").isNotNull())


def get_latest_projections(
    wide_df: DataFrame, keys: Sequence[str] = _KEY_COLUMNS
) -> DataFrame:
    """Return the latest row per key among those that have a ``mid_year``, with its twelve monthly ``means``."""
    projections = _with_kind(wide_df).filter(
        midpoint_year(F.col("daterange")).isNotNull()
    )
    return get_latest_per_key(projections, keys, "row_id").select(
        "row_id",
        "country",
        "region_name",
        *_KEY_COLUMNS,
        midpoint_year(F.col("daterange")).alias("mid_year"),
        _parse_numbers(_MEAN_COLUMNS).alias("means"),
    )


def get_latest_baselines(
    wide_df: DataFrame, keys: Sequence[str] = ("community", "kind")
) -> DataFrame:
    """Return the twelve monthly ``normals`` from the latest historical row per key."""
    historical = (
        _with_kind(wide_df)
        .filter(F.col("daterange") == BASELINE_SPAN)
        .dropna(subset=list(keys))
    )
    return get_latest_per_key(historical, keys, "row_id").select(
        *keys, _parse_numbers(_MEAN_COLUMNS).alias("normals")
    )


def compare_to_baseline(wide_df: DataFrame) -> DataFrame:
    """Compare each projected monthly mean with the baseline for the same community, kind and resolution."""
    join_keys = ("community", "kind", "resolution")
    joined = attach(
        get_latest_projections(wide_df),
        get_latest_baselines(wide_df, join_keys),
        join_keys,
    )
    monthly = joined.select(
        "*", F.posexplode(F.arrays_zip("normals", "means")).alias("position", "month")
    )
    return monthly.select(
        "row_id",
        (F.col("position") + 1).alias("month_no"),
        "community",
        "kind",
        "scenario",
        "mid_year",
        F.col("month.normals").alias("baseline_value"),
        F.col("month.means").alias("projected_value"),
        (F.col("month.means") - F.col("month.normals")).alias("change_value"),
    ).filter(F.col("change_value").isNotNull())


def summarise_regions(wide_df: DataFrame) -> DataFrame:
    """Aggregate projected monthly means by region, by country and overall."""
    group_cols = ["kind", "scenario", "mid_year"]
    area_cols = ["country", "region_name"]
    row_stats = (
        with_columns_evaluated_once(
            get_latest_projections(wide_df), means=F.array_compact("means")
        )
        .filter(F.size("means") > 0)
        .select(
            *group_cols,
            *area_cols,
            "community",
            F.size("means").alias("n_values"),
            F.aggregate("means", F.lit(0.0), lambda acc, value: acc + value).alias(
                "total"
            ),
            F.array_min("means").alias("min_value"),
            F.array_max("means").alias("max_value"),
        )
    )
    level = F.when(F.grouping("country") == 1, "all").when(
        F.grouping("region_name") == 1, "country"
    )
    measures = {
        "n_communities": F.count_distinct("community"),
        "n_values": F.sum("n_values"),
        "mean_value": F.sum("total") / F.sum("n_values"),
        "min_value": F.min("min_value"),
        "max_value": F.max("max_value"),
    }
    return (
        row_stats.groupingSets(
            [group_cols + area_cols, group_cols + area_cols[:1], group_cols],
            *group_cols,
            *area_cols,
        )
        .agg(
            level.otherwise("region").alias("area_level"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("area_level", *area_cols, *group_cols, *measures)
    )


def compute_departures_from_normal(points: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Subtract the community's monthly normal from each observed monthly temperature and precipitation value."""
    normals = (
        get_latest_baselines(wide_df)
        .filter(F.col("kind").isin(*NORMAL_KINDS))
        .select("community", F.concat("kind", F.lit("_mean")).alias("field"), "normals")
    )
    observed = points.filter(
        F.col("field").isin(*(f"{kind}_mean" for kind in NORMAL_KINDS))
    )
    normal = F.get("normals", F.month("point_time") - 1)
    return attach(observed, normals, ["community", "field"], "left").select(
        *POINT_KEY,
        "point_value",
        normal.alias("normal_value"),
        (F.col("point_value") - normal).alias("departure"),
    )


def _with_kind(wide_df: DataFrame) -> DataFrame:
    return wide_df.withColumn("kind", normalise_text(F.col("data_type")))


def _parse_numbers(columns: Iterable[str]) -> Column:
    return F.transform(F.array(*columns), to_number)
