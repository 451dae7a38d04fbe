"""Statistical models of climate series: trends, forecasts, climate zones and analogues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugeloom.functions.numbers import TOLERANCE, uniform_hash
from gaugeloom.functions.times import month_start
from gaugeloom.operators.climate.rollups import compute_monthly_values
from gaugeloom.operators.climate.series import MONTHS, SERIES_KEY
from gaugeloom.operators.climate.wide import (
    NORMAL_KINDS,
    get_latest_baselines,
    get_latest_projections,
)
from gaugeloom.operators.clustering import k_means, standardise_features
from gaugeloom.operators.joins import attach
from gaugeloom.operators.nearest import distance, find_nearest_points
from gaugeloom.operators.scans import count_before, with_running_aggregates
from gaugeloom.scratch import save

# Half-life of the exponential decay applied to the forecast's training weights.
_HALF_LIFE_YEARS = 30
# Training values are clipped to within this many median absolute deviations of their calendar month's median.
_SPIKE_LIMIT = 4.0
_N_FEATURES = len(NORMAL_KINDS) * len(MONTHS)


def fit_trends(points: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares linear trend to the yearly means of each series.

    Only years with all twelve months are used, and months are weighted equally, so that missing winters
    or a densely sampled month do not create a spurious trend.
    """
    value = F.col("value")
    years_since_2000 = F.col("year") - 2000
    return (
        compute_monthly_values(points)
        .groupBy(*SERIES_KEY, "year")
        .agg(F.count("*").alias("n_months"), F.avg(value).alias("value"))
        .filter(F.col("n_months") == len(MONTHS))
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("n_years"),
            (10 * F.regr_slope(value, years_since_2000)).alias("slope_per_decade"),
            F.regr_intercept(value, years_since_2000).alias("level_2000"),
            F.when(
                F.max(value) - F.min(value) > TOLERANCE,
                F.regr_r2(value, years_since_2000),
            ).alias("r_squared"),
        )
        .filter(F.col("n_years") >= min_years)
    )


def forecast_monthly_values(
    points: DataFrame, year: int, min_months: int = 36
) -> DataFrame:
    """Forecast each month of ``year`` from earlier years, and return the forecasts with the actual values.

    Each series gets a level per calendar month and one trend, fitted by weighted least squares after
    clipping outliers. The trend is shrunk according to its variance, so a short or noisy series falls
    back on its monthly levels. The window functions run on one row per series and month.
    """
    series_window = Window.partitionBy(*SERIES_KEY)
    season_window = Window.partitionBy(*SERIES_KEY, "month")
    is_training = F.col("year") < year
    x = F.col("x")
    y = F.col("y")
    weight = F.col("weight")
    dx, dy = x - F.col("x_mean"), y - F.col("y_mean")

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    monthly_values = (
        compute_monthly_values(points)
        .filter(F.col("year") <= year)
        .withColumns(
            {"x": F.col("year") - year, "y": F.when(is_training, F.col("value"))}
        )
        .withColumn("weight", F.when(is_training, F.pow(2.0, x / _HALF_LIFE_YEARS)))
        .withColumn("n_training", F.count(y).over(series_window))
        .filter(F.col("n_training") >= min_months)
        .withColumn("typical", F.median(y).over(season_window))
        .withColumn(
            "leeway",
            _SPIKE_LIMIT * F.median(F.abs(y - F.col("typical"))).over(season_window),
        )
    )
    clipped = F.least(
        F.greatest(y, F.col("typical") - F.col("leeway")),
        F.col("typical") + F.col("leeway"),
    )
    moments = (
        monthly_values.withColumn("y", clipped)
        .withColumns(
            {
                "x_mean": weighted_mean(x, season_window),
                "y_mean": weighted_mean(y, season_window),
            }
        )
        .withColumns(
            {
                "xx": weighted_mean(dx * dx, series_window),
                "xy": weighted_mean(dx * dy, series_window),
                "yy": weighted_mean(dy * dy, series_window),
            }
        )
    )
    slope = F.try_divide("xy", "xx")
    slope_variance = F.try_divide(
        F.abs(F.col("yy") - slope * F.col("xy")), F.col("n_training") * F.col("xx")
    )
    trend = F.zeroifnull(
        slope * F.try_divide(slope * slope, slope * slope + slope_variance)
    )
    level = F.col("y_mean") - trend * F.col("x_mean")

    def build_month_forecast(month: int) -> Column:
        in_month = F.col("month") == month
        return F.struct(
            month_start(F.lit(year), F.lit(month)).alias("month_start"),
            F.max(F.when(in_month & ~is_training, F.col("value"))).alias(
                "actual_value"
            ),
            F.coalesce(
                F.max(F.when(in_month, F.col("level"))),
                F.avg(F.when(is_training, F.col("level"))),
            ).alias("forecast_value"),
        )

    return (
        moments.withColumn("level", level)
        .groupBy(*SERIES_KEY)
        .agg(
            F.array(
                *(build_month_forecast(month) for month in range(1, len(MONTHS) + 1))
            ).alias("outlook")
        )
        .select(*SERIES_KEY, F.inline("outlook"))
    )


def cluster_climate_zones(wide: DataFrame, n_zones: int = 5) -> DataFrame:
    """Cluster communities by their twelve temperature and twelve precipitation normals.

    K-means is initialised from equal-frequency buckets of mean temperature, so the zones fit at least
    as well as those buckets do, and are numbered roughly from cold to warm.
    """
    temperatures = F.slice("features", 1, len(MONTHS))
    yearly_mean = F.aggregate(temperatures, F.lit(0.0), lambda acc, x: acc + x) / len(
        MONTHS
    )
    profiles = save(
        _build_climate_features(
            get_latest_baselines(wide), "normals", "community"
        ).withColumn("mean_temperature", yearly_mean)
    )
    # The hash is only a tie-breaker, so that many identical profiles can still be ranked across several tasks.
    sort_key = F.col("mean_temperature") + TOLERANCE * uniform_hash("community")
    ranked = with_running_aggregates(
        profiles, sort_key, ties=["community"], n_colder=count_before()
    )
    initial_cluster = F.floor(F.col("n_colder") * n_zones / max(profiles.count, 1))
    scaled = ranked.withColumn(
        "features", standardise_features(profiles.rows, "features", _N_FEATURES)
    )
    clustered = k_means(
        scaled, "features", _N_FEATURES, n_zones, first_guess=initial_cluster
    )
    return clustered.select(
        "community", "mean_temperature", F.col("cluster_no").alias("zone_no")
    )


def find_climate_analogues(wide: DataFrame, approx_factor: float = 1.1) -> DataFrame:
    """Find the community whose historical climate is nearest to each projection, within ``approx_factor`` of optimal.

    Climates are compared by monthly temperature and precipitation, each standardised across the
    baselines. ``own_distance`` is the distance between a projection and its own community's baseline.
    """
    keys = ("community", "scenario", "daterange")
    normals = save(
        _build_climate_features(get_latest_baselines(wide), "normals", "community")
    ).rows
    vector = standardise_features(
        normals, "features", _N_FEATURES, F.stddev_samp
    ).alias("vector")
    baselines = save(normals.select(F.col("community").alias("name"), vector))
    projections = _build_climate_features(
        get_latest_projections(wide.dropna(subset="community"), (*keys, "kind")),
        "means",
        *keys,
    )
    queries = save(projections.select(*keys, vector)).rows

    with_baseline = attach(
        queries, baselines.select(community="name", own="vector"), ["community"]
    )
    own_distance = distance(F.col("vector"), F.col("own"), _N_FEATURES).alias(
        "own_distance"
    )
    neighbours = find_nearest_points(queries, baselines, _N_FEATURES, approx_factor)
    candidates = neighbours.unionByName(
        with_baseline.select(*keys, own_distance), allowMissingColumns=True
    )
    best = F.min(
        F.struct(
            F.coalesce("distance", "own_distance"), F.coalesce("name", "community")
        )
    )
    return candidates.groupBy(*keys).agg(
        best["col2"].alias("analogue"),
        best["col1"].alias("distance"),
        F.max("own_distance").alias("own_distance"),
    )


def _build_climate_features(df: DataFrame, monthly_col: str, *keys: str) -> DataFrame:
    """Concatenate temperature then precipitation values into ``features`` per key, dropping incomplete vectors."""
    values_by_kind = (
        F.max(F.when(F.col("kind") == kind, F.col(monthly_col)))
        for kind in NORMAL_KINDS
    )
    profiles = df.groupBy(*keys).agg(F.concat(*values_by_kind).alias("features"))
    return profiles.filter(F.forall("features", lambda value: value.isNotNull()))
