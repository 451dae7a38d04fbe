"""Tests for the output tables of the climate jobs. Locations and readings are synthetic."""

import csv
import math
from datetime import timedelta
from itertools import product
from random import Random

from gaugeloom.jobs import climate as jobs
from gaugeloom.operators.climate.anomalies import flag_outliers
from gaugeloom.operators.climate.models import forecast_monthly_values
from gaugeloom.operators.climate.series import get_latest_points
from gaugeloom.sources.lines import read_lines
from gaugeloom.sources.stored_table import read_stored_table
from gaugeloom.sources.tables import SCHEMAS
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.inputs import BOM, create_dataframe, utc, write_files

CSV_EXPORTS = {
    "a.csv": f'{BOM}# note\n\n  # note\nCommunity,Type,daterange,janMean,feb\n"Ash, Upper",Snow Depth,2030-2039,1,2\n'
    "Elm,Snow Depth,Historical,3,4\nElm,Snow Depth,2040,,n/a\n",
    "b.csv": "Date,Air Temp\n2020-1-2,5\n1/2/2020,6\n",
    "c.csv": "observed,air temp\n2020-1-2,7\n",
}
SERIES_KEY = ("Ash", None, None, None, "air_temp")


def make_timestamp(hour, minute=0):
    return utc(2025, 1, 31) + timedelta(hours=hour, minutes=minute)


def create_write_log(spark, *records):
    """Create a write log DataFrame from (write_seq, point_time, point_value, written_at) tuples."""
    return create_dataframe(
        spark,
        [(seq, "climate", *SERIES_KEY, *rest) for seq, *rest in records],
        SCHEMAS["climate_points"],
    )


def points(spark, *readings):
    log_df = create_write_log(
        spark, *((seq, time, value, time) for seq, (time, value) in enumerate(readings))
    )
    return get_latest_points(log_df, None, None)


def read_rollups(table):
    return table.read().select("point_time", "point_value", "rollup_tag")


def test_ingest_reports_results_and_upserts_idempotently(spark, tmp_path, caplog):
    input_dir = write_files(tmp_path / "csv", CSV_EXPORTS)
    table_path = str(tmp_path / "raw")
    sites_df = create_dataframe(
        spark, [("b.csv", "Elm")], "file_name string, site string"
    )
    wide_format_rows = [
        ("Ash, Upper", "snow_depth_mean", utc(2034, 1, 1), 1.0),
        ("Ash, Upper", "snow_depth", utc(2034, 2, 1), 2.0),
    ]

    def read_points():
        return read_stored_table(spark, table_path).select(
            "community", "field", "point_time", "point_value"
        )

    for _ in range(2):
        report = jobs.ingest_exports(spark, input_dir, table_path, sites_df)
        assert report.points_written == 3
        assert_same_rows(
            read_points(),
            [*wide_format_rows, ("Elm", "air temp", utc(2020, 1, 2), 6.0)],
        )
    assert_same_rows(report.refused_files, [("c.csv", "observed,air temp")])
    assert "refused 1 files" in caplog.text

    jobs.ingest_exports(
        spark,
        write_files(tmp_path / "later", {"b.csv": "time,air temp\n2020-01-02,8"}),
        table_path,
        sites_df,
    )
    assert_same_rows(
        read_points(), [*wide_format_rows, ("Elm", "air temp", utc(2020, 1, 2), 8.0)]
    )


def test_audit_stores_dropped_rows_with_reason(spark, tmp_path):
    jobs.audit_exports(
        read_lines(spark, write_files(tmp_path / "csv", CSV_EXPORTS)),
        str(tmp_path / "dropped"),
    )
    expected = [
        ("a.csv", 6, "no_time", "Elm,Snow Depth,Historical,3,4"),
        ("a.csv", 7, "no_value", "Elm,Snow Depth,2040,,n/a"),
        ("c.csv", 2, "unknown_layout", "2020-1-2,7"),
    ]
    assert_same_rows(read_stored_table(spark, str(tmp_path / "dropped")), expected)


def test_climate_pipeline_is_idempotent(spark, tmp_path):
    daily_csv = "".join(
        f"2020-1-{day},{100 if day == 9 else 1}\n" for day in range(1, 11)
    )
    input_dir = write_files(tmp_path / "csv", {"a.csv": f"date,rain\n{daily_csv}"})
    runs = []
    for _ in range(2):
        tables = [
            "raw",
            "downsampled",
            *jobs.run_climate_pipeline(
                spark, input_dir, str(tmp_path), utc(2100, 1, 1)
            ),
        ]
        runs.append(
            {
                name: collect_sorted_rows(
                    read_stored_table(spark, f"{tmp_path}/{name}")
                )
                for name in tables
            }
        )
    row_counts = {name: len(rows) for name, rows in runs[0].items()}
    assert row_counts == {
        "raw": 10,
        "downsampled": 1,
        "hourly_mean": 10,
        "anomalies_beyond_2_sigma": 1,
    }
    assert runs[0] == runs[1]


def test_merge_writes_handles_out_of_order_and_duplicate_batches(spark, tmp_path):
    table = jobs.sequenced_table(spark, str(tmp_path / "points"))
    rejected_path = str(tmp_path / "refused")
    older_df = create_write_log(
        spark,
        (1, make_timestamp(0), 1.0, make_timestamp(0)),
        (2, make_timestamp(1), 2.0, make_timestamp(1)),
    )
    newer_df = create_write_log(
        spark,
        (3, make_timestamp(0), 3.0, make_timestamp(2)),
        (4, make_timestamp(1), math.nan, make_timestamp(2)),
        (5, make_timestamp(1), None, make_timestamp(2)),
    )
    for batch_df in (newer_df, older_df, newer_df):
        jobs.merge_writes(batch_df, table, rejected_path)
    assert_same_rows(
        table.read().select("point_value", "write_seq"), [(3.0, 3), (2.0, 2)]
    )
    assert_same_rows(
        read_stored_table(spark, rejected_path).select("write_seq"), [(4,), (5,)]
    )


def test_catch_up_matches_hourly_runs_and_repair_updates_only_stale_hours(
    spark, tmp_path
):
    log_df = create_write_log(
        spark,
        (1, make_timestamp(0, 10), 1.0, make_timestamp(0, 10)),
        (2, make_timestamp(0, 20), 3.0, make_timestamp(0, 59)),
        (3, make_timestamp(0, 20), 9.0, make_timestamp(1)),
        (4, make_timestamp(1), 4.0, make_timestamp(1)),
        (5, make_timestamp(2, 5), 5.0, make_timestamp(2, 5)),
    )
    hourly_table, catch_up_table = (
        jobs.downsampled_table(spark, str(tmp_path / name))
        for name in ("hourly", "caught_up")
    )
    for run_time in (
        make_timestamp(1),
        make_timestamp(2),
        make_timestamp(2),
        make_timestamp(1),
    ):
        jobs.run_hourly_task(log_df, hourly_table, run_time)
    jobs.run_hourly_task(log_df, catch_up_table, make_timestamp(2, 30))
    for table in (hourly_table, catch_up_table):
        assert_same_rows(
            read_rollups(table),
            [
                (make_timestamp(1), 2.0, "hourly_mean"),
                (make_timestamp(2), 4.0, "hourly_mean"),
            ],
        )

    assert (
        jobs.repair_hours(
            log_df, hourly_table, make_timestamp(0, 15), make_timestamp(3)
        ).count()
        == 1
    )
    assert_same_rows(
        read_rollups(hourly_table),
        [
            (make_timestamp(1), 5.0, "hourly_mean"),
            (make_timestamp(2), 4.0, "hourly_mean"),
        ],
    )


def test_monthly_backfill_is_idempotent_and_preserves_hourly_row_with_same_timestamp(
    spark, tmp_path
):
    table = jobs.downsampled_table(spark, str(tmp_path))
    january_df = points(spark, (make_timestamp(23), 4.0), (make_timestamp(-100), 2.0))
    jobs.backfill_hours(points(spark, (make_timestamp(23), 4.0)), table)
    for _ in range(2):
        jobs.backfill_months(january_df, table)
    assert_same_rows(
        read_rollups(table),
        [(make_timestamp(24), 4.0, "hourly_mean"), (make_timestamp(24), 3.0, None)],
    )


def test_retention_deletes_expired_rows_from_storage_and_is_idempotent(spark, tmp_path):
    input_df = points(
        spark,
        (make_timestamp(-999), 0.0),
        (make_timestamp(0), 1.0),
        (make_timestamp(1), 2.0),
        (make_timestamp(99), 3.0),
    )
    jobs.backfill_hours(input_df, jobs.downsampled_table(spark, str(tmp_path)))
    write_files(tmp_path / "data", {"notes.txt": "not the table's"})
    files = []
    for _ in range(2):
        assert (
            jobs.expire_rollups(
                jobs.downsampled_table(spark, str(tmp_path)),
                make_timestamp(26),
                timedelta(days=1),
            )
            == []
        )
        files.append(sorted(map(str, tmp_path.rglob("*.parquet"))))
    assert files[0] == files[1] and (tmp_path / "data" / "notes.txt").exists()
    assert_same_rows(
        spark.read.parquet(*files[0]).select("point_time"),
        [(make_timestamp(2),), (make_timestamp(100),)],
    )


def test_forecast_beats_seasonal_naive_baseline_by_ten_percent(spark):
    rng = Random(1)
    keys = list(product(range(30), range(1994, 2025), range(1, 13)))
    values = {
        key: 10 * math.cos(key[2] / 2) + (key[1] - 2000) / 30 + rng.gauss(key[0], 2)
        for key in keys
    }
    input_rows = [
        (str(site), None, None, None, "temp", utc(*year_month, 1), value)
        for (site, *year_month), value in values.items()
    ]
    forecasts = collect_sorted_rows(
        forecast_monthly_values(
            create_dataframe(spark, input_rows, jobs.POINT_SCHEMA), 2024
        )
    )
    errors = [abs(forecast - actual) for *_, actual, forecast in forecasts]
    baseline_errors = [
        abs(values[int(site), 2023, start.month] - actual)
        for site, *_, start, actual, _ in forecasts
    ]
    assert len(errors) == 360 and sum(errors) <= 0.9 * sum(baseline_errors)


def test_decade_export_leaves_missing_months_empty(spark, tmp_path):
    jobs.export_decades(
        points(spark, (utc(1991, 1, 1), 1.0), (utc(1999, 1, 5), 4.0)), str(tmp_path)
    )
    lines = [
        part.read_text().splitlines() for part in tmp_path.glob("edition-00001/*.csv")
    ]
    (row,) = (row for part in lines for row in csv.DictReader(part))
    actual = [
        row[name] for name in ("decade", "janmin", "janmean", "janmax", "febmean")
    ]
    assert actual == ["1990-1999", "1.0", "2.5", "4.0", ""]


def test_flag_outliers_uses_global_statistics_without_group_keys(spark):
    input_df = points(
        spark,
        *((make_timestamp(hour), 1.0) for hour in range(9)),
        (make_timestamp(9), 11.0),
    )
    outliers_df = flag_outliers(input_df, []).filter("is_outlier")
    assert_same_rows(
        outliers_df.select("point_value", "mean", "sd"), [(11.0, 2.0, math.sqrt(10))]
    )
