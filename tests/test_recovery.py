"""Streaming jobs that fail before every single change to a table, and are restarted each time."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeloom.plans import citations_sql, climate_sql, traffic_sql, web_sql
from gaugeloom.sources.filesystem import Location
from gaugeloom.sources.tables import read_table
from gaugeloom.streaming import climate, graphs, traffic
from gaugeloom.streaming.replay import replay, replay_files
from tests.comparison import assert_matches_sql

JOBS = {
    climate.HourlyRollups: ("climate_points", "write_seq", climate_sql.ROLLUP_STREAM),
    climate.AnomalyAlerts: (
        "climate_points",
        "write_seq",
        climate_sql.ANOMALY_ALERT_STREAM,
    ),
    climate.LatestValues: (
        "climate_points",
        "write_seq",
        climate_sql.LATEST_VALUE_STREAM,
    ),
    graphs.CitationDeliveries: (
        "citations",
        "load_no",
        citations_sql.INCREMENTAL_MERGE,
    ),
    graphs.InDegrees: ("web_lines", None, web_sql.IN_DEGREE_STREAM),
    traffic.PartitionAwareTotals: (
        "traffic_messages",
        "arrival_seq",
        traffic_sql.PARTITION_AWARE_TOTALS_STREAM,
    ),
    traffic.CorrectedTotals: (
        "traffic_messages",
        "arrival_seq",
        traffic_sql.CORRECTED_TOTALS_STREAM,
    ),
    traffic.SlidingTotals: (
        "traffic_messages",
        "arrival_seq",
        traffic_sql.SLIDING_TOTALS_STREAM,
    ),
    traffic.FirstCopies: ("traffic_messages", "arrival_seq", traffic_sql.DEDUP_STREAM),
    traffic.SensorSessions: (
        "traffic_messages",
        "arrival_seq",
        traffic_sql.SENSOR_SESSIONS_STREAM,
    ),
}
N_BATCHES = 3
INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@pytest.fixture(scope="module")
def failed_changes():
    """Make the first attempt to publish any table pointer fail; yields the paths of those pointers."""
    create_text, failed = Location.create_text, []

    def fail_once(location, text):
        if location.path not in failed:
            failed.append(location.path)
            raise OSError(INJECTED_FAILURE_MESSAGE)
        create_text(location, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", fail_once)
        yield failed


@pytest.fixture(scope="module")
def outcomes(failed_changes, run_ahead, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("recovery")

    def check(job_class):
        table, order, sql = JOBS[job_class]
        rows = read_table(spark, awkward_dir, table)
        folder = root / job_class.__name__
        result = None
        while result is None:
            job = job_class(spark, str(folder))
            try:
                result = (
                    replay(rows, F.col(order), job, N_BATCHES)
                    if order
                    else replay_files(rows, job, N_BATCHES)
                )
            except StreamingQueryException as error:
                assert INJECTED_FAILURE_MESSAGE in str(error)
        assert (
            sum(Path(path).is_relative_to(folder) for path in failed_changes)
            >= N_BATCHES
        )
        assert_matches_sql(result, sql, awkward_dir)

    return run_ahead(check)


@pytest.mark.parametrize("case", JOBS)
def test_restarts_give_the_result_of_an_unbroken_run(outcomes, case):
    outcomes[case].result()
