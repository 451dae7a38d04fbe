"""End-to-end CLI tests, from argument parsing to stored output. All input data is synthetic."""

from datetime import timedelta

import pytest

from gaugeloom.cli import build_parser, main
from gaugeloom.sources.stored_table import read_stored_table
from tests.comparison import assert_same_rows
from tests.inputs import utc, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout without spaces."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_parses_timestamps_and_durations():
    args = build_parser().parse_args(
        "climate-expire table --as-of 2025-03-01T02:00+02:00 --retention 36h".split()
    )
    assert (args.as_of, args.retention) == (utc(2025, 3, 1), timedelta(hours=36))


@pytest.mark.parametrize(
    "line",
    ["climate-downsample a b", "traffic-totals a b --window soon", "query nothing a"],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit) as exc_info:
        run(line)
    assert exc_info.value.code == 2


def test_climate_commands_end_to_end(run, spark, tmp_path):
    write_files(tmp_path / "csv", {"a.csv": "date,rain\n2025-1-1,2\n2025-1-31,4\n"})
    write_files(tmp_path, {"sites.csv": "file_name,site\na.csv,Ash\n"})
    run("climate-ingest @csv @raw --sites @sites.csv")
    run("climate-downsample @raw @downsampled --run-time 2025-03-01")
    run("climate-backfill @raw @downsampled")
    run("climate-expire @downsampled --as-of 2025-03-01")
    assert (
        spark.read.parquet(*map(str, tmp_path.glob("downsampled/**/*.parquet"))).count()
        == 2
    )
    stored_df = read_stored_table(spark, str(tmp_path / "downsampled")).select(
        "community", "point_time", "point_value"
    )
    assert_same_rows(
        stored_df, [("Ash", utc(2025, 1, 31, 1), 4.0), ("Ash", utc(2025, 2, 1), 3.0)]
    )
    assert "hourly_mean" in run("climate-check @downsampled")
    assert "|rain|" in run("show @raw")


def test_traffic_commands_end_to_end(run, tmp_path):
    write_files(
        tmp_path / "csv",
        {"a.csv": "sensor id,timestamp,count\n7,1/1/1970 0:01,3\n7,1/1/1970 0:06,4\n"},
    )
    run("traffic-publish @csv @topic")
    assert "sensor=7window=[0..300000]vehicle_total=3" in run(
        "traffic-totals @topic @totals --window 5m"
    )
    assert "|7|0|600000|2|7|" in run("traffic-stream corrected @topic @running")


def test_citation_commands_end_to_end(run, tmp_path):
    write_files(tmp_path, {"dump.txt.gz": "# citing cited\n1 2\n3 2\n3 4\n4 1\n"})
    run("citation-subset @dump.txt.gz @subset.csv --edges 3")
    run("citation-import @subset.csv @graph")
    assert "|2|2|1|" in run("citation-top @graph --top 1")
    assert "|2|[]|[1,3]|" in run("citation-neighbours @graph 2")
    assert "|3|[1,2,3,4]|" in run("citation-path @graph 1 4")


def test_save_option_writes_query_result(run, spark, tmp_path, sample_dir):
    run(f"--save @top query citations.top_cited {sample_dir}")
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
