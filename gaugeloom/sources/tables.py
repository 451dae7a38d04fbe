"""The Parquet input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.operators.climate.series import MONTH_COLUMNS
from gaugeloom.session import configure_session
from gaugeloom.sources.filesystem import build_file_stream_reader

_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"

SCHEMAS = {
    "climate_lines": f"{_LINES_SCHEMA}, site string",
    "climate_wide": (
        "row_id bigint, id string, community string, region_name string, country string, latitude string, "
        "longitude string, data_type string, scenario string, resolution string, unit string, "
        "daterange string, " + ", ".join(f"{column} string" for column in MONTH_COLUMNS)
    ),
    "climate_points": (
        "write_seq bigint, measurement string, community string, scenario string, resolution string, "
        "daterange string, field string, point_time timestamp, point_value double, written_at timestamp"
    ),
    "traffic_lines": _LINES_SCHEMA,
    "traffic_messages": (
        "arrival_seq bigint, topic_partition int, msg_key string, msg_value string, arrived_at timestamp"
    ),
    "web_lines": _LINES_SCHEMA,
    "citation_lines": _LINES_SCHEMA,
    "citations": "citing bigint, cited bigint, load_no int",
    "patent_targets": "request_id bigint, patent_id bigint",
    "path_requests": "request_id bigint, from_id bigint, to_id bigint",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a folder."""
    return read_with_schema(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_with_schema(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet data from ``path`` using the schema declared for ``table_name``."""
    return configure_session(spark).read.schema(SCHEMAS[table_name]).parquet(path)


def stream_with_schema(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema declared for ``table_name``."""
    return build_file_stream_reader(spark).schema(SCHEMAS[table_name]).parquet(folder)
