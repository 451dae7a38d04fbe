"""Helpers for building small DataFrames and files from inline test data."""

from __future__ import annotations

import gzip
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def create_arrow_table(rows: Iterable[tuple], schema_ddl: str) -> pa.Table:
    schema = pa.schema(
        (name, _ARROW_TYPES[data_type])
        for name, data_type in map(str.split, schema_ddl.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema_ddl))


def write_files(directory: Path, text_by_name: dict[str, str]) -> str:
    """Write each text to the named file, compressing ``.gz`` files, and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, text in text_by_name.items():
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(directory)
