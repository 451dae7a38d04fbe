"""Read and write CSV files with a header row and a fixed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeloom.scratch import create_scratch_folder
from gaugeloom.session import configure_session
from gaugeloom.sources.filesystem import Location

# Escape quotes in quoted fields by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` as strings. The job fails if a file's header does not match them."""
    schema = ", ".join(f"{name} string" for name in columns)
    return (
        configure_session(spark)
        .read.options(**_CSV_OPTIONS, enforceSchema=False)
        .schema(schema)
        .csv(path)
    )


def write_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` in parallel as the next numbered version in ``folder`` and return its path.

    A version becomes visible only once it is fully written. Earlier versions are retained.
    """
    output_dir = Location(df.sparkSession, folder)
    staging_dir = output_dir.fresh_folder("_draft")
    df.write.options(**_CSV_OPTIONS).csv(staging_dir.path)
    existing_versions = [
        int(name.partition("-")[2])
        for name in output_dir.entries()
        if name.startswith("edition-")
    ]
    version_dir = output_dir / f"edition-{max(existing_versions, default=0) + 1:05d}"
    staging_dir.move_to(version_dir)
    return version_dir.path


def write_csv_report(
    df: DataFrame, path: str, sort_col: str, columns: Sequence[str] = ("*",)
) -> None:
    """Write a small DataFrame, sorted by ``sort_col``, to a single CSV file at ``path``."""
    spark = df.sparkSession
    staging_dir = create_scratch_folder(spark, "report")
    df.repartition(1).sortWithinPartitions(sort_col).select(*columns).write.options(
        **_CSV_OPTIONS
    ).csv(staging_dir.path)
    (part_file,) = staging_dir.entries()
    (staging_dir / part_file).copy_to(Location(spark, path))
    staging_dir.remove()
