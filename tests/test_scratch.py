"""Tests for checkpointing and cleaning up intermediate results."""

import pytest
from pyspark.sql import functions as F

from gaugeloom.scratch import save, short_lived
from tests.inputs import create_dataframe


def create_checkpoint_session(spark, checkpoint_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", checkpoint_dir)
    return session


def test_save_records_row_count_size_and_metrics(spark):
    checkpoint = save(
        create_dataframe(spark, [("x" * 1000, 4), (None, 3)], "text string, n int"),
        least=F.min("n"),
    )
    assert (checkpoint.count, checkpoint.facts) == (2, {"least": 3})
    assert 1000 < checkpoint.size < 1100


def test_broadcast_eligibility_uses_uncompressed_size(spark):
    compressible_df = spark.range(200).select(
        F.repeat(F.lit("x"), 100_000).alias("text")
    )
    assert not save(compressible_df).fits_broadcast
    assert save(compressible_df.limit(2)).fits_broadcast


def test_save_writes_to_configured_checkpoint_dir(spark, tmp_path):
    files = save(
        create_checkpoint_session(spark, str(tmp_path)).range(3)
    ).rows.inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        save(create_checkpoint_session(spark, "").range(3))


def test_local_mode_does_not_require_checkpoint_dir(spark):
    assert save(create_checkpoint_session(spark, "").range(3)).rows.count() == 3


def test_short_lived_checkpoints_are_deleted_on_failure(spark):
    outer = save(spark.range(1))
    with pytest.raises(ZeroDivisionError), short_lived():
        inner = save(spark.range(1))
        raise ZeroDivisionError
    assert outer.folder.exists() and not inner.folder.exists()
