"""Test that intermediate results are staged in the shared folder and cleaned up after use."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import lit, repeat

from balancete import scratch
from balancete.operators.lookup import LookupTable
from balancete.session import run_concurrently
from tests.helpers import SimulatedCrashError, settings


def list_staging_folders(spark) -> set[Path]:
    return set(
        Path(urlsplit(scratch.new_scratch_path(spark, "unused")).path).parent.glob(
            "stage-*"
        )
    )


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_temporary_stages_cleans_up_only_its_own_folders_on_failure(spark):
    def stage_and_fail() -> None:
        scratch.stage(spark.range(1))
        raise SimulatedCrashError

    staged_df = scratch.stage(spark.range(3))
    folders_before = list_staging_folders(spark)
    with pytest.raises(SimulatedCrashError), scratch.temporary_stages():
        run_concurrently(spark, stage_and_fail, lambda: scratch.stage(spark.range(2)))
    assert folders_before and list_staging_folders(spark) == folders_before
    assert staged_df.count() == 3


def test_large_highly_compressible_table_is_not_broadcast(spark):
    compressible_df = spark.range(20_000).select(repeat(lit("x"), 1000).alias("key"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert not LookupTable(compressible_df, "key").is_small
