from __future__ import annotations

import shutil
from datetime import date
from unittest import mock

import pytest
from pyspark.sql.functions import col, sign
from pyspark.sql.types import StructType

from balancete.filesystem import HadoopPath
from balancete.jobs.merging import merge_rows
from balancete.sources.tables import Table, read_table
from tests.helpers import (
    SimulatedCrashError,
    assert_same_rows,
    settings,
    stopping_at_commit,
)


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, tmp_path / "saúde 100%")


def make_labeled_df(spark, *ids: int, label: str = "a"):
    return spark.createDataFrame(
        [(row_id, label) for row_id in ids], "id long, label string"
    ).coalesce(1)


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path)


def test_read_raises_for_missing_table(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_create_preserves_existing_rows(spark, table):
    assert table.create(make_labeled_df(spark).schema).read().collect() == []
    table.append(make_labeled_df(spark, 1))
    assert_same_rows(
        reopen_table(table).create(spark.range(1).schema).read(), [(1, "a")]
    )


def test_append_merges_schema_by_name_and_fills_missing_columns_with_null(spark, table):
    table.append(make_labeled_df(spark, 1))
    table.append(spark.createDataFrame([("x", 2)], "`nota.interna (1)` string, id int"))
    assert reopen_table(table).read().columns == ["id", "label", "nota.interna (1)"]
    assert_same_rows(reopen_table(table).read(), [(1, "a", None), (2, None, "x")])


def test_replace_supports_self_overwrite_and_retains_old_versions(spark, table):
    table.append(make_labeled_df(spark, 1))
    table.replace(table.read().withColumn("id", col("id") + 1))
    assert_same_rows(reopen_table(table).read(), [(2, "a")])
    assert_same_rows(Table(spark, table.path, version=1).read(), [(1, "a")])


def test_uncommitted_rows_are_not_visible_after_crash(spark, table):
    table.append(make_labeled_df(spark, 1))
    with stopping_at_commit(0), pytest.raises(SimulatedCrashError):
        table.replace(make_labeled_df(spark, 2))
    assert_same_rows(reopen_table(table).read(), [(1, "a")])


def test_stale_writer_fails_without_modifying_table(spark, table):
    stale_writer = reopen_table(table)
    table.append(make_labeled_df(spark, 1))
    with pytest.raises(FileExistsError):
        stale_writer.append(make_labeled_df(spark, 2))
    assert_same_rows(reopen_table(table).read(), [(1, "a")])


def test_empty_append_does_not_create_version(spark, table):
    table.append(make_labeled_df(spark, 1))
    table.append(make_labeled_df(spark))
    assert reopen_table(table).version == 1


def test_merge_rewrites_only_affected_files_and_preserves_external_source(
    spark, table, tmp_path
):
    source_path = str(tmp_path / "source")
    make_labeled_df(spark, 1, 2).write.parquet(source_path)
    make_labeled_df(spark, 3).write.mode("append").parquet(source_path)
    files_before = set(table.adopt(source_path).read().inputFiles())
    merge_rows(make_labeled_df(spark, 2, 4, label="b"), table, ["id"])
    assert_same_rows(
        read_table(spark, table.path), [(1, "a"), (2, "b"), (3, "a"), (4, "b")]
    )
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert_same_rows(read_table(spark, source_path), [(1, "a"), (2, "a"), (3, "a")])


def test_partitioned_table_is_readable_after_merges_and_copy(spark, table, tmp_path):
    q1, q2 = date(2024, 1, 1), date(2024, 4, 1)
    schema = "id long, quarter date, version int"
    table.create(spark.createDataFrame([], schema).schema, partition_by=["quarter"])
    batches = [(1, q1, 5), (1, q2, 5)], [(1, q2, 4), (2, q2, 1)], [(2, q2, 2)]
    for batch in batches:
        merge_rows(
            spark.createDataFrame(batch, schema), table, ["id", "quarter"], ["version"]
        )
    shutil.copytree(tmp_path / "saúde 100%", tmp_path / "copy")
    copied_df = Table(spark, tmp_path / "copy").read()
    assert all("/copy/" in uri for uri in copied_df.inputFiles())
    assert_same_rows(copied_df, [(1, q1, 5), (1, q2, 5), (2, q2, 2)])


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_skewed_partition_is_written_by_multiple_tasks(spark, table, adaptive):
    df = spark.range(0, 200_000, numPartitions=8).withColumn(
        "quarter", sign("id").cast("int")
    )
    small_partition_conf = {
        "spark.sql.adaptive.enabled": adaptive,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k",
    }
    with settings(spark, small_partition_conf):
        table.create(df.schema, partition_by=["quarter"]).append(df)
    assert sum("/quarter=1/" in uri for uri in table.read().inputFiles()) >= 4


def test_refresh_is_incremental_unless_source_rows_were_replaced(spark, table):
    derived_table = table.companion("derived")
    input_batches = []

    def transform(df):
        input_batches.append(sorted(row.id for row in df.collect()))
        return df.select("id")

    for write_fn, ids in ((table.append, [1]), (table.append, [2]), (table.append, [])):
        write_fn(make_labeled_df(spark, *ids))
        derived_table.catch_up(table, transform)
    assert input_batches == [[1], [2]]
    merge_rows(make_labeled_df(spark, 2, 3), table, ["id"])
    derived_table.catch_up(table, transform)
    assert_same_rows(derived_table.read(), [(1,), (2,), (3,)])


def test_commits_are_incremental_and_open_avoids_full_log_replay(
    spark, table, tmp_path
):
    table.append(make_labeled_df(spark, 0))
    for i in range(1, 100):
        table.add_columns(StructType().add(f"c{i}", "string"))
    commit_files = (tmp_path / "saúde 100%/versions").glob("*.json")
    assert sum("_write=" in file.read_text() for file in commit_files) == 7

    read_patch = mock.patch.object(
        HadoopPath, "read_text", autospec=True, side_effect=HadoopPath.read_text
    )
    with read_patch as read_spy, mock.patch.object(
        HadoopPath, "names", side_effect=AssertionError
    ):
        reopened_table = reopen_table(table)
    assert (reopened_table.version, reopened_table.read().count()) == (
        100,
        1,
    ) and read_spy.call_count < 8
