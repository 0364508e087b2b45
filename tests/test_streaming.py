"""Streaming jobs produce the same tables regardless of input order, batching or crashes."""

from __future__ import annotations

import os
import shutil
from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from balancete.jobs.ledger import QUARANTINE
from balancete.plans.reports import QUARTERLY_CLAIMS
from balancete.sources.folders import stream_files
from balancete.sources.tables import Table, read_table
from balancete.streaming import ledger, listings, registry, search
from tests.helpers import (
    make_zip_archive,
    make_arrow_table,
    assert_same_rows,
    stopping_at_commit,
    write_files,
)


def publish_report(stream_df, table, datasets):
    return ledger.publish_report(
        QUARTERLY_CLAIMS, stream_df, datasets.registry, table, date(2025, 2, 15)
    )


def queue_files(pages_df, table, datasets):
    return listings.queue_new_files(pages_df, datasets.held_files, table, 2025)


def without_static_input(job):
    return lambda stream_df, table, datasets: job(stream_df, table)


def write_parquet_parts(
    rows: list[dict], table_name: str, output_dir: Path, n_files: int = 3
) -> None:
    Random(1).shuffle(rows)
    (output_dir / f"{table_name}.parquet").mkdir()
    for part_index in range(n_files):
        part = make_arrow_table(table_name, rows[part_index::n_files])
        pq.write_table(
            part, output_dir / f"{table_name}.parquet" / f"{part_index}.parquet"
        )


def test_scheduled_file_stream_resumes_after_crash(spark, tmp_path):
    def ingest_archive(file_name: str) -> None:
        input_dir = write_files(
            tmp_path / "in", {file_name: make_zip_archive(("a.csv", "reg_ans\n1"))}
        )
        table = Table(spark, tmp_path / "ledger")
        ledger.load_archives(stream_files(spark, input_dir), table).awaitTermination()

    ingest_archive("a.zip")
    with stopping_at_commit(0), pytest.raises(StreamingQueryException):
        ingest_archive("_b.zip")
    ingest_archive(".c.zip")
    ingest_archive("d.zip")
    loaded_df = read_table(spark, f"{tmp_path}/ledger").select("source_file")
    assert_same_rows(loaded_df, zip(["a.zip", "_b.zip", ".c.zip", "d.zip"]))
