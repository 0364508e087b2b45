"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import io
import uuid
import warnings
import zipfile
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from balancete.filesystem import HadoopPath
from balancete.sources.dataset import SCHEMAS

CLAIM_DESCRIPTION = (
    "EVENTOS/ SINISTROS CONHECIDOS OU AVISADOS DE ASSISTÊNCIA MEDICO HOSPITALAR"
)
LOADED_AT = datetime(2025, 1, 20)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_ledger_row(
    data,
    reg_ans,
    opening,
    closing,
    account="4111",
    descricao=CLAIM_DESCRIPTION,
    **overrides,
) -> dict:
    """Build a row of the raw, string-typed ledger."""
    return {
        "data": data,
        "reg_ans": reg_ans,
        "cd_conta_contabil": account,
        "descricao": descricao,
        "vl_saldo_inicial": opening,
        "vl_saldo_final": closing,
        "source_file": "a.zip",
        "loaded_at": LOADED_AT,
        **overrides,
    }


def make_file_row(
    path: str, content: bytes | str, modified_at: datetime = LOADED_AT
) -> dict:
    """Build a row representing a downloaded file."""
    data = content.encode() if isinstance(content, str) else content
    return {"path": path, "modified_at": modified_at, "content": data}


def make_zip_archive(
    *members: tuple[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows, pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in fields)
    )


def make_df(spark, table_name: str, rows: list[dict]):
    """Build a DataFrame with the named table's schema. Missing values default to null."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every dataset table to ``folder`` as Parquet. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable to tuples, preserving row order."""
    table = rows.toArrow() if hasattr(rows, "toArrow") else rows
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a tolerance for floats."""

    def sort_rows(rows) -> list[tuple]:
        def sort_key(row):
            exact_values = [
                repr(value) for value in row if not isinstance(value, float)
            ]
            return exact_values, [value for value in row if isinstance(value, float)]

        return sorted(to_tuples(rows), key=sort_key)

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-6) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action) -> int:
    """Return the total shuffle write bytes of the jobs triggered by ``action``.

    In a long session, Spark evicts stage metrics: skipped stages first (they wrote nothing), then
    the oldest. The total is complete as long as a sentinel stage run just before is still retained.
    """
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        spark.range(1).collect()
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    sentinel_stage_id, *stage_ids = sorted(
        {stage_id for job in jobs for stage_id in job.stageIds}
    )
    n_bytes = 0
    for stage_id in stage_ids:
        try:
            n_bytes += (
                jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            )
        except Py4JJavaError:
            if tracker.getStageInfo(stage_id):
                raise
    assert tracker.getStageInfo(
        sentinel_stage_id
    ), "stages that ran may have been forgotten"
    return n_bytes


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


class SimulatedCrashError(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stopping_at_commit(number: int, after: bool = False):
    """Raise ``SimulatedCrashError`` just before or after table commit ``number`` (zero-based).

    As in a real crash, all later commits also fail, including those from concurrent steps.
    """
    original_commit = HadoopPath.create_text
    commit_counter = count()

    def commit_or_crash(path: HadoopPath, text: str) -> None:
        commit_index = next(commit_counter)
        if commit_index < number or (commit_index == number and after):
            original_commit(path, text)
        if commit_index >= number:
            raise SimulatedCrashError

    with mock.patch.object(HadoopPath, "create_text", commit_or_crash):
        yield


def write_files(folder: Path, files: dict[str, bytes | str]) -> str:
    """Write the given files to a download directory."""
    folder.mkdir(exist_ok=True)
    for path, content in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(make_file_row(path, content)["content"])
    return str(folder)
