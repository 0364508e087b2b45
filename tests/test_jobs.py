"""Test that batch jobs are idempotent and restart from any commit without losing or duplicating rows."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import date, datetime
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from balancete.jobs import downloads, ledger, registry
from balancete.jobs.reports import (
    Downloads,
    publish_from_folders,
    restate,
    update_and_republish,
)
from balancete.plans.listings import RemoteFolders
from balancete.sources.dataset import Dataset
from balancete.sources.sql_store import SqlTable, get_jdbc_url
from balancete.sources.tables import Table, read_table
from tests.helpers import (
    CLAIM_DESCRIPTION,
    SimulatedCrashError,
    make_zip_archive,
    assert_same_rows,
    make_file_row,
    make_df,
    make_ledger_row,
    stopping_at_commit,
    to_tuples,
    write_files,
    write_tables,
)

HEADER = "DATA;REG_ANS;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"


@pytest.fixture
def data(spark, odd) -> Dataset:
    return Dataset(spark, odd)


def crash_after_each_commit(job) -> int:
    """Crash and rerun a job after each successive commit, and return the number of crashes."""
    for n_crashes in count():
        try:
            with stopping_at_commit(n_crashes, after=True):
                job(n_crashes)
        except SimulatedCrashError:
            job(n_crashes)
        else:
            return n_crashes


def test_schema_evolution_is_independent_of_file_batching(spark, tmp_path):
    columns = [f"c{i}" for i in range(300)] + ["x" * 200]
    contents = {
        "_a": "nota\nfirst",
        ".b": "\n".join([";".join(columns)] * 2),
        "c": "nota\nsecond",
    }
    for name, content in contents.items():
        folder = write_files(
            tmp_path / "in", {f"{name}.zip": make_zip_archive(("a.csv", content))}
        )
        incremental_df = ledger.load_folder(spark, folder, f"{tmp_path}/one_by_one")
    single_batch_df = ledger.load_folder(spark, folder, f"{tmp_path}/at_once")
    nulls = [None] * len(columns)
    expected = [("first", *nulls), (None, *columns), ("second", *nulls)]
    assert set(incremental_df.columns) == set(single_batch_df.columns)
    for loaded_df in (incremental_df, single_batch_df):
        assert_same_rows(loaded_df.select("nota", *columns), expected)


def test_replace_republished_is_atomic_and_idempotent(spark, tmp_path):
    def make_archives_df(modified_at: datetime, **contents: str):
        files = [
            make_file_row(
                f"{name}.zip",
                make_zip_archive(("a.csv", f"reg_ans\n{content}")),
                modified_at,
            )
            for name, content in contents.items()
        ]
        return make_df(spark, "ledger_archives", files)

    def read_stored_keys() -> list[str]:
        return sorted(row.reg_ans for row in Table(spark, tmp_path).read().collect())

    ledger.load_archives(
        make_archives_df(datetime(2024, 1, 1), a="1\n1\n2", b="9"),
        Table(spark, tmp_path),
    )
    republished_df = make_archives_df(datetime(2999, 1, 1), a="1\n3", b="", c="7")
    # The loaded-file index and the report account for the three commits before the ledger commit.
    with stopping_at_commit(3), pytest.raises(SimulatedCrashError):
        ledger.replace_republished(republished_df, Table(spark, tmp_path))
    assert read_stored_keys() == ["1", "1", "2", "9"]

    for _ in range(2):
        changes_df = ledger.replace_republished(republished_df, Table(spark, tmp_path))
        assert_same_rows(changes_df, [("a.zip", 3, 2, 2, 1)])
        assert read_stored_keys() == ["1", "3", "9"]
    ledger.replace_republished(
        make_archives_df(datetime(2999, 1, 1), b="8"), Table(spark, tmp_path)
    )
    history_df = read_table(spark, f"{tmp_path}/{ledger.REPLACEMENTS}")
    assert_same_rows(
        history_df.select("source_file", "ledger_version"), [("a.zip", 3), ("b.zip", 4)]
    )


def test_build_typed_rerun_processes_each_row_exactly_once(data):
    source_table = data.working_copy("ledger_lines")
    typed_table = data.target("typed")
    ledger.build_typed(source_table, typed_table)
    n_accepted = ledger.build_typed(source_table, typed_table).count()
    counts_by_reason = dict(
        to_tuples(
            typed_table.companion(ledger.QUARANTINE).read().groupBy("reason").count()
        )
    )
    assert set(counts_by_reason) == {"missing_date", "bad_date", "bad_amount"}
    assert n_accepted + sum(counts_by_reason.values()) == data.ledger.count()


def test_build_typed_reprocesses_replaced_archive_without_rewriting_other_loads(
    spark, tmp_path
):
    def make_archive_df(name: str, year: int, date_lines: str):
        content = make_zip_archive(("a.csv", f"data\n{date_lines}"))
        return make_df(
            spark,
            "ledger_archives",
            [make_file_row(name, content, datetime(year, 1, 1))],
        )

    source_table = Table(spark, tmp_path / "ledger")
    typed_table = Table(spark, tmp_path / "typed")
    ledger.load_archives(
        make_archive_df("a.zip", 2024, "2024-01-01\nstays bad"), source_table
    )
    (unchanged_file,) = ledger.build_typed(source_table, typed_table).inputFiles()
    ledger.load_archives(
        make_archive_df("b.zip", 2024, "2024-04-01\nwas bad"), source_table
    )
    ledger.build_typed(source_table, typed_table)
    ledger.replace_republished(
        make_archive_df("b.zip", 2999, "2024-07-01\nnow bad"), source_table
    )

    typed_df = ledger.build_typed(source_table, typed_table)
    assert_same_rows(typed_df.select(month("data")), [(1,), (7,)])
    assert unchanged_file in typed_df.inputFiles()
    quarantine_df = typed_table.companion(ledger.QUARANTINE).read().select("data")
    assert_same_rows(quarantine_df, [("stays bad",), ("now bad",)])


def test_build_typed_and_restate_lose_no_rows_with_load_between_crash_and_restart(
    spark, tmp_path
):
    rows = [
        make_ledger_row(raw_date, "1", "1.000,00", "0")
        for raw_date in ("2024-10-01", "01.11.2024", "never")
    ]
    rows = make_df(
        spark, "ledger_lines", [*rows, make_ledger_row("2024-10-01", "1", "5", "0")]
    )

    def load_and_restate(run_id: int) -> None:
        source_table, typed_table, reports_table = (
            Table(spark, tmp_path / f"{prefix}{run_id}") for prefix in "str"
        )
        source_table.append(rows)
        ledger.build_typed(source_table, typed_table)
        registry_df = make_df(spark, "insurer_registry", [])
        date_formats = ["yyyy-MM-dd", "dd.MM.yyyy"]
        restated_df = restate(
            typed_table, registry_df, reports_table, date(2025, 2, 15), date_formats
        )
        assert (
            restated_df.where("quarter_start = '2024-10-01'").count()
            == 3 * source_table.version
        )
        quarantine_df = (
            typed_table.companion(ledger.QUARANTINE).read().select("data", "reason")
        )
        assert_same_rows(quarantine_df, [("never", "bad_date")] * source_table.version)
        assert (
            reports_table.read().agg(F.max("total")).first()[0]
            == 2005 * source_table.version
        )

    assert crash_after_each_commit(load_and_restate) == 8


def test_restarted_update_reports_same_rank_changes(spark, tmp_path):
    def make_archive_row(name: str, key: str, amount: int) -> dict:
        content = f"{HEADER}\n2024-10-01;{key};{CLAIM_DESCRIPTION};{amount};0"
        return make_file_row(
            name, make_zip_archive(("a.csv", content)), datetime(2025, 2, 1)
        )

    page = {
        "fetch_id": 1,
        "url": "https://h/ativas/",
        "http_status": 200,
        "html": "<a href=r.csv>",
    }
    input_dir = write_tables(
        tmp_path / "given",
        ledger_lines=[make_ledger_row("2024-10-01", "1", "5", "0")],
        ledger_archives=[
            make_archive_row("a.zip", "1", 6),
            make_archive_row("b.zip", "2", 9),
        ],
        registry_files=[make_file_row("r.csv", "registro_ans;razao_social\n2;NOVA")],
        listing_pages=[page],
    )
    dataset = Dataset(spark, input_dir)
    remote_folders = RemoteFolders(registry="ativas")
    download_inputs = Downloads(
        dataset.archives,
        dataset.registry_files,
        dataset.pages,
        dataset.held_files,
        remote_folders,
    )

    def run_update():
        table_names = ("ledger_lines", "insurer_registry")
        tables = (
            dataset.working_copy(name, f"{tmp_path}/{name}") for name in table_names
        )
        return update_and_republish(
            download_inputs, *tables, f"{tmp_path}/out", date(2025, 2, 15)
        )

    for commit_index in (2, 8, 4):
        with stopping_at_commit(commit_index, after=True), pytest.raises(
            SimulatedCrashError
        ):
            run_update()
    for _ in range(2):
        quarterly_df = (
            run_update().where("report = 'top_claims_quarter'").drop("report", "cnpj")
        )
        expected = [
            (1, "2", "NOVA", 9.0, None, None),
            (2, "1", "NÃO INFORMADO", 6.0, 1, 5.0),
        ]
        assert_same_rows(quarterly_df, expected)
    plan_df = read_table(spark, f"{tmp_path}/out/download_plan")
    assert plan_df.first().destination == "operadoras_ativas/r.csv"


def test_serial_ids_are_independent_of_batching_and_replays(data):
    table = data.target("registry")
    registry.append_updates(data.updates.where("seq < 300"), table)
    registry_df = registry.append_updates(data.updates, table)
    sequence_numbers = sorted(row.seq for row in data.updates.collect())
    assert_same_rows(registry_df.select("id", "seq"), enumerate(sequence_numbers, 1))


def test_download_plan_is_empty_once_planned_files_are_downloaded(
    spark, sample, caplog
):
    dataset = Dataset(spark, sample)
    table = dataset.target("plan")
    plan_df = downloads.write_plan(dataset.pages, dataset.held_files, table, 2025)
    assert plan_df.first().destination == "{folder}/{file_name}".format(
        **plan_df.first().asDict()
    )
    assert table.companion(downloads.EMPTY_LISTINGS).read().where("failed").count() > 0
    assert "listings failed or have no links" in caplog.text
    downloaded_df = dataset.held_files.unionByName(
        plan_df.select("folder", "file_name"), allowMissingColumns=True
    )
    assert downloads.write_plan(dataset.pages, downloaded_df, table, 2025).isEmpty()


@pytest.fixture
def store(spark) -> SqlTable:
    return SqlTable(spark, get_jdbc_url(spark), f"t{uuid.uuid4().hex}", connections=3)


def test_connection_failure_is_not_treated_as_missing_table(store):
    assert not store.exists()
    with pytest.raises(Py4JJavaError, match="not found"):
        replace(store, url="jdbc:derby:memory:absent").exists()
