"""Test archive and registry queries against ``zipfile`` and ``csv`` reference implementations."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from balancete.queries import reports, reports_sql, steps
from balancete.schema import REGISTRY_COLUMNS
from tests import brute_force
from tests.brute_force import clean_record, normalize_key
from tests.helpers import assert_same_rows, read_rows, run_sql, to_tuples, write_tables


@pytest.fixture
def members(folder):
    return brute_force.parse_archive_members(read_rows(folder, "ledger_archives"))


@pytest.fixture
def registry_files(folder):
    return brute_force.parse_csv_files(read_rows(folder, "registry_files"))


def records(files):
    return [
        (file, row_no, row) for file in files for row_no, row in file.accepted.items()
    ]


def group_rows_by_archive(members) -> dict[str, list[dict]]:
    archives = defaultdict(list)
    for member, _, row in records(members):
        archives[member.path].append(row)
    return archives


def read_rows_by_archive(folder) -> dict[str, list[dict]]:
    archives = defaultdict(list)
    for row in read_rows(folder, "ledger_lines"):
        archives[row["source_file"]].append(row)
    return archives


def test_registry_rejects(spark, folder, registry_files):
    expected = [
        (path, n, reason) for path, _, n, reason in brute_force.rejects(registry_files)
    ]
    actual = steps.load_rejects(spark, folder).select("source_file", "row_no", "reason")
    assert_same_rows(actual, expected)


def test_encoding_fallback_and_header_normalization(spark, folder, members):
    encodings = [(m.path, m.member, m.encoding) for m in members if m.encoding]
    assert_same_rows(steps.csv_encoding_fallback(spark, folder), encodings)
    headers = [
        (m.path, m.member, *pair)
        for m in members
        for pair in zip(m.spellings, m.header)
    ]
    assert_same_rows(steps.normalize_headers(spark, folder), headers)


def test_file_selection(spark, folder):
    sources = [
        ("demonstracoes_contabeis", "ledger_archives", ".zip"),
        ("operadoras_ativas", "registry_files", ".csv"),
    ]
    expected = [
        (name, file["path"], file["modified_at"])
        for name, table, suffix in sources
        for file in brute_force.select_files(read_rows(folder, table), suffix)
    ]
    assert_same_rows(steps.list_files(spark, folder), expected)


def test_registry_load_steps(spark, folder, registry_files):
    region_col = "regiao_de_comercializacao"
    extractors_by_step = {
        steps.csv_scan: lambda row: map(row.get, REGISTRY_COLUMNS),
        steps.truncate_fields: lambda row: map(
            clean_record(row).get, ["telefone", "fax", "cep"]
        ),
        steps.guard_int64: lambda row: (
            row.get(region_col),
            clean_record(row)[region_col],
        ),
    }
    rows = records(registry_files)
    for step, extract in extractors_by_step.items():
        assert_same_rows(
            step(spark, folder), [(f.path, n, *extract(row)) for f, n, row in rows]
        )
    expected_ids = [
        (file.path, n, row_id) for row_id, (file, n, _) in enumerate(rows, 1)
    ]
    assert_same_rows(steps.surrogate_id(spark, folder), expected_ids)


def test_union_by_name_preserves_all_values(spark, folder, registry_files):
    actual = steps.union_by_name(spark, folder)
    assert len(actual.columns) == 2 + len(
        {name for f in registry_files for name in f.header}
    )
    values = {
        (path, n): sorted(filter(None, rest)) for path, n, *rest in to_tuples(actual)
    }
    assert values == {
        (file.path, n): sorted(filter(None, row.values()))
        for file, n, row in records(registry_files)
    }


def reference_registry_refresh(folder, registry_files) -> list[dict]:
    registry = read_rows(folder, "insurer_registry")
    for file, _, record in records(registry_files):
        if not (key := normalize_key(record.get("registro_ans"))):
            continue
        if all(normalize_key(row["registro_ans"]) != key for row in registry):
            registry.append(
                {"id": max(row["id"] for row in registry) + 1, "registro_ans": key}
            )
        updates = {
            name: clean_record(record).get(name)
            for name in set(file.header) - {"id", "registro_ans"}
        }
        for row in (
            row for row in registry if normalize_key(row["registro_ans"]) == key
        ):
            row.update(
                {name: None if v is None else str(v) for name, v in updates.items()}
            )
    return registry


def run_report_queries(tables: str) -> list[tuple]:
    return [
        (name, position, *row)
        for name in ("top_claims_rolling", "top_claims_quarter", "top_expenses_year")
        for position, row in enumerate(
            to_tuples(run_sql(tables, getattr(reports_sql, name.upper()))), 1
        )
    ]


def test_reports_after_incremental_update(
    spark, folder, members, registry_files, tmp_path
):
    stored = read_rows_by_archive(folder)
    mtimes = {m.path: m.modified_at for m in members}
    for path, rows in group_rows_by_archive(members).items():
        if all(mtimes[path] > row["loaded_at"] for row in stored[path]):
            stored[path] = rows
    updated = write_tables(
        tmp_path,
        ledger_lines=[row for rows in stored.values() for row in rows],
        insurer_registry=reference_registry_refresh(folder, registry_files),
    )
    before = {
        (name, key): (n, total)
        for name, n, key, *_, total in run_report_queries(folder)[::-1]
    }
    expected = [
        (*r, *before.get((r[0], r[2]), (None, None)))
        for r in run_report_queries(updated)
    ]
    assert_same_rows(reports.update_and_republish(spark, folder), expected)


def test_reports_from_files(spark, folder, members, registry_files, tmp_path):
    keyed_rows = (
        row for _, _, row in records(registry_files) if row.get("registro_ans")
    )
    latest = {row["registro_ans"].strip(" "): row | {"id": 0} for row in keyed_rows}
    ledger = [row for _, _, row in records(members)]
    tables = write_tables(
        tmp_path, ledger_lines=ledger, insurer_registry=list(latest.values())
    )
    assert_same_rows(
        reports.files_to_reports(spark, folder), run_report_queries(tables)
    )
