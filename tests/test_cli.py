from __future__ import annotations

import json

import pytest

from balancete.cli import main
from balancete.sources.sql_store import get_jdbc_url
from balancete.sources.tables import read_table
from tests.helpers import CLAIM_DESCRIPTION, make_zip_archive, write_files, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def archives(tmp_path) -> str:
    csv_text = f"data;reg_ans;descricao;vl_saldo_inicial;vl_saldo_final\n2024-12-01;007;{CLAIM_DESCRIPTION};5,5;2"
    return write_files(
        tmp_path / "archives",
        {"4T2024.zip": make_zip_archive(("4T2024.csv", csv_text))},
    )


@pytest.fixture
def files(tmp_path) -> str:
    return write_files(
        tmp_path / "files", {"a.csv": "registro_ans;razao_social\n007;ALFA SAÚDE"}
    )


def test_report_and_search_commands_end_to_end(run, archives, files, empty, tmp_path):
    output_dir = tmp_path / "out"
    assert "ALFA SAÚDE" in run(
        "publish-reports", archives, files, output_dir, "--as-of", "2025-02-15"
    )
    report = run(
        "report",
        "top_claims_quarter",
        output_dir / "typed_ledger",
        output_dir / "registry",
        "--as-of=2025-01-01",
    )
    assert "3.5" in report and "0 malformed rows" in report
    assert (
        json.loads(run("search-names", output_dir / "registry", "sa_de"))[
            "registro_ans"
        ]
        == "007"
    )
    assert "ALFA SAÚDE" in run(
        "search-names",
        output_dir / "registry",
        "alfa",
        "--output",
        output_dir / "found",
    )

    table_paths = [output_dir / name for name in ("ledger", "registry")]
    as_of_arg = "--as-of=2025-02-15"
    listing_paths = [
        f"{empty}/{name}.parquet" for name in ("listing_pages", "held_files")
    ]
    assert "previous_position" in run(
        "update", archives, files, *listing_paths, *table_paths, output_dir, as_of_arg
    )
    assert "3.5" in run(
        "restate",
        output_dir / "typed_ledger",
        output_dir / "registry",
        output_dir / "restated",
        as_of_arg,
    )


def test_ledger_commands(spark, run, archives, tmp_path):
    ledger_path = tmp_path / "ledger"
    assert "holds 1 rows" in run("load-ledger", archives, ledger_path)
    assert "holds 1 rows" in run("watch-archives", archives, ledger_path)
    assert "4T2024.zip" not in run("replace-republished", archives, ledger_path)
    assert "holds 1 rows" in run("type-ledger", ledger_path, tmp_path / "typed")
    assert "recovered" in run(
        "replay-quarantine", tmp_path / "typed", tmp_path / "replayed"
    )
    assert "4T2024.csv" in run("unpack", archives, tmp_path / "unpacked")
    assert "holds 1 rows" in run(
        "load-sql", archives, get_jdbc_url(spark), "contas", tmp_path
    )


def test_registry_commands(spark, run, files, tmp_path):
    registry_path = tmp_path / "registry"
    assert "loaded" in run("audit-registry-files", files)
    assert "holds 1 rows" in run("load-registry", files, registry_path)
    assert "holds 1 rows" in run("refresh-registry", files, registry_path)
    assert "holds 1 rows" in run("export-json", registry_path, tmp_path / "json")
    assert "holds 1 rows" in run(
        "export-sql", registry_path, get_jdbc_url(spark), "operadoras"
    )
    staging_dir = write_tables(
        tmp_path / "staged", registry_updates=[{"seq": 1, "id": 7}]
    )
    updates_path = f"{staging_dir}/registry_updates.parquet"
    assert "holds 2 rows" in run(
        "update-registry", "upsert", updates_path, registry_path
    )
    assert "holds 2 rows" in run(
        "sync-sql", updates_path, get_jdbc_url(spark), "operadoras", tmp_path
    )


def test_commands_on_plain_parquet_tables(spark, run, sample, tmp_path):
    assert "top_claims_quarter: The ten insurers" in run("queries")
    run("query", "top_claims_quarter", sample, "--output", tmp_path / "top")
    assert read_table(spark, f"{tmp_path}/top").count() == 10
    pages_path = f"{sample}/listing_pages.parquet"
    held_files_path = f"{sample}/held_files.parquet"
    assert "holds 0 rows" not in run(
        "plan-downloads", pages_path, held_files_path, tmp_path / "plan", "--year=2025"
    )


def test_query_parameters_are_parsed_and_validated(run, odd):
    assert "2021-10-15" in run(
        "query", "previous_year", odd, "--set", "as_of=2022-06-01"
    )
    assert "/2022/" in run("query", "recent_year_folders", odd, "--set", "year=2022")
    with pytest.raises(ValueError, match="not 'year'"):
        run("query", "previous_year", odd, "--set", "year=2022")
