"""Test reports on a small dataset of fictitious insurers with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from balancete.jobs.ledger import build_typed
from balancete.plans import balances, claims, reports
from balancete.plans.search import find_insurers
from balancete.sources.dataset import Dataset
from tests.helpers import (
    CLAIM_DESCRIPTION,
    assert_same_rows,
    make_df,
    make_ledger_row,
    get_executed_plan,
    settings,
    to_tuples,
    write_tables,
)

AS_OF = date(2025, 2, 15)

REGISTRY = [
    dict(zip(("id", "registro_ans", "cnpj", "razao_social", "nome_fantasia"), row))
    for row in [
        (1, "100001", "01000000000191", "ALFA SAÚDE LTDA", "Alfa"),
        (2, "100002 ", None, "BETA ODONTO S.A.", "Saude 100%"),
        (3, "100003", "03000000000100", "GAMA PLANOS", None),
        (4, "100003", "03000000000100", "GAMA PLANOS", None),
        (5, "100004", "04000000000155", "DELTA MED", "Delta Saúde 1000"),
    ]
]

LEDGER = [
    make_ledger_row("2024-10-01", "100001", "1000,50", "400,25"),
    make_ledger_row("2024-11-15", "100001", "100", "50"),
    make_ledger_row("2024-11-14", "100002", "300,00", "100,00"),
    make_ledger_row("2024-12-31", " 100001", "10,00", "5,00"),
    make_ledger_row("2024-12-01", "100003", "40,00", "10,00"),
    make_ledger_row("2024-12-01", "100004", "70,00", None),
    make_ledger_row("2024-12-01", "999999", "-5,00", "20,00"),
    make_ledger_row("2025-06-01", "100002", "9,00", "2,00"),
    make_ledger_row(
        "2024-12-01",
        "100001",
        "0",
        "5000,00",
        descricao=CLAIM_DESCRIPTION.replace("MEDICO", "MÉDICO"),
    ),
    make_ledger_row("2024-09-30", "100002", "1,00", "801,00"),
    make_ledger_row("2023-12-31", "100001", "7777,00", "0"),
    make_ledger_row("2025-01-01", "100001", "10,00", "0"),
    make_ledger_row("01/12/2024", "100001", "1", "0"),
    make_ledger_row("2024-12-01", "555555", "1.234,56", "0"),
    make_ledger_row("2021-12-01", "555555", "1.234,56", "0"),
    make_ledger_row(None, "100001", "1", "0"),
]

EXPECTED = {
    reports.ROLLING_CLAIMS: [
        ("100004", None),
        ("100001", 60),
        ("100003", 60),
        ("100002", 7),
        (" 100001", 5),
        ("999999", -25),
    ],
    reports.QUARTERLY_CLAIMS: [
        ("100004", None),
        ("100001", 650.25),
        ("100002", 200),
        ("100003", 60),
        (" 100001", 5),
        ("999999", -25),
    ],
    reports.YEARLY_EXPENSES: [
        ("100004", None),
        ("100001", 4349.75),
        ("100002", 600),
        ("999999", 25),
        (" 100001", -5),
        ("100003", -60),
    ],
}


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory) -> Dataset:
    folder = tmp_path_factory.mktemp("by_hand")
    return Dataset(
        spark, write_tables(folder, ledger_lines=LEDGER, insurer_registry=REGISTRY)
    )


@pytest.fixture(scope="module")
def typed(data):
    return build_typed(data.working_copy("ledger_lines"), data.target("typed"))


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_report_returns_ranked_rows_from_raw_and_typed_ledgers(
    data, typed, report, caplog
):
    ranking = reports.run_report(report, data.ledger, data.registry, AS_OF)
    rows = to_tuples(ranking.rows)
    assert [(key, amount) for key, _, _, amount in rows] == EXPECTED[report]
    labels = {key: (cnpj, name) for key, cnpj, name, _ in rows}
    assert labels["100002"] == ("NÃO INFORMADO", "BETA ODONTO S.A.")
    assert labels["999999"] == ("NÃO INFORMADO", "NÃO INFORMADO")
    assert labels[" 100001"] == labels["100001"]
    assert ranking.n_malformed == 2
    assert f"{report.name} left out 2 rows" in caplog.text
    assert (
        to_tuples(reports.run_report(report, typed, data.registry, AS_OF).rows) == rows
    )


def test_as_of_date_defaults_to_today(spark, data):
    ledger = make_df(
        spark,
        "ledger_lines",
        [make_ledger_row(date.today().isoformat(), "1", "3", "1"), LEDGER[0]],
    )
    ranking = reports.run_report(reports.ROLLING_CLAIMS, ledger, data.registry)
    assert [row.total_despesa for row in ranking.rows.collect()] == [2]


def test_empty_quarter_returns_no_rows_but_latest_published_quarter_has_rows(data):
    as_of = date(2026, 2, 1)
    ranking = reports.run_report(
        reports.QUARTERLY_CLAIMS, data.ledger, data.registry, as_of
    )
    assert ranking.rows.isEmpty()
    (row,) = reports.top_claims_of_latest_quarter(
        data.ledger, data.registry, as_of
    ).collect()
    assert (row.quarter_start, row.total_despesa) == (date(2025, 4, 1), 7)


@pytest.mark.parametrize(
    ("opening", "first_names"), [("1", ["N29", "N00"]), ("-1", ["N00", "N01"])]
)
def test_ranking_when_join_fanout_exceeds_row_limit(spark, opening, first_names):
    names = [f"N{number:02d}" for number in [*range(30), 29]]
    registry = make_df(
        spark,
        "insurer_registry",
        [{"registro_ans": "1", "razao_social": n} for n in names],
    )
    ledger = make_df(
        spark, "ledger_lines", [make_ledger_row("2024-10-01", "1", opening, "0")]
    )
    rows = reports.run_report(
        reports.QUARTERLY_CLAIMS, ledger, registry, AS_OF
    ).rows.collect()
    assert len(rows) == 10 and [row.razao_social for row in rows[:2]] == first_names


def test_typed_ledger_scan_prunes_partitions_and_columns(typed):
    report = reports.QUARTERLY_CLAIMS
    totals = reports.aggregate_ledger_totals(report, typed, report.period(AS_OF))
    scan = get_executed_plan(totals).partition("FileScan")[2]
    assert (
        ">= 2024-10-01"
        in scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )
    assert "source_file" not in scan and "cd_conta_contabil" not in scan


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_period_filter_is_pushed_down_to_raw_ledger_scan(spark, data, report):
    period = report.period(AS_OF)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_executed_plan(
            reports.aggregate_ledger_totals(report, data.ledger, period)
        )
    pushed_filters = plan.partition("PushedFilters")[2]
    assert f"GreaterThanOrEqual(data,{period.start})" in pushed_filters
    assert period.end is None or f"LessThan(data,{period.end})" in pushed_filters


def test_all_reports_scan_ledger_once(data, typed):
    assert (
        get_executed_plan(reports.build_all_reports(typed, data.registry, AS_OF)).count(
            "FileScan"
        )
        == 2
    )


def test_analyses_match_on_raw_and_typed_ledgers(data, typed):
    for transform in (
        claims.quarterly_claims,
        claims.loss_ratios,
        balances.current_balances,
        balances.restatements,
        balances.continuity_breaks,
    ):
        assert_same_rows(transform(typed), transform(data.ledger))


@pytest.mark.parametrize(
    ("term", "ids"),
    [
        ("saúde", [1, 5]),
        ("saude", [2]),
        ("sa_de", [1, 2, 5]),
        ("100%", [2, 5]),
        ("100\\%", [2]),
        ("100\\", [2]),
        ("\\GAMA", [3, 4]),
        ("' OR 1=1 --", []),
        ("", [1, 2, 3, 4, 5]),
        (None, [1, 2, 3, 4, 5]),
    ],
)
def test_search(data, term, ids):
    assert sorted(row.id for row in find_insurers(data.registry, term).collect()) == ids
