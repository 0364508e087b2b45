"""Test approximate aggregations and ML models against exact results or held-out ground truth."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations, groupby, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, collect_set, desc, lit, regexp_extract, trim

from balancete.plans import (
    anomalies,
    deliveries,
    identity,
    mixes,
    sketches,
    stop_risk,
    trends,
)
from balancete.queries import ledger, models, search
from balancete.queries.shared_sql import WITH_LEDGER
from balancete.sources.dataset import Dataset
from balancete.sources.tables import Table
from tests.brute_force import connected_components, edit_distance
from tests.helpers import (
    assert_same_rows,
    make_df,
    make_ledger_row,
    read_rows,
    run_sql,
    to_tuples,
    write_tables,
)


def reference_mix_vectors(folder: str) -> pd.DataFrame:
    movements_sql = f"""{WITH_LEDGER}
        SELECT insurer, account, sum(abs(closing - opening))::DOUBLE AS moved FROM usable
        WHERE year = 2024 AND length(account) = 3 GROUP BY ALL HAVING moved > 0"""
    movements = run_sql(folder, movements_sql).to_pandas()
    wide = movements.pivot(index="insurer", columns="account", values="moved").fillna(0)
    return wide.div(np.linalg.norm(wide, axis=1), axis=0)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, large_sample
):
    exact_sql = f"""{WITH_LEDGER}
        SELECT period, count(*), count(DISTINCT insurer),
               count(DISTINCT (insurer, cd_conta_contabil)) FILTER (cd_conta_contabil IS NOT NULL)
        FROM (SELECT *, unnest([year || '-Q' || quarter(date), year::VARCHAR, 'all']) AS period
              FROM filed)
        GROUP BY ALL ORDER BY period"""
    estimates = sorted(to_tuples(ledger.approx_distinct_counts(spark, large_sample)))
    for estimate, exact in zip(
        estimates, to_tuples(run_sql(large_sample, exact_sql)), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)

    df = Dataset(spark, large_sample).ledger
    duplicated = sorted(
        to_tuples(sketches.estimate_distinct_counts(df.union(df).repartition(5)))
    )
    assert [row[2:] for row in duplicated] == [row[2:] for row in estimates]


@pytest.mark.parametrize("tables", ["large_sample", "odd"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    exact_sql = f"""{WITH_LEDGER}
        SELECT quarter_start, account[1], list(((closing - opening) * 100)::BIGINT) FROM lines
        WHERE date IS NOT NULL AND account IS NOT NULL AND closing - opening IS NOT NULL
        GROUP BY ALL"""
    groups = {row[:2]: np.sort(row[2]) for row in to_tuples(run_sql(folder, exact_sql))}
    estimates = to_tuples(ledger.approx_change_quantiles(spark, folder))
    assert sorted(row[:3] for row in estimates) == sorted(
        (*k, len(v)) for k, v in groups.items()
    )
    for quarter, account_class, n_rows, *quantiles in estimates:
        for probability, value in zip((0.01, 0.5, 0.99), quantiles):
            ranks = (
                np.flatnonzero(groups[quarter, account_class] == int(value * 100)) + 1
            )
            assert np.abs(ranks - probability * n_rows).min() <= 1 + 0.002 * n_rows


def test_search_suggestions(spark, folder):
    doc_freq = Counter()
    for row in read_rows(folder, "insurer_registry"):
        names = f"{row['razao_social'] or ''} {row['nome_fantasia'] or ''}".lower()
        doc_freq.update(
            {"".join(run) for is_word, run in groupby(names, str.isalpha) if is_word}
        )
    request_ids_by_term = defaultdict(set)
    for row in read_rows(folder, "search_requests"):
        request_ids_by_term[(row["filtro"] or "").strip(" ").lower()].add(
            row["request_id"]
        )

    expected = []
    for term, ids in request_ids_by_term.items():
        if (
            len(term) >= 4
            and term.isalpha()
            and not any(term in word for word in doc_freq)
        ):
            distance, _, word = min(
                (edit_distance(term, w), -n, w) for w, n in doc_freq.items()
            )
            expected.append(
                (term, len(ids), *((word, distance) if distance <= 2 else (None, None)))
            )
    assert_same_rows(search.search_suggestions(spark, folder), expected)


@pytest.mark.parametrize("tables", ["large_sample", "odd"])
def test_peer_insurers_are_nearest_neighbours(spark, request, tables):
    folder = request.getfixturevalue(tables)
    points = reference_mix_vectors(folder)
    result = (
        models.peer_insurers(spark, folder)
        .toPandas()
        .sort_values(["insurer", "position"])
    )
    assert list(result.insurer.unique()) == list(points.index)
    for insurer, peers in result.groupby("insurer"):
        others = points.drop(insurer)
        distances = pd.Series(
            np.linalg.norm(others - points.loc[insurer], axis=1), others.index
        )
        assert list(peers.position) == [1, 2, 3, 4, 5] and peers.peer.is_unique
        assert list(peers.distance) == pytest.approx(
            list(distances[peers.peer]), abs=1e-9
        )
        assert list(peers.distance) == pytest.approx(
            list(distances.nsmallest(5)), abs=1e-9
        )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_clustering_converges_with_low_inertia(spark, data_root, scale):
    points = reference_mix_vectors(str(data_root / scale))
    result = models.insurer_segments(spark, str(data_root / scale)).toPandas()
    result = result.set_index("insurer").sort_index()
    assert list(result.index) == list(points.index)
    assert set(result.segment) == set(range(6))

    centroids = points.groupby(result.segment).mean().to_numpy()
    distances = np.linalg.norm(points.to_numpy()[:, None] - centroids, axis=2)
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.segment]
    )
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.99
    assert (result.distance**2).sum() <= 0.5 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_is_scale_invariant_with_fewer_distinct_mixes_than_clusters(spark):
    mix_ratios = [(1, 0), (1, 3), (7, 3)]
    rows = [
        make_ledger_row(
            "2024-01-01", f"{mix_id}-{size}", "0", f"{amount * size / 100:.2f}", account
        )
        for mix_id, movements in enumerate(mix_ratios)
        for size in (1, 7, 333, 100003)
        for account, amount in zip(("311", "411"), movements)
    ]
    result = mixes.cluster_insurers(
        mixes.compute_account_mixes(make_df(spark, "ledger_lines", rows), 2024)
    ).collect()
    assert len({(row.insurer[0], row.segment) for row in result}) == 3
    assert {row.segment for row in result} == {0, 1, 2}
    assert max(row.distance for row in result) < 1e-12


def test_mix_models_handle_high_cardinality_account_codes(spark, tmp_path):
    rng = Random(4)
    rows = [
        make_ledger_row(
            "2024-01-01",
            str(n % 100),
            "0",
            str(rng.randint(1, 9)),
            f"x{chr(0x4E00 + n)}y",
        )
        for n in range(20_000)
    ]
    rows += [
        make_ledger_row("2024-01-01", str(n), "0", "500", f"41{n // 17}")
        for n in range(100)
    ]
    insurers = [
        {"id": n, "registro_ans": str(n), "modalidade": str(n // 17)}
        for n in range(100)
    ]
    folder = write_tables(tmp_path, ledger_lines=rows, insurer_registry=insurers)
    points = reference_mix_vectors(folder)

    peers = models.peer_insurers(spark, folder).toPandas()
    differences = (
        points.loc[peers.insurer].to_numpy() - points.loc[peers.peer].to_numpy()
    )
    assert len(peers) == 500 and np.allclose(
        peers.distance, np.linalg.norm(differences, axis=1)
    )
    assert (peers.insurer.astype(int) // 17 == peers.peer.astype(int) // 17).all()

    segments = (
        models.insurer_segments(spark, folder)
        .toPandas()
        .set_index("insurer")
        .sort_index()
    )
    centroids = points.groupby(segments.segment).transform("mean")
    assert np.allclose(segments.distance, np.linalg.norm(points - centroids, axis=1))
    assert (
        models.predict_modality(spark, folder).where("predicted = modalidade").count()
        > 90
    )


def test_modality_classifier_beats_majority_baseline_on_test_set(spark, large_sample):
    result = models.predict_modality(spark, large_sample).toPandas()
    assert sorted(result.insurer) == list(reference_mix_vectors(large_sample).index)
    assert list(result.role == "unknown") == list(result.modalidade.isna())
    test = result[result.role == "test"]
    train = result[result.role == "train"]
    assert test.insurer.str[-1].isin(["0", "1"]).all()
    assert not train.insurer.str[-1].isin(["0", "1"]).any()
    assert set(result.predicted) <= set(train.modalidade)
    baseline_accuracy = test.modalidade.value_counts(normalize=True).max()
    assert (test.predicted == test.modalidade).mean() >= baseline_accuracy + 0.3


@pytest.mark.parametrize(
    ("labelled", "predicted"), [("12", "Cooperativa"), ("10", None)]
)
def test_modality_classifier_handles_zero_or_one_training_label(
    spark, labelled, predicted
):
    rows = [
        make_ledger_row("2024-01-01", key, "0", "5", "411")
        for key in ("10", "12", "13")
    ]
    insurers = [{"id": 1, "registro_ans": labelled, "modalidade": "Cooperativa"}]
    result = mixes.predict_modalities(
        mixes.compute_account_mixes(make_df(spark, "ledger_lines", rows), 2024),
        make_df(spark, "insurer_registry", insurers),
    )
    assert [row.predicted for row in result.collect()] == [predicted] * 3


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_value_and_mean_baselines(spark, data_root, scale):
    folder = str(data_root / scale)
    baseline_sql = f"""{WITH_LEDGER}
        SELECT insurer, count(*) AS n, arg_max(claims, quarter_start)::DOUBLE AS latest,
               avg(claims) AS average
        FROM quarterly WHERE quarter_start < DATE '2024-10-01' GROUP BY ALL HAVING n >= 4"""
    forecasts = models.claims_forecast(spark, folder).toPandas()
    joined = forecasts.merge(
        run_sql(folder, baseline_sql).to_pandas(), on="insurer", how="outer"
    )
    assert (joined.n == joined.n_quarters).all() and np.isfinite(joined.forecast).all()
    actual = joined.actual.astype(float)
    errors = (
        joined[["forecast", "latest", "average"]]
        .sub(actual, axis=0)
        .div(actual, axis=0)
    )
    assert errors.abs().median().idxmin() == "forecast"


def test_forecast_recovers_seasonality_and_trend_despite_duplicate_load(spark):
    def true_claims(insurer: int, quarter: int) -> float:
        return 1000 * insurer * (1.0, 1.2, 1.3, 0.7)[quarter % 4] * 1.02**quarter

    rows = [
        make_ledger_row(
            f"{2022 + q // 4}-{q % 4 * 3 + 1:02d}-01",
            str(i),
            f"{true_claims(i, q):.2f}",
            "0",
        )
        for i in range(1, 6)
        for q in range(11)
    ]
    result = trends.forecast(
        make_df(spark, "ledger_lines", [*rows, rows[10]]), date(2024, 10, 1)
    )
    expected = {str(insurer): true_claims(insurer, 11) for insurer in range(1, 6)}
    assert dict(to_tuples(result.select("insurer", "forecast"))) == pytest.approx(
        expected, rel=0.01
    )


def test_stop_risk_meets_auc_threshold(spark, large_sample):
    labels_sql = f"""{WITH_LEDGER}
        SELECT insurer, NOT bool_or(date BETWEEN DATE '2024-10-01' AND DATE '2025-03-31')
        FROM filed GROUP BY insurer HAVING bool_or(quarter_start = DATE '2023-10-01')"""
    risks = models.filing_stop_risk(spark, large_sample)
    assert_same_rows(risks.drop("risk"), run_sql(large_sample, labels_sql))
    pdf = risks.toPandas()
    assert pdf.risk.between(0, 1).all()
    pairwise_diffs = (
        pdf.risk[pdf.stopped].to_numpy()[:, None] - pdf.risk[~pdf.stopped].to_numpy()
    )
    assert (np.sign(pairwise_diffs).mean() + 1) / 2 >= 0.67


def test_stop_risk_scoring_after_table_write_in_same_session(spark, tmp_path):
    rows = [
        make_ledger_row(day, str(insurer), "0", str(amount), account)
        for insurer in range(10)
        for day in ("2022-10-01", "2023-10-01")[: 2 if insurer < 5 else 1]
        for account, amount in (("3", 100), ("41", 50 + 5 * insurer))
    ]
    ledger_df = make_df(spark, "ledger_lines", rows)
    Table(spark, str(tmp_path / "ledger")).append(ledger_df)
    risks = stop_risk.stop_risks(ledger_df, date(2023, 10, 1)).sort("insurer").collect()
    assert [row.insurer for row in risks] == list("01234")
    assert all(0 < a.risk < b.risk < 1 for a, b in pairwise(risks))


def test_binary_modality_prediction_after_table_write_in_same_session(spark, tmp_path):
    labels = {str(insurer): ("311", "411")[insurer // 20] for insurer in range(40)}
    rows = [
        make_ledger_row("2024-01-01", key, "0", "9", label)
        for key, label in labels.items()
    ]
    insurers = [
        {"id": int(key), "registro_ans": key, "modalidade": labels[key]}
        for key in labels
    ]
    ledger_df = make_df(spark, "ledger_lines", rows)
    Table(spark, str(tmp_path / "ledger")).append(ledger_df)
    result = mixes.predict_modalities(
        mixes.compute_account_mixes(ledger_df, 2024),
        make_df(spark, "insurer_registry", insurers),
    )
    assert_same_rows(result.select("insurer", "predicted"), labels.items())


def test_forecast_and_stop_risk_do_not_leak_future_data(spark, folder):
    df = Dataset(spark, folder).ledger
    for predict, quarter, cutoff, column in (
        (trends.forecast, date(2024, 10, 1), "2024-10-01", "forecast"),
        (stop_risk.stop_risks, date(2023, 10, 1), "2024-01-01", "risk"),
    ):
        expected = to_tuples(predict(df, quarter).select("insurer", column))
        assert expected and all(math.isfinite(value) for _, value in expected)
        actual = predict(df.where(trim("data") < cutoff), quarter).select(
            "insurer", column
        )
        assert_same_rows(actual, expected)


def test_anomaly_distances_match_dense_computation(spark, odd):
    movements_sql = f"""{WITH_LEDGER}
        SELECT insurer, quarter_start, coalesce(modalidade, 'NÃO INFORMADO') AS kind, account,
               abs(closing - opening)::DOUBLE AS moved
        FROM current_rows LEFT JOIN registered USING (insurer)
        WHERE moved > 0 AND (insurer, quarter_start) IN (
            SELECT (insurer, quarter_start) FROM filed WHERE quarter_start <= loaded_at)"""
    movements = run_sql(odd, movements_sql).to_pandas()
    wide = movements.pivot(
        index=["insurer", "quarter_start", "kind"], columns="account"
    ).fillna(0)
    vectors = np.sqrt(wide.div(wide.sum(axis=1), axis=0))
    past_means = vectors.groupby("insurer").transform(
        lambda x: x.expanding().mean().shift()
    )
    peer_means = vectors.groupby(["kind", "quarter_start"]).transform("mean")

    scores = models.statement_anomaly_scores(spark, odd).toPandas()
    statements = run_sql(
        odd, f"{WITH_LEDGER} SELECT DISTINCT insurer, quarter_start FROM filed"
    )
    assert_same_rows(zip(scores.insurer, scores.quarter_start), statements)
    assert list(scores.score.isna()) == list(scores.reason.notna())
    scores = scores[scores.reason.isna()].sort_values(["insurer", "quarter_start"])
    for column, baseline in (
        ("past_distance", past_means),
        ("peer_distance", peer_means),
    ):
        expected = np.linalg.norm(vectors - baseline, axis=1)
        assert list(scores[column]) == pytest.approx(expected, abs=1e-5, nan_ok=True)


def test_injected_anomalies_score_highest(spark):
    rng = Random(3)
    factors = {("7", "2024-07-01", "461"): 30} | {
        ("9", "2024-10-01", account): 100 for account in ("311", "411", "461")
    }
    rows = [
        make_ledger_row(
            day,
            key,
            "0",
            f"{amount * factors.get((key, day, account), 1):.2f}",
            account,
        )
        for key in map(str, range(20))
        for day in ("2024-01-01", "2024-04-01", "2024-07-01", "2024-10-01")
        for account, baseline in (("311", 1000), ("411", 800), ("461", 100))
        for amount in [baseline * rng.uniform(0.9, 1.1)]
    ]
    future_dated_row = make_ledger_row("2042-07-01", "3", "0", "1", "461")
    scores = anomalies.score_statements(
        make_df(spark, "ledger_lines", [*rows, future_dated_row]),
        make_df(spark, "insurer_registry", []),
    )
    flagged = {row.insurer: row for row in scores.orderBy(desc("score")).take(2)}
    assert all(row.is_unusual for row in flagged.values())
    assert (flagged["7"].quarter_start, flagged["7"].odd_account) == (
        date(2024, 7, 1),
        "461",
    )
    assert flagged["9"].size_change == pytest.approx(math.log(100), abs=0.2)


def test_sub_account_anomaly_ranks_first_and_unscored_statements_have_reason(spark):
    rng = Random(4)
    rows = [
        make_ledger_row(
            day, key, "0", f"{baseline * factor * rng.uniform(0.9, 1.1):.2f}", account
        )
        for key in map(str, range(20))
        for day in ("2024-01-01", "2024-04-01", "2024-07-01")
        for account, baseline in (("4", 900), ("411", 800), ("4111", 750), ("4112", 50))
        for factor in [10 if (key, day, account) == ("5", "2024-07-01", "4112") else 1]
    ]
    reasons = {
        "dated_after_load": make_ledger_row("2042-07-01", "1", "0", "1"),
        "no_usable_balance": make_ledger_row("2023-01-01", "1", None, "1"),
        "no_movement": make_ledger_row("2023-04-01", "1", "1", "1"),
    }
    ledger_df = make_df(spark, "ledger_lines", [*rows, *reasons.values()])
    scores = anomalies.score_statements(
        ledger_df, make_df(spark, "insurer_registry", [])
    )
    top_row = scores.orderBy(desc("score")).first()
    assert (top_row.insurer, top_row.odd_account, top_row.is_unusual) == (
        "5",
        "4112",
        True,
    )
    unscored = scores.where("score IS NULL AND is_unusual").select(
        "reason", "quarter_start"
    )
    assert_same_rows(
        unscored, [(n, date.fromisoformat(r["data"])) for n, r in reasons.items()]
    )


def make_raw_records(spark, rows: list[dict]):
    numbered = [row | {"id": row_no} for row_no, row in enumerate(rows)]
    df = make_df(spark, "insurer_registry", numbered).withColumnRenamed("id", "row_no")
    return df.withColumn("source_file", lit("a.csv"))


def test_entity_resolution_merges_dirty_duplicates_but_not_related_companies(spark):
    # The company names and identifiers are fictitious.
    existing = [
        {
            "id": 1,
            "registro_ans": "11",
            "cnpj": "191.0",
            "razao_social": "ALFA SAÚDE LTDA",
        },
        {
            "id": 2,
            "registro_ans": "22",
            "cnpj": "00000000000191",
            "razao_social": "BETA ODONTO",
        },
        {
            "id": 3,
            "registro_ans": " 11",
            "cnpj": "nan",
            "razao_social": "ALFA SAÚDE LTDA",
        },
    ]
    incoming = [
        {"cnpj": "00000000000191", "razao_social": "Alfa Saude Ltad.", "uf": "SP"},
        {"registro_ans": "33", "razao_social": "ALFA SAÚDE LTDA"},
    ]
    companies = identity.resolve_companies(
        make_df(spark, "insurer_registry", existing), make_raw_records(spark, incoming)
    )
    cols = [
        "registry_id",
        "n_stored",
        "n_delivered",
        "registro_ans",
        "cnpj",
        "razao_social",
        "uf",
    ]
    assert_same_rows(
        companies.select(cols),
        [
            (1, 2, 1, "11", "00000000000191", "ALFA SAÚDE LTDA", "SP"),
            (2, 1, 0, "22", "00000000000191", "BETA ODONTO", None),
            (None, 0, 1, "33", None, "ALFA SAÚDE LTDA", None),
        ],
    )


def test_entity_resolution_matches_brute_force_pairwise_scoring(spark):
    rng = Random(5)
    weights = {"registro_ans": 4, "cnpj": 3, "logradouro": 2, "telefone": 2, "cep": 1}
    rows = [
        {"id": row_id, "razao_social": "".join(rng.choices("ABC", k=7))}
        | {name: rng.choice([None, *map(str, range(1, 20))]) for name in weights}
        for row_id in range(150)
    ]

    def score_pair(a: dict, b: dict) -> int:
        names_match = edit_distance(a["razao_social"], b["razao_social"]) <= 2
        return 4 * names_match + sum(
            w for name, w in weights.items() if a[name] and a[name] == b[name]
        )

    edges = [
        (a["id"], b["id"]) for a, b in combinations(rows, 2) if score_pair(a, b) >= 7
    ]
    expected = {
        frozenset(group) for group in connected_components(range(150), edges).values()
    }
    assert 10 < len(expected) < 140
    result = identity.assign_companies(
        make_df(spark, "insurer_registry", rows), make_raw_records(spark, [])
    )
    groups = result.groupBy("company_no").agg(collect_set("id"))
    assert {frozenset(ids) for _, ids in to_tuples(groups)} == expected


def test_every_record_belongs_to_one_company(spark, odd):
    data = Dataset(spark, odd)
    companies = models.resolve_insurer_identities(spark, odd).toPandas()
    assert companies.company_no.is_unique
    assert companies.n_stored.sum() == data.registry.count()
    assert (
        companies.n_delivered.sum()
        == deliveries.read_registry_records(data.registry_files).count()
    )


def test_entity_resolution_precision_and_recall_without_registration_numbers(
    spark, sample
):
    data = Dataset(spark, sample)
    # The city column is not used for matching, so it can hold the ground-truth registration number.
    masked_cols = {
        "cidade": regexp_extract("registro_ans", r"[1-9]\d*", 0),
        "registro_ans": lit(""),
    }
    input_dfs = (data.registry, deliveries.read_registry_records(data.registry_files))
    result = identity.assign_companies(
        *(df.withColumns(masked_cols) for df in input_dfs)
    )
    records = (
        result.select("company_no", col("cidade").alias("truth")).dropna().toPandas()
    )

    def count_pairs(*keys: str) -> int:
        return sum(math.comb(size, 2) for size in records.groupby(list(keys)).size())

    true_positives = count_pairs("company_no", "truth")
    assert true_positives / count_pairs("company_no") >= 0.98
    assert true_positives / count_pairs("truth") >= 0.95
