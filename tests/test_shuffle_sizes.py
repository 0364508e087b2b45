"""Full-ledger plans shuffle few bytes per row, even when lookup tables are too large to broadcast."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, concat, floor, lit, nullif, sqrt

from balancete.operators.lookup import LookupTable
from balancete.plans import anomalies, quality
from tests.helpers import (
    CLAIM_DESCRIPTION,
    LOADED_AT,
    assert_same_rows,
    make_df,
    measure_shuffle_bytes,
)

N_ROWS = 100_000
N_COPIES = 1000


@pytest.fixture
def ledger(spark):
    """Return statements with 25 accounts over 8 quarters, duplicating the first N_COPIES rows."""
    row_id = col("id") % N_ROWS
    quarter_start = add_months(
        lit("2022-01-01"), (floor(row_id / 25) % 8 * 3).cast("int")
    )
    columns = {
        "data": quarter_start,
        "reg_ans": floor(row_id / 200),
        "cd_conta_contabil": row_id % 25,
        "descricao": concat(lit(CLAIM_DESCRIPTION), row_id % 25),
        "vl_saldo_inicial": F.hash(row_id),
        "vl_saldo_final": F.hash(-row_id - 1),
        "source_file": lit("a.zip"),
    }
    return spark.range(0, N_ROWS + N_COPIES, numPartitions=4).select(
        *(column.cast("string").alias(name) for name, column in columns.items()),
        lit(LOADED_AT).cast("timestamp_ntz").alias("loaded_at"),
    )


def collect_with_shuffle_bytes_per_row(ledger, plan) -> tuple[list, float]:
    rows = []
    n_bytes = measure_shuffle_bytes(
        ledger.sparkSession, lambda: rows.extend(plan(ledger).collect())
    )
    return rows, n_bytes / N_ROWS


@pytest.mark.parametrize(("max_slots", "most_kept"), [(2**21, 1500), (1, 20_000)])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, max_slots, most_kept
):
    lookup = LookupTable(spark.range(0, 20_000, 20), "id")
    candidate_ids = [
        row.id for row in lookup.sift(spark.range(20_000), max_slots).collect()
    ]
    assert set(candidate_ids) >= set(range(0, 20_000, 20))
    assert len(set(candidate_ids)) == len(candidate_ids) <= most_kept


def test_finds_duplicates_without_shuffling_every_full_row(ledger, as_if_large):
    duplicates, bytes_per_row = collect_with_shuffle_bytes_per_row(
        ledger, quality.duplicate_rows
    )
    assert [row.n_copies for row in duplicates] == [2] * N_COPIES
    assert bytes_per_row < 20


def test_file_profile_counts_duplicates_without_shuffling_every_full_row(
    ledger, as_if_large
):
    (profile,), bytes_per_row = collect_with_shuffle_bytes_per_row(
        ledger, quality.file_profile
    )
    assert (profile.n_rows, profile.surplus_rows) == (N_ROWS + N_COPIES, N_COPIES)
    assert bytes_per_row < 20


@pytest.mark.parametrize("max_keys", [1, 20, 1000])
def test_lookup_matches_inner_join_for_frequent_and_rare_keys(spark, max_keys):
    df = spark.range(400).withColumn("key", nullif(floor(sqrt("id")), lit(15)))
    counts_df = df.groupBy("key").count()
    joined_df = LookupTable(counts_df, "key").attach_counted(df, "count", max_keys)
    assert_same_rows(joined_df, df.join(counts_df, "key"))


def test_statement_scoring_shuffles_account_rows_only_twice(spark, ledger, as_if_large):
    def score(df):
        return anomalies.score_statements(df, make_df(spark, "insurer_registry", []))

    scores, bytes_per_row = collect_with_shuffle_bytes_per_row(ledger, score)
    assert sum(row.score is not None for row in scores) == N_ROWS / 25
    assert bytes_per_row < 90


def test_counts_all_shuffle_bytes_when_skipped_stages_are_evicted(spark):
    def run_query(n_runs: int) -> None:
        df = spark.range(0, 2, numPartitions=2).withColumn("n", col("id"))
        for _ in range(20):
            df = df.groupBy((col("id") + 1).alias("id")).agg(F.sum("n").alias("n"))
        for _ in range(n_runs):
            df.collect()

    # Each rerun skips the 20 shuffle stages, and Spark retains only 1,000 stages per session.
    single_run_bytes = measure_shuffle_bytes(spark, lambda: run_query(1))
    assert measure_shuffle_bytes(spark, lambda: run_query(70)) == single_run_bytes > 0
