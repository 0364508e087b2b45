"""Data skew tests: large shuffles stay balanced when one hot key has a third of the ledger rows."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import col, concat, lit, timestamp_seconds, when

from balancete.plans import accounts, anomalies, balances, quality
from tests.helpers import CLAIM_DESCRIPTION, make_df, settings

N_ROWS = 60_000


def measure_shuffle_skew(spark, action) -> float:
    """Return the largest fraction of records read by a single task in any large shuffle stage."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        with settings(spark, {"spark.sql.shuffle.partitions": "32"}):
            action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    max_task_fractions = []
    for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag):
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds:
            tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1000)
            metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
            records_read = [
                m.get().shuffleReadMetrics().recordsRead()
                for m in metrics
                if m.isDefined()
            ]
            if sum(records_read) >= N_ROWS / 4:
                max_task_fractions.append(max(records_read) / sum(records_read))
    return max(max_task_fractions)


def make_skewed_ledger(spark, **hot_overrides):
    row_id = col("id")
    is_hot = row_id % 3 == 0
    default_columns = {
        "reg_ans": (row_id % 5003).cast("string"),
        "cd_conta_contabil": (row_id % 50).cast("string"),
        "descricao": concat(lit(CLAIM_DESCRIPTION.lower()), row_id % 500),
        "loaded_at": timestamp_seconds(1_800_000_000 + row_id).cast("timestamp_ntz"),
    }
    hot_columns = {
        "reg_ans": lit("hot"),
        "cd_conta_contabil": lit("411"),
        "descricao": lit(CLAIM_DESCRIPTION.lower()),
        "loaded_at": default_columns["loaded_at"],
    } | hot_overrides
    return spark.range(0, N_ROWS, numPartitions=8).select(
        lit("2024-01-01").alias("data"),
        lit("0").alias("vl_saldo_inicial"),
        lit("5").alias("vl_saldo_final"),
        *(
            when(is_hot, hot_columns[name]).otherwise(value).alias(name)
            for name, value in default_columns.items()
        ),
    )


@pytest.mark.parametrize(
    "plan", [balances.restatements, accounts.market_rollup, quality.missed_claims]
)
def test_hot_account_does_not_skew_shuffle(spark, as_if_large, plan):
    assert (
        measure_shuffle_skew(spark, lambda: plan(make_skewed_ledger(spark)).collect())
        < 0.15
    )


def test_insurer_with_many_sub_accounts_does_not_skew_shuffle(spark, as_if_large):
    ledger_df = make_skewed_ledger(spark, cd_conta_contabil=concat(lit("4"), "id"))
    registry_df = make_df(spark, "insurer_registry", [])

    def run_scoring():
        anomalies.score_statements(ledger_df, registry_df).collect()

    assert measure_shuffle_skew(spark, run_scoring) < 0.15
