from __future__ import annotations

import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from balancete.llm import queries
from balancete.scratch import stage
from tests.llm.corpora import (
    CLASHING_NAMES,
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
    with_clashing_columns,
)

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query is not queries.read_table
]
TABLES = ("documents", "labels", "benchmark", "conversations")


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, tmp_path):
    passage = generate_random_text("passage", 60)
    item = generate_random_text("item", 30)
    body = generate_random_text("body", 3000)
    pq.write_table(
        pa.table({"item_id": [1], "text": [item]}), tmp_path / "benchmark.parquet"
    )
    rows = [
        (1, f"{generate_random_text(1, 30)}\n{passage}"),
        (2, f"{passage}\n{generate_random_text(2, 30)}"),
        (3, passage),
        (4, body),
        (5, f"{body} more"),
        (6, f"{generate_random_text(6, 30)} {item}"),
        (7, "spam " * 50),
        (8, f"{body.replace('a', 'A')} more"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows + make_edge_case_documents())
    )
    ids = [[row[0] for row in rows + make_edge_case_documents()]]
    expected_dtypes = docs.dtypes
    for name, apply_stage in corpus_pipeline.STAGES:
        docs = stage(apply_stage(spark, docs, str(tmp_path)))
        output_rows = docs.collect()
        ids.append([row.doc_id for row in output_rows])
        assert docs.dtypes == expected_dtypes
        assert all(
            row[column] == column for row in output_rows for column in CLASHING_NAMES
        )
        if name == "line_dedup":
            assert [row.text for row in output_rows if row.doc_id == 2] == [
                generate_random_text(2, 30)
            ]

    removed = [set(before) - set(after) for before, after in zip(ids, ids[1:5])]
    assert removed == [
        {7, 9001, 9002, 9003, 9006, 9007, -(2**63), 2**63 - 1},
        {3, 5},
        {8},
        {6},
    ]
    assert (ids[2].count(9004), ids[3].count(9004)) == (2, 1)
    assert ids[5].count(9004) == 3 and set(ids[5]) <= set(ids[4])


def test_run_returns_mixed_corpus_with_correct_char_counts(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    mixed = corpus_pipeline.run(spark, sample)
    assert mixed.dtypes == docs.dtypes
    assert mixed.where("n_chars != length(text)").isEmpty()
    assert 0.5 < mixed.count() / docs.count() < 1


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_with_clashing_columns_return_empty_results(
    spark, sample, tmp_path, query
):
    for name in TABLES:
        schema = pq.read_schema(f"{sample}/{name}.parquet")
        extended_schema = pa.schema(
            [*schema, *((column, pa.string()) for column in CLASHING_NAMES)]
        )
        pq.write_table(extended_schema.empty_table(), tmp_path / f"{name}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
