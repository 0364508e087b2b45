from __future__ import annotations

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq

from balancete.llm import queries
from balancete.llm.secret_scan import find_secrets
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    make_documents_df,
    make_documents_table,
    make_edge_case_documents,
)

# All credentials and hosts in this file are fake test data.
FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
FAKE_SECRET_KEY = "madeUp4Test/" * 3
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HIGH_CONFIDENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def reference_digest(doc_id, text) -> tuple:
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(HIGH_CONFIDENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = (sum(span[1] == rank for span in spans) for rank in range(3))
    return doc_id, *counts, sha256(serialized.encode()).hexdigest()


def collect_findings(spark, texts: list[str], **kwargs) -> list[list[tuple]]:
    findings = find_secrets(
        make_documents_df(spark, list(enumerate(texts))), **kwargs
    ).sort("doc_id")
    return [
        [(span.kind, texts[row.doc_id][span.start : span.end]) for span in row.spans]
        for row in findings.collect()
    ]


def test_high_confidence_findings_match_python_reference(spark, sample, tmp_path):
    rng = random.Random(10)
    fragments = [
        "API_Key",
        "ſecret",
        ": ",
        "'",
        " ",
        "😀",
        "\n\n",
        FAKE_ACCESS_KEY_ID,
        "A",
    ]
    fragments += ["token", "=", "0123abcd"] * 4
    rows = [(n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    rows += [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    rows += [*make_edge_case_documents(), (-5, "token=0123456789abcdef " * 20_000)]
    rows += [(-6, f"{FAKE_ACCESS_KEY_ID}\n{' ' * 300_000}x")]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    findings = queries.secret_findings(spark, str(tmp_path)).drop("spans")
    assert_same_rows(findings, [reference_digest(*row[:2]) for row in rows])


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [(1, "😀 Token = '0123456789abcdef' user=alice")]
    pq.write_table(make_documents_table(rows), tmp_path / "documents.parquet")
    findings = queries.secret_findings(spark, str(tmp_path)).first()
    assert findings.spans == "assign:2:27,hex:11:27,identifier:34:39"
    assert findings.base_sha256 == sha256(b"assign:2:27,hex:11:27").hexdigest()


def test_low_confidence_findings_require_nearby_counterpart(spark, as_if_large):
    expected = {
        f"{FAKE_ACCESS_KEY_ID} and {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("key", FAKE_SECRET_KEY),
        ],
        "user: alice\npwd: hunter2!": [
            ("identifier", "alice"),
            ("password", "hunter2!"),
        ],
        "db://bob:pw@db.example:99/x": [
            ("url_password", "pw"),
            ("endpoint", "db.example:99"),
        ],
        "host=db.test token=madeupmadeup": [
            ("endpoint", "db.test"),
            ("assign", "madeupmadeup"),
        ],
        FAKE_SECRET_KEY: [],
        "pwd: hunter2! and secret=other": [],
        "user=alice host=db.example": [],
        "https://git.example 0123456789abcdef": [("hex", "0123456789abcdef")],
        "user=alice\n\npwd=hunter2": [],
        "[one]\nuser=alice\n[two]\npwd=hunter2": [],
    }
    assert collect_findings(spark, list(expected)) == list(expected.values())


def test_pairs_credential_parts_up_to_max_gap_at_any_offset(spark):
    cases = [(indent, gap) for indent in range(23) for gap in (9, 10, 11)]
    texts = [
        f"{' ' * indent}user=alice{' ' * (gap - 4)}pwd=hunter2" for indent, gap in cases
    ]
    assert [len(spans) for spans in collect_findings(spark, texts, max_gap=10)] == [
        2,
        2,
        0,
    ] * 23
