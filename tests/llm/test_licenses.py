from __future__ import annotations

from balancete.llm import queries
from balancete.llm.license_templates import TEMPLATES
from balancete.llm.licenses import scan_licenses
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
)

MIT = TEMPLATES[0].text


def scan_texts(spark, texts: list[str]) -> list:
    return (
        scan_licenses(make_documents_df(spark, list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )


def test_uniquely_identifies_each_template_in_surrounding_text(spark):
    noise = f"the {generate_random_text(1, 50)} of the license, under this {generate_random_text(2, 20)}"
    results = scan_texts(
        spark, [f"{noise} {template.text.upper()} {noise}" for template in TEMPLATES]
    )
    for template, row in zip(TEMPLATES, results, strict=True):
        assert [(m.license, m.coverage) for m in row.matches] == [
            (template.license, 1.0)
        ]


def test_coverage_counts_template_words_matched_in_order(spark):
    # The license text is deliberately corrupted.
    words = MIT.replace("/", " ").split()
    with_substitutions = [
        "other" if i % 10 == 5 else word for i, word in enumerate(words)
    ]
    with_insertion = [*words[:30], "Example", "Widgets", "Ltd", *words[30:]]
    texts = [with_substitutions, with_insertion, words[:40], words[::-1]]
    results = scan_texts(spark, [" ".join(text) for text in texts])
    coverages = [[match.coverage for match in row.matches] for row in results]
    assert coverages == [
        [1 - with_substitutions.count("other") / len(words)],
        [1.0],
        [],
        [],
    ]


def test_coverage_counts_words_on_both_sides_of_insertion(spark):
    # The added clauses and notices are synthetic test data.
    words = MIT.split()
    clauses = [
        generate_random_text(1, 13),
        generate_random_text(2, 40),
        f"{generate_random_text(3, 10)}. All rights reserved.",
    ]
    texts = [" ".join([*words[:40], clause, *words[40:]]) for clause in clauses] + [
        "under the terms of the MIT License",
        "Filed under tools, under the terms of the MIT License. The license is short.",
        "under the terms and conditions of the MIT License",
        "under the GNU General Public License, version 3, as in part 2",
    ]
    actual = [
        [(m.license, m.coverage) for m in row.matches]
        for row in scan_texts(spark, texts)
    ]
    mit = ("MIT", 1.0)
    reserved = ("All-Rights-Reserved", 1.0)
    gpl = ("GPL-3.0", 1.0)
    assert actual == [[mit], [mit], [mit, reserved], [mit], [mit], [mit], [gpl]]


def test_near_misses_and_scattered_words_do_not_match(spark):
    scattered = (
        f"all {generate_random_text(1, 5)} rights {generate_random_text(2, 5)} reserved"
    )
    texts = [
        "under the Other License",
        "under the Apache License, Version 1.0",
        scattered,
    ]
    assert [row.matches for row in scan_texts(spark, texts)] == [[], [], []]


def test_locates_every_license_occurrence_and_reports_strictest(spark):
    text = f"İ😀 {MIT}{MIT} All rights reserved. All rights reserved."
    (row,) = scan_texts(spark, [text])
    assert [match.license for match in row.matches] == ["MIT"] * 2 + [
        "All-Rights-Reserved"
    ] * 2
    assert text[row.strictest.start : row.strictest.end] == "All rights reserved"


def test_edge_case_rows_have_no_matches(spark):
    expected = [(row[0], [], None) for row in make_edge_case_documents()]
    assert_same_rows(
        scan_licenses(make_documents_df(spark, make_edge_case_documents())), expected
    )


def test_finds_license_notices_in_sample(spark, sample):
    notices = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General Public License": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    actual = dict(
        queries.license_findings(spark, sample)
        .select("doc_id", "all_licenses")
        .collect()
    )
    for row in read_rows(sample, "documents"):
        expected = {name for notice, name in notices.items() if notice in row["text"]}
        assert set(actual[row["doc_id"]].split(",")) - {""} == expected
