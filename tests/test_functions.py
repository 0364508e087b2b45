from __future__ import annotations

import csv
import re
import unicodedata
from datetime import date
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from balancete.functions import html, periods, text, urls, values
from balancete.functions.fields import split_fields
from balancete.functions.periods import Period
from balancete.functions.tax_numbers import tax_number_fault
from balancete.sources.file_tasks import record_blocks
from tests.brute_force import like


def assert_maps(spark, column_fn, expected: dict) -> None:
    input_df = spark.createDataFrame([(value,) for value in expected], "value string")
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def test_parse_amount(spark):
    valid = {
        "1000,50": "1000.50",
        " -3.1  ": "-3.10",
        "+7": "7",
        "0,005": "0.01",
        "-0,005": "-0.01",
        "0,004" + "9" * 60: "0",
        "0" * 60 + "1": "1",
        "9999999999999999,994": "9999999999999999.99",
    }
    malformed = [
        None,
        "",
        ",",
        "-",
        "1.234,56",
        "1 000",
        "R$ 5,00",
        "1e3",
        "5\t",
        "5\n",
        "NaN",
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()}
    expected |= dict.fromkeys([*malformed, "9999999999999999,995"])
    assert_maps(spark, values.parse_amount, expected)


def test_parse_amount_leniently(spark):
    expected = {
        "-1.234,56": Decimal("-1234.56"),
        "1.234": Decimal("1.23"),
        "12,5": Decimal("12.5"),
    }
    expected |= dict.fromkeys(
        ["1.234.567", "1234.567,00", "1.23,00", "(1.234,56)", "R$ 1.234,56"]
    )
    assert_maps(spark, values.parse_amount_leniently, expected)


def test_parse_date_strict_and_lenient(spark):
    strict = {
        " 2024-02-29 ": date(2024, 2, 29),
        "9999-12-31": date.max,
        "01/10/2024": None,
    }
    strict |= dict.fromkeys(
        [None, "", "2024", "2024-1-01", "2023-02-29", "0000-01-01", "2024-10-01T"]
    )
    assert_maps(spark, values.parse_date, strict)
    lenient = strict | {
        "01/10/2024": date(2024, 10, 1),
        "30/02/2024": None,
        "1/10/2024": None,
    }
    assert_maps(spark, values.parse_date_leniently, lenient)


def test_parse_whole_part(spark):
    expected = {
        "4.9": 4,
        "-4.9": -4,
        " 03 ": 3,
        "-.5": 0,
        "1.5e3": 1500,
        "0." + "9" * 50: 0,
    }
    expected |= {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    expected |= dict.fromkeys(
        [None, "", ".", "4,5", "abc", str(2**63), str(-(2**63) - 1), "1e19"]
    )
    assert_maps(spark, values.parse_whole_part, expected)


def test_parses_scientific_notation_without_precision_loss(spark):
    expected = {
        "0.9999999999999999999e0": 0,
        "1e0003": 1000,
        "-123.9E-1": -12,
        ".05e+3": 50,
    }
    expected |= {"0e999": 0, "5e-" + "9" * 30: 0, "9.223372036854775807e18": 2**63 - 1}
    expected |= dict.fromkeys(
        ["9.223372036854775808e18", "1e" + "9" * 30, "e3", "1e", ".e1"]
    )
    assert_maps(spark, values.parse_whole_part, expected)


def test_parses_dates_with_first_matching_format(spark):
    formats = ["MM/dd/yyyy", "dd/MM/yyyy", "dd.MM.yyyy"]
    expected = {"02/03/2024": date(2024, 2, 3), " 13/03/2024": date(2024, 3, 13)}
    expected |= {
        "01.10.2024": date(2024, 10, 1),
        "01x10x2024": None,
        "2024-10-01": None,
    }
    assert_maps(
        spark, lambda text: values.parse_date_leniently(text, formats), expected
    )
    with pytest.raises(ValueError, match="once each"):
        values.parse_date_leniently(lit(""), ["MM/yyyy"])


def test_tax_number_validation(spark):
    # Synthetic tax numbers; the first two have valid check digits.
    expected = {
        "11222333000181": None,
        "00000000001910": None,
        "11222333000182": "wrong_check_digits",
        "12122333000181": "wrong_check_digits",
        "0" * 14: "placeholder",
        "1122233300018": "malformed",
        "1122233300018x": "malformed",
        None: "missing",
    }
    assert_maps(spark, tax_number_fault, expected)


def test_normalizes_null_markers_and_keys(spark):
    markers = dict.fromkeys(["", "NA", "N/A", "null", "NaN", "None"])
    assert_maps(spark, values.null_if_marker, markers | {"na": "na", " NA": " NA"})
    assert_maps(
        spark,
        values.trimmed_key,
        {" 007 ": "007", "7\t": "7\t", "  ": None, None: None},
    )


@pytest.mark.parametrize(
    ("period", "as_of", "expected"),
    [
        (periods.rolling_months, date(2024, 5, 31), Period(date(2024, 2, 29))),
        (
            periods.previous_quarter,
            date(2025, 3, 31),
            Period(date(2024, 10, 1), date(2025, 1, 1)),
        ),
        (
            periods.previous_quarter,
            date(2025, 4, 1),
            Period(date(2025, 1, 1), date(2025, 4, 1)),
        ),
        (
            periods.previous_year,
            date(2025, 12, 31),
            Period(date(2024, 1, 1), date(2025, 1, 1)),
        ),
    ],
)
def test_period_boundaries(period, as_of, expected):
    assert period(as_of) == expected


def test_text_folding_matches_unicode_decomposition(spark):
    characters = [
        chr(code) for code in range(1, 0x10000) if not 0xD800 <= code < 0xE000
    ]
    samples = ["".join(characters[i : i + 64]) for i in range(0, len(characters), 64)]
    normalized = (
        re.sub("[^A-Z0-9]", "", unicodedata.normalize("NFD", s).upper())
        for s in samples
    )
    assert_maps(spark, text.fold, dict(zip(samples, normalized)))


def test_search_terms_follow_sql_like_semantics(spark):
    random = Random(1)
    cases = [
        tuple(
            "".join(random.choices("aaE%%_\\.\n😀", k=random.randrange(n)))
            for n in (9, 5)
        )
        for _ in range(5000)
    ]
    cases_df = spark.createDataFrame(cases, "name string, term string")
    results = cases_df.select(
        "*", text.matches_like(col("name"), col("term"))
    ).collect()
    assert [row for row in results if row[2] != like(row.name, row.term)] == []


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    pathological_term = lit("%a_" * 40 + "b")
    assert_maps(
        spark,
        lambda name: text.matches_like(name, pathological_term),
        {"a" * 5000: False},
    )


@pytest.mark.parametrize("delimiter", [";", "|", "\t", "^"])
def test_split_fields_matches_csv_module(spark, delimiter):
    random = Random(2)
    expected = {}
    for _ in range(2000):
        record = "".join(
            random.choices(f'a é""{delimiter}{delimiter}', k=random.randint(1, 10))
        )
        fields, *remaining_rows = csv.reader(
            [record + "\n", "next"], delimiter=delimiter
        )
        if remaining_rows:
            expected[record] = fields
    assert_maps(spark, lambda record: split_fields(record, delimiter), expected)
    file_row = {"content": "\n".join([f"x{delimiter}y", *expected]).encode()}
    blocks = record_blocks(file_row, None, delimiter, False)
    rejected_records = [
        record for block in blocks if "fault" in block for record in block["records"]
    ]
    assert rejected_records == [
        record for record, fields in expected.items() if len(fields) > 2
    ]


def test_long_fields_and_pages_do_not_cause_stack_overflow(spark):
    record = '"' + 'a""' * 100_000 + '";b'
    assert_maps(
        spark, lambda value: split_fields(value, ";"), {record: ['a"' * 100_000, "b"]}
    )
    page = (
        "<!--"
        + "x" * 100_000
        + "--><a "
        + "b=c " * 100_000
        + "href=d>"
        + "<i>" * 100_000
    )
    assert_maps(spark, html.anchor_hrefs, {page: ["d"]})


def test_extracts_anchor_hrefs(spark):
    expected = {
        "<a href=a.zip >x</a><A\nHREF = 'b \"c\"'/>": ["a.zip", 'b "c"'],
        '<a href><a href=""><a hreflang="pt"><a>': ["", ""],
        '<a title="href=no" href="first" href="second">': ["first"],
        '<a href=" a\n.zip ">': ["a.zip"],
        '<a href="?a=1&amp;amp;b&copy=2&lowbar;&#65;&#x42;&#0;&nada;">': [
            "?a=1&amp;b&copy=2_AB�&nada;"
        ],
        '1 < 2 <a href="a"><!-- <a href="b"> --><STYLE><a href="c"></style><a href="d">': [
            "a",
            "d",
        ],
        '<a href="&#150;&#x80;&#129;">': ["–€\x81"],
        '<a href="a"><script>"<a href=b>"': ["a"],
        None: None,
    }
    assert_maps(spark, html.anchor_hrefs, expected)


def test_resolve_link_matches_rfc_3986_examples(spark):
    expected = {
        "g:h": "g:h",
        "g": "http://a/b/c/g",
        "./g": "http://a/b/c/g",
        "/g": "http://a/g",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        ".": "http://a/b/c/",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "/./g": "http://a/g",
        "..g": "http://a/b/c/..g",
        "./g/.": "http://a/b/c/g/",
        "g;x=1/../y": "http://a/b/c/y",
        "g?y/../x": "http://a/b/c/g?y/../x",
        "g#s/../x": "http://a/b/c/g#s/../x",
        "http:g": "http:g",
        "HTTP://h/a/../b.zip": "HTTP://h/b.zip",
        "ftp://h/./a": "ftp://h/a",
        "g//H%2f?": "http://a/b/c/g//H%2f?",
    }
    assert_maps(
        spark, lambda href: urls.resolve_link(lit("http://a/b/c/d;p?q"), href), expected
    )
    assert_maps(
        spark,
        lambda href: urls.resolve_link(lit("http://a#f"), href),
        {"g": "http://a/g"},
    )
