"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that collide with the operators' internal columns, plus some that require quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "words",
    "lines",
    "size",
    "count",
    "first",
    "_salt",
    "a.b",
    "x`y",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate text from random words that rarely repeat."""
    rng = random.Random(str(seed))
    words = (rng.choices(alphabet, k=rng.randint(3, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def generate_markov_text(seed: object, n_words: int, language: str = "en") -> str:
    """Generate text with skewed word frequencies and frequent transitions to the next vocabulary word."""
    rng = random.Random(str(seed))
    vocabulary = generate_random_text(language, 300).split()
    word_index, words = 0, []
    for _ in range(n_words):
        word_index = word_index + 1 if rng.random() < 0.5 else int(300 ** rng.random())
        words.append(vocabulary[word_index % 300])
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Build rows covering nulls in every column, empty and very long texts, and duplicate IDs and rows."""
    return [
        (9001, None, "en", "a"),
        (9002, "", None, None),
        (9003, " \t\r\n\x0b\x0c ", "en", "a"),
        (None, generate_random_text("no id", 40), "en", "b"),
        (None, None, None, None),
        (9004, generate_random_text("twice", 40), "en", "b"),
        (9004, generate_random_text("twice", 40), "en", "b"),
        (9005, generate_random_text("one id", 30), "en", "é"),
        (9005, generate_random_text("two texts", 30), "en", "Z"),
        (9006, "ÉCOLE İstanbul no-break 😀 \x00 \x1f 日本語\r\nWord word", "xx", "😀"),
        (9007, "x" * 300_000, "en", "a"),
        (
            9008,
            "\n".join(generate_random_text(("long", n), 30) for n in range(2500)),
            "en",
            "a",
        ),
        (-(2**63), "one", "en", "a"),
        (2**63 - 1, "one two", "en", "a"),
    ]


def make_documents_table(rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) tuples, padding short ones with nulls."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def make_documents_df(spark, rows: list[tuple]):
    return spark.createDataFrame(make_documents_table(rows)).repartition(3)


def with_clashing_columns(docs):
    return docs.withColumns(
        {
            **{name: lit(name) for name in CLASHING_NAMES},
            "map": create_map(lit(1), lit(2)),
        }
    )
