from __future__ import annotations

import random
import re
import textwrap
from itertools import count, groupby

from balancete.llm import queries
from balancete.llm.line_dedup import deduplicate_lines, remove_duplicate_blocks
from tests.helpers import assert_same_rows, read_rows
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_documents,
    generate_random_text,
    split_words,
)


def find_duplicate_word_positions(rows: list[tuple]) -> dict[int, set[int]]:
    """Return each document's word positions covered by a 50-gram seen in an earlier document."""
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(rows):
        words = split_words(text)
        ngram_hashes = [hash(tuple(words[n : n + 50])) for n in range(len(words) - 49)]
        starts = [n for n, ngram_hash in enumerate(ngram_hashes) if ngram_hash in seen]
        duplicate_positions[doc_id] = {
            start + offset for start in starts for offset in range(50)
        }
        seen.update(ngram_hashes)
    return duplicate_positions


def remove_words_from_lines(text: str, duplicate_positions: set[int]) -> list[str]:
    lines, positions = [], count()
    for line in text.split("\n"):
        matches = list(re.finditer(r"\S+", line, re.ASCII))
        groups = [
            (is_duplicate, list(g))
            for is_duplicate, g in groupby(
                matches, lambda _: next(positions) in duplicate_positions
            )
        ]
        for is_duplicate, group in reversed(groups):
            if is_duplicate and len(group) >= min(5, len(matches)):
                head = line[: group[0].start()]
                tail = line[group[-1].end() :]
                line = (
                    head + tail.lstrip() if split_words(tail) else head.rstrip() + tail
                )
        lines.append(line)
    return lines


def without_seen_blocks(
    rows: list[tuple], min_words: int, duplicate_positions: dict
) -> list[tuple]:
    """Remove line blocks seen in earlier documents by brute force, plus the given duplicate words."""
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        line_numbers = [n for n, line in enumerate(lines) if split_words(line)]
        normalized = [" ".join(split_words(lines[n])) for n in line_numbers]
        word_counts = [line.count(" ") + 1 for line in normalized]
        blocks = [slice(i, j) for j in range(len(normalized) + 1) for i in range(j)]
        blocks = [block for block in blocks if sum(word_counts[block]) >= min_words]
        removed = {
            n
            for block in blocks
            if tuple(normalized[block]) in seen
            for n in line_numbers[block]
        }
        seen.update(tuple(normalized[block]) for block in blocks)
        lines = remove_words_from_lines(text, duplicate_positions[doc_id])
        removed.update(n for n in line_numbers if not split_words(lines[n]))
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        results.append((doc_id, cleaned_text, sorted(removed)))
    return results


def get_removed_word_positions(cleaned) -> dict[int, set[int]]:
    return {
        doc_id: {pos for passage in passages for pos in range(*passage)}
        for doc_id, passages in cleaned.select("doc_id", "common_passages").collect()
    }


def assert_removes_duplicate_passages(spark, rows: list[tuple]):
    cleaned = remove_duplicate_blocks(make_documents_df(spark, rows))
    duplicate_positions = find_duplicate_word_positions(rows)
    assert get_removed_word_positions(cleaned) == duplicate_positions
    expected = without_seen_blocks(rows, 20, duplicate_positions)
    assert_same_rows(cleaned.select("doc_id", "text", "removed_lines"), expected)


def test_matches_brute_force_with_moved_and_repeated_blocks(spark, as_if_large):
    rng = random.Random(5)
    line_pool = ["", " "] + [generate_random_text(n, 1 + n % 11) for n in range(25)]
    rows = [
        (n, "\n".join(rng.choices(line_pool, k=rng.randint(0, 14)))) for n in range(300)
    ]
    cleaned = remove_duplicate_blocks(make_documents_df(spark, rows), 10)
    expected = without_seen_blocks(rows, 10, find_duplicate_word_positions(rows))
    assert_same_rows(cleaned.drop("common_passages", "copied_from"), expected)


def test_matches_brute_force_on_sample(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample, "documents")]
    cleaned = queries.common_line_removal(spark, sample)
    removed_positions = get_removed_word_positions(cleaned)
    expected = without_seen_blocks(rows, 20, removed_positions)
    assert_same_rows(cleaned.select("doc_id", "text", "removed_lines"), expected)
    assert removed_positions == find_duplicate_word_positions(rows)


def test_removes_duplicate_passage_despite_earlier_partial_copy(spark, as_if_large):
    texts = []
    for n in range(120):
        words = generate_random_text(
            ("passage", n), (50, 51, 55, 70, 100)[n % 5]
        ).split()
        # The earlier copies are synthetic: either truncated or with one word replaced.
        partial_copy = " ".join(
            [words[:45], words[-45:], [*words[:30], "other", *words[31:]]][n % 3]
        )
        copies = [
            " ".join(
                [
                    generate_random_text((n, c), 3 + c),
                    *words,
                    generate_random_text((c, n, 1), 6),
                ]
            )
            for c in range(3)
        ]
        texts += [
            f"{generate_random_text(n, 30)} {partial_copy} {generate_random_text(-n, 30)} {copies.pop() * (n % 4 == 0)}",
            *copies,
        ]
    assert_removes_duplicate_passages(spark, list(enumerate(texts)))


def test_removes_repetitive_passages_exactly(spark):
    rng = random.Random(7)
    phrases = ["la ", "la di ", "da la la ", "di da ", "do "]
    texts = (
        "".join(rng.choice(phrases) * rng.randint(1, 45) for _ in range(1 + n % 6))
        for n in range(400)
    )
    assert_removes_duplicate_passages(
        spark, [(n, f"{n} {text}end") for n, text in enumerate(texts)]
    )


def test_keeps_short_lines_and_first_occurrence_of_shared_passage(spark):
    passage = generate_random_text("passage", 60)
    rows = [
        (n, f"Home | About\n{passage}\n{generate_random_text(n, 30)}")
        for n in range(500)
    ]
    cleaned = remove_duplicate_blocks(
        make_documents_df(spark, rows[:1] + [(n, t[13:]) for n, t in rows[1:]])
    )
    expected = [(0, [], [])] + [(n, [0], [0]) for n in range(1, 500)]
    assert_same_rows(cleaned.drop("text", "common_passages"), expected)


def test_removes_inline_passages_of_at_least_fifty_words_exactly(spark, as_if_large):
    rows, expected = [], []
    for n in range(240):
        first_id = n % 40
        head = f"\t{generate_random_text((n, 'head'), 1 + n % 7)}"
        tail = f"{generate_random_text(n, 9)}\r\nEnd"
        n_words = 45 + first_id
        rows.append(
            (n, f"{head} {generate_random_text(('passage', first_id), n_words)} {tail}")
        )
        if n == first_id or n_words < 50:
            expected.append((*rows[-1], [], [], [], []))
        else:
            expected.append(
                (
                    n,
                    f"{head} {tail}",
                    [],
                    [1 + n % 7],
                    [1 + n % 7 + n_words],
                    [first_id],
                )
            )
    cleaned = remove_duplicate_blocks(make_documents_df(spark, rows + rows[:60]))
    span_columns = ["common_passages.start", "common_passages.end"]
    actual = cleaned.select(
        "doc_id", "text", "removed_lines", *span_columns, "copied_from"
    )
    assert_same_rows(actual, expected + expected[:60])


def test_removes_rewrapped_and_repetitive_passages_but_preserves_adjacent_lines(spark):
    passage = generate_random_text("passage", 80)
    rows = [
        (1, f"{passage}\nThe first ending"),
        (2, f"Quote:\n{textwrap.fill(passage, 60)}\nThe second ending"),
        (3, f"one {passage} two {passage} three"),
        (4, "la " * 60),
        (5, f"sing {'la ' * 30_000}along"),
    ]
    deduplicated_rows = [
        (2, "Quote:\nThe second ending"),
        (3, "one two three"),
        (5, "sing along"),
    ]
    cleaned = remove_duplicate_blocks(make_documents_df(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned, [rows[0], rows[3], *deduplicated_rows])


def test_handles_edge_case_rows(spark):
    duplicate_text = generate_random_text("twice", 40)
    null_id_text = generate_random_text("no id", 40)
    rows = make_edge_case_documents() + [
        (9100, duplicate_text, "en", "a"),
        (9101, f"{null_id_text}\n{duplicate_text}", "en", "a"),
    ]
    expected = [row for row in make_edge_case_documents() if row[1] != null_id_text] + [
        (9101, null_id_text, "en", "a")
    ]
    assert_same_rows(deduplicate_lines(make_documents_df(spark, rows)), expected)
