"""Convert threads with quoted replies into chat transcripts with the quotes removed.

Each message's lines are grouped by ``>`` quote level and split into passages, which are hashed
ignoring case, punctuation and line wrapping. Joining quoted passages to the message where they first
appeared identifies each reply's parent. Messages are then ordered depth first, so every message
directly precedes its replies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    floor,
    format_string,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from xxhash import xxh3_64_intdigest

from balancete.llm.documents import batched_udf, row_key, text_or_empty
from balancete.operators.lookup import LookupTable
from balancete.operators.ordered import OrderedRows
from balancete.scratch import stage

MESSAGE_FORMAT = "<|%s|>\n%s<|end|>\n"
MESSAGES_PER_PART = 256

_QUOTE_MARKS = re.compile(r"(?:[ \t]*>)*")
_ATTRIBUTION_LINE = re.compile(
    r"\b(wrote|writes|a écrit|escribió|escreveu|schrieb[^:]{0,80})\s*:\s*$"
)
_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|\n\s*\n")
_WORD = re.compile(r"\w+")
_PARSED_SCHEMA = (
    "struct<text: string, passages: array<struct<hash: bigint, level: int, size: int>>>"
)


def link_replies(messages: DataFrame) -> DataFrame:
    """Return one row per ``(conv_id, turn, role, text)`` message with its reply tree position.

    Quotes and their "... wrote:" attribution lines are stripped from ``text``; null becomes empty.
    ``parent_turn`` is the earlier message in the conversation quoted at the shallowest level, with
    ties broken by most quoted text, then latest turn. A message with no matched quotes starts a
    thread at ``depth`` 0. ``position`` is zero-based, with threads and sibling replies ordered by
    turn. Null turns sort last and ties are broken by hash. Rows are deduplicated on all four
    columns, and a null ``conv_id`` is treated as a regular conversation.
    """
    parsed = _parse_messages(messages)
    tree = parsed.select("thread", "id", "order").join(
        _find_parents(parsed), "id", "left"
    )
    tree = stage(tree.select("thread", "id", "order", "parent"))
    return (
        parsed.join(tree.select("id", col("parent.turn").alias("parent_turn")), "id")
        .join(_compute_preorder_positions(tree), "id")
        .select("conv_id", "position", "depth", "turn", "parent_turn", "role", "text")
    )


def build_transcripts(
    messages: DataFrame,
    message_format: str = MESSAGE_FORMAT,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Return conversations in reply order: ``conv_id``, ``part``, ``messages`` and ``transcript``.

    Long conversations are split into parts to bound row size. Messages with no unquoted text are
    included in ``messages`` but not rendered, and a null role is rendered as ``unknown``.
    """

    def render_message(message: Column) -> Column:
        role = coalesce(message.role, lit("unknown"))
        return when(
            message.text != "", format_string(message_format, role, message.text)
        )

    linked = link_replies(messages)
    message = struct(*(name for name in linked.columns if name != "conv_id"))
    return (
        linked.groupBy(
            "conv_id", floor(col("position") / messages_per_part).alias("part")
        )
        .agg(sort_array(collect_list(message)).alias("messages"))
        .withColumn("transcript", array_join(transform("messages", render_message), ""))
    )


def parse_message(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """Return a message's unquoted text and the hash, quote level and length of each passage."""
    prefixed_lines = [(_QUOTE_MARKS.match(line)[0], line) for line in text.split("\n")]
    lines = [
        (prefix.count(">"), line[len(prefix) :]) for prefix, line in prefixed_lines
    ]
    blocks = [
        (level, "\n".join(line for _, line in group).strip("\r\n").rstrip())
        for level, group in groupby(lines, lambda line: line[0])
    ]
    unquoted_blocks, passages = [], {}
    for (level, block), (next_level, _) in zip(blocks, [*blocks[1:], (0, "")]):
        body, _, last_line = block.rpartition("\n")
        if next_level > level and _ATTRIBUTION_LINE.search(last_line):
            block = body.rstrip()
        if level == 0 and block:
            unquoted_blocks.append(block)
        for passage in _split_passages(block):
            passages[xxh3_64_intdigest(passage.encode()) - 2**63, level] = len(passage)
    return "\n".join(unquoted_blocks), [(*key, size) for key, size in passages.items()]


def _split_passages(block: str) -> Iterator[str]:
    """Yield normalized sentences and lines, to match both rewrapped and single-line quotes."""
    casefolded = block.casefold()
    for segment in [*_SENTENCE_BREAK.split(casefolded), *casefolded.split("\n")]:
        if words := _WORD.findall(segment):
            yield " ".join(words)


def _parse_messages(messages: DataFrame) -> DataFrame:
    deduplicated = messages.select(
        "conv_id", "turn", "role", text_or_empty().alias("text")
    ).distinct()
    keyed = deduplicated.withColumns(
        {"id": row_key(*deduplicated.columns), "thread": row_key("conv_id")}
    )
    sort_key = struct(isnull("turn").alias("is_last"), "turn", "id").alias("order")
    parsed = keyed.withColumn(
        "parsed", batched_udf(parse_message, _PARSED_SCHEMA)("text")
    )
    return stage(
        parsed.select("thread", "id", sort_key, "conv_id", "turn", "role", "parsed.*")
    )


def _find_parents(parsed: DataFrame) -> DataFrame:
    """Return each reply's ``id``, with its parent's ``order`` struct as ``parent``."""
    passages = parsed.select("thread", "order", inline("passages"))
    is_quoted = col("level") > 0
    unquoted_by_hash = passages.where(~is_quoted).groupBy("thread", "hash")
    first_occurrences = unquoted_by_hash.agg(F.min("order").alias("parent"))
    matched_quotes = LookupTable(first_occurrences, "thread", "hash").attach(
        passages.where(is_quoted), "inner"
    )
    candidates = (
        matched_quotes.where(col("parent") < col("order"))
        .groupBy(col("order.id").alias("id"), "level", "parent")
        .agg(F.sum("size").alias("size"))
    )
    priority = struct(-col("level"), "size", "parent")
    return candidates.groupBy("id").agg(F.max(priority)["parent"].alias("parent"))


def _compute_preorder_positions(tree: DataFrame) -> DataFrame:
    """Compute each message's preorder position and depth, for trees of any width or depth.

    An Euler tour enters and exits each message once. Each step's predecessor depends only on
    parent and sibling links, and prefix sums over the resulting linked list give the positions
    (Tarjan and Vishkin, 1985). Entry steps are keyed by ``id`` and exit steps by ``~id``.
    """
    parent_id = col("parent.id")
    sibling_groups = tree.withColumn("family", coalesce(parent_id, "thread"))
    siblings = OrderedRows.of(sibling_groups, ["order"], ["family"]).with_previous(
        "elder", col("id")
    )
    last_children = tree.groupBy(parent_id.alias("id")).agg(
        F.max("order")["id"].alias("youngest")
    )

    entry_steps = siblings.rows.select(
        "id", coalesce(bitwise_not("elder"), parent_id), lit(1), lit(0)
    )
    exit_steps = tree.join(last_children, "id", "left").select(
        bitwise_not("id"), coalesce(bitwise_not("youngest"), "id"), lit(0), lit(1)
    )
    prefix_sums = _compute_prefix_sums(
        entry_steps.union(exit_steps).toDF("id", "before", "entered", "left")
    )
    position = col("entered") - 1
    depth = position - col("left")
    return prefix_sums.select("id", position.alias("position"), depth.alias("depth"))


def _compute_prefix_sums(steps: DataFrame) -> DataFrame:
    """Compute inclusive prefix sums by pointer jumping, doubling the range covered on each pass."""
    count_cols = ("entered", "left")
    resolved_batches = []
    while True:
        steps = stage(
            steps.withColumns({name: col(name).cast("long") for name in count_cols})
        )
        resolved_batches.append(steps.where(isnull("before")))
        resolved = reduce(DataFrame.union, resolved_batches)
        pending = steps.dropna(subset="before")
        if pending.isEmpty():
            return resolved
        predecessors = resolved.union(pending).alias("earlier")
        steps = pending.alias("own").join(
            predecessors, col("own.before") == col("earlier.id")
        )
        sums = (
            (col(f"own.{name}") + col(f"earlier.{name}")).alias(name)
            for name in count_cols
        )
        steps = steps.select("own.id", "earlier.before", *sums)
