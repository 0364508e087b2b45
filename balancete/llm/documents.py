"""Shared operator helpers: word pattern, row keys, joins and Arrow batching for Python UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ROWS_PER_BATCH = 256
_MAX_BLOOM_SLOTS = 2**19


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")


def row_key(*columns: str) -> Column:
    """Return a 64-bit hash of the given columns and their null flags."""
    return xxhash64(*columns, *map(isnull, columns))


def join_decisions(
    df: DataFrame, decisions_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` on ``key`` with a decision table that has at most one row per key.

    The decision table grows with the corpus, so it must not be broadcast based on the planner's
    size estimate. A shuffle hash join is used instead, which also avoids sorting the texts.
    """
    return df.join(decisions_df.hint("shuffle_hash"), "key", how)


def bloom_prefilter(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most half a million slots. It drops most
    non-matching rows for up to about ten million keys, and becomes less selective beyond that.
    """
    slot = pmod("key", lit(_MAX_BLOOM_SLOTS)).alias("slot")
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(key, 58)))")
    bloom_df = broadcast(keys_df.groupBy(slot).agg(bit_or(bit_mask).alias("marks")))
    filtered_df = (
        df.select("*", slot)
        .join(bloom_df, "slot")
        .where(col("marks").bitwiseAND(bit_mask) != 0)
    )
    return filtered_df.select(df.columns)


def batched_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF that processes its input in batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for offset in range(0, len(columns[0]), _ROWS_PER_BATCH):
            values = (
                column.slice(offset, _ROWS_PER_BATCH).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply, result_type)


def chunk_by_bytes(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Split non-null texts into chunks that exceed ``n_bytes`` by less than one text."""
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // n_bytes
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])
