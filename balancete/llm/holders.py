"""Salted joins between documents and the values they share, robust to skewed join keys.

Each document's rows are salted by its ``key``. The aggregation that finds shared values also
records the salts in use, and each aggregated row is replicated only for those salts. This avoids a
separate pass to detect hot keys, and the replicas never outnumber the rows they are joined with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
)

# One salt per bit of a 64-bit mask.
_N_SALTS = 64


def with_first_occurrence(occurrences_df: DataFrame) -> DataFrame:
    """Return rows whose ``hash`` occurs in an earlier document, with the earliest row as ``first``.

    Rows are ordered by ``doc_id`` (nulls last), then by ``key`` and the remaining columns.
    """
    other_cols = [
        name for name in occurrences_df.columns if name not in ("hash", "doc_id", "key")
    ]
    sort_key = struct(isnull("doc_id").alias("is_last"), "doc_id", "key", *other_cols)
    duplicate_hashes_df = (
        occurrences_df.groupBy("hash")
        .agg(
            F.min(sort_key).alias("first"),
            collect_salt_mask(),
            count("*").alias("n_rows"),
        )
        .where(col("n_rows") > 1)
        .drop("n_rows")
    )
    matches_df = join_salted(occurrences_df.drop("doc_id"), duplicate_hashes_df, "hash")
    return matches_df.where(col("key") != col("first.key"))


def collect_salt_mask() -> Column:
    """Aggregate the salts derived from each row's ``key`` into the bitmask ``salts``."""
    return bit_or(_bit_mask(_salt())).alias("salts")


def join_salted(df: DataFrame, aggregated_df: DataFrame, *join_keys: str) -> DataFrame:
    """Inner join ``df`` with an aggregate of it, salting by the aggregate's ``salts`` bitmask."""
    all_salts = sequence(lit(0), lit(_N_SALTS - 1))
    replicated_df = aggregated_df.withColumn("salt", explode(all_salts))
    pruned_df = replicated_df.where(
        col("salts").bitwiseAND(_bit_mask(col("salt"))) != 0
    ).drop("salts")
    salted_df = df.withColumn("salt", _salt())
    return salted_df.join(pruned_df.hint("shuffle_hash"), [*join_keys, "salt"]).drop(
        "salt"
    )


def _salt() -> Column:
    return pmod("key", lit(_N_SALTS)).cast("int")


def _bit_mask(bit_index: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), bit_index)
