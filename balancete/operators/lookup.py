"""Equi-join that handles lookup tables of any size and arbitrarily skewed join keys."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from balancete.functions.columns import column
from balancete.scratch import stage, stage_and_measure
from balancete.session import get_shuffle_partitions

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")

# The Bloom filter is stored as a table of 64-bit slots. Each key sets a few bits in one slot.
_KEYS_PER_SLOT = 5
_BITS_PER_KEY = 4
_MAX_SLOTS = 2**21

_MAX_HOT_KEYS = 200_000


class LookupTable:
    """A lookup table, staged once so that its size is measured rather than estimated.

    A table within ``max_bytes`` (default: ``spark.sql.autoBroadcastJoinThreshold``) is broadcast,
    which avoids shuffling the input. Otherwise both sides are shuffled, and each hot key is salted
    across a number of tasks proportional to its share of the input rows.
    """

    def __init__(self, table: DataFrame, *keys: str, max_bytes: int | None = None):
        self.keys = list(keys)
        self.table, n_bytes = stage_and_measure(table)
        threshold = (
            _get_broadcast_threshold(table.sparkSession)
            if max_bytes is None
            else max_bytes
        )
        self.is_small = n_bytes <= threshold

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table. Equivalent to ``df.join(table, keys, how)``."""
        if how not in _JOIN_TYPES:
            raise ValueError(f"join type must be one of {_JOIN_TYPES}, not {how!r}")
        if self.is_small:
            return df.join(broadcast(self.table), self.keys, how)

        hot_keys = broadcast(self._hot_keys(df))

        def with_salt_count(join_side: DataFrame) -> DataFrame:
            hashed = join_side.withColumn("_key_hash", xxhash64(*self.keys))
            return hashed.join(hot_keys, "_key_hash", "left").drop("_key_hash")

        n_salts = coalesce("_salts", lit(1))
        # The partition id spreads out duplicate rows and, unlike rand(), is stable across retries.
        hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
        row_hash = F.hash(spark_partition_id(), *map(column, hashable_cols))
        left = with_salt_count(df).withColumn("_salt", pmod(row_hash, n_salts))
        all_salts = explode(sequence(lit(0), n_salts - 1))
        right = with_salt_count(self.table).withColumn("_salt", all_salts)
        joined = left.drop("_salts").join(
            right.drop("_salts"), [*self.keys, "_salt"], how
        )
        return joined.drop("_salt")

    def attach_counted(
        self, df: DataFrame, count_col: str, max_keys: int = _MAX_HOT_KEYS
    ) -> DataFrame:
        """Inner-join ``df`` to a table whose ``count_col`` holds the input row count per key.

        Up to ``max_keys`` frequent keys are broadcast regardless of the table's size. Only rows
        with other keys are shuffled, and none of those keys can be hot.
        """
        (n_rows,) = self.table.agg(F.sum(count_col)).first()
        is_frequent = col(count_col) >= (n_rows or 0) / max_keys
        frequent = broadcast(self.table.where(is_frequent))
        rare = self.table.where(~is_frequent)
        rare_matches = df.join(frequent, self.keys, "left_anti").join(
            rare.hint("merge"), self.keys
        )
        return df.join(frequent, self.keys).unionByName(rare_matches)

    def sift(self, df: DataFrame, max_slots: int = _MAX_SLOTS) -> DataFrame:
        """Pre-filter ``df`` with a broadcast Bloom filter of the table's keys, without shuffling it.

        All matching rows are kept, with a false positive rate of about 1%. The filter reaches its
        maximum size at roughly ten million keys, beyond which the false positive rate rises.
        """
        n_slots = min(self.table.count() // _KEYS_PER_SLOT + 1, max_slots)
        key_hash = xxhash64(*self.keys)
        slot = pmod(key_hash, lit(n_slots)).alias("_slot")
        bit_positions = (
            shiftrightunsigned(key_hash, 58 - 6 * n) % 64 for n in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), p.cast("int"))
            for p in bit_positions
        )
        bitmask = reduce(Column.bitwiseOR, bits)
        bloom_filter = broadcast(
            self.table.groupBy(slot).agg(bit_or(bitmask).alias("_marks"))
        )
        might_contain = col("_marks").bitwiseAND(bitmask) == bitmask
        return (
            df.select("*", slot)
            .join(bloom_filter, "_slot")
            .where(might_contain)
            .drop("_slot", "_marks")
        )

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return salt counts for keys with more than ``1 / n_buckets`` of the rows.

        There are always fewer than ``n_buckets`` such keys.
        """
        n_buckets = 4 * get_shuffle_partitions(df.sparkSession)
        key_counts = df.groupBy(xxhash64(*self.keys).alias("_key_hash")).count()
        buckets_needed = (
            col("count") * n_buckets / key_counts.agg(F.sum("count")).scalar()
        )
        salt_counts = key_counts.select(
            "_key_hash", ceil(buckets_needed).cast("int").alias("_salts")
        )
        return stage(salt_counts.where(col("_salts") > 1))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
