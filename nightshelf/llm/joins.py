"""Bloom filter joins of a wide DataFrame to a narrow lookup table that matches only some rows."""

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the broadcast filter in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 20


def unused_name(label: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{label}_{uuid.uuid4().hex[:12]}"


class BloomFilterLookup:
    """Joins wide rows to a materialized lookup table that has one row per key.

    A fixed-size Bloom filter rules out most unmatched rows, which are never shuffled. The rest go
    through an exact join, so a saturated filter affects performance but not correctness. Join keys
    must have the same types on both sides and are compared with null-safe equality.
    """

    def __init__(self, lookup_df: DataFrame, keys: Sequence[str]) -> None:
        self._entries = lookup_df
        self._keys = keys
        word_index, bit_mask = _bloom_filter_position([F.col(key) for key in keys])
        self._filter = lookup_df.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask)
        )

    def matches(self, df: DataFrame, keys: Sequence[Column], output: str) -> DataFrame:
        """Inner join to the lookup table, adding the matched row as the struct column `output`."""
        return self._join(self._sift(df, keys, likely=True), keys, output, "inner")

    def attach(self, df: DataFrame, keys: Sequence[Column], output: str) -> DataFrame:
        """Left join the lookup row, or null, as the struct column `output`. Scans `df` twice."""
        null_struct = F.lit(None).cast(self._entries.schema)
        unmatched = self._sift(df, keys, likely=False).withColumn(output, null_struct)
        return unmatched.union(
            self._join(self._sift(df, keys, likely=True), keys, output, "left")
        )

    def _sift(self, df: DataFrame, keys: Sequence[Column], likely: bool) -> DataFrame:
        word_index, bit_mask = _bloom_filter_position(keys)
        index_col = unused_name("word")
        bits_col = unused_name("bits")
        bloom_filter = F.broadcast(self._filter.toDF(index_col, bits_col))
        joined = df.join(bloom_filter, word_index == F.col(index_col), "left")
        is_set = F.coalesce(F.col(bits_col), F.lit(0)).bitwiseAND(bit_mask) != 0
        return joined.filter(is_set if likely else ~is_set).drop(index_col, bits_col)

    def _join(
        self, df: DataFrame, keys: Sequence[Column], output: str, how: str
    ) -> DataFrame:
        conds = (
            key.eqNullSafe(F.col(output)[name]) for key, name in zip(keys, self._keys)
        )
        return df.join(
            self._entries.select(F.struct("*").alias(output)), reduce(and_, conds), how
        )


def _bloom_filter_position(keys: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    return F.pmod(F.shiftright(key_hash, 6), F.lit(BLOOM_FILTER_WORDS)), mask
