"""Helpers for joins on skewed keys.

Adaptive query execution splits a skewed key only in a single join whose two sides both come
directly from a shuffle. `join_skewed_to_aggregate` sets up that plan, and `SkewedKeySalter` salts
a whole chain of joins.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from nightshelf.functions.sql import array_of, literal, named_struct, quoted
from nightshelf.operators.columns import aggregate
from nightshelf.storage.scratch import WorkingTable, materialize

SALT_COLUMN = "_share"
ROWS_PER_SHARE = 10_000


def join_skewed_to_aggregate(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    join_keys: str | list[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to one that was aggregated by the join key.

    In a direct join, the aggregated side would keep its partitioning and the skewed key could not
    be split. Once materialized, it is broadcast if small enough and reshuffled otherwise.
    """
    return skewed_df.join(materialize(aggregated_df, "per-key"), join_keys, how)


def with_shuffle_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to prevent a broadcast when both sides grow with the catalog.

    Spark estimates table size from the compressed files and the fraction of columns selected.
    Sorted codes, or a string built from many columns, can look small yet exhaust memory.
    """
    return df.hint("merge")


def get_salted_join_keys(df: DataFrame, key: str) -> list[str]:
    """Return the join keys, including the salt column if `SkewedKeySalter` added one."""
    return [key, SALT_COLUMN] if SALT_COLUMN in df.columns else [key]


class SkewedKeySalter:
    """Detects and salts keys that produce more than `rows_per_share` rows when tables are joined.

    Each skewed key is split into salt buckets. The table with the most rows for that key
    distributes them across the buckets, and the other tables' rows are replicated to each bucket.
    Joining on `get_salted_join_keys` then gives the same rows as joining on the key, spread over
    many tasks. If no key is skewed, the cost is one scan of the key columns and the tables are
    unchanged.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        key: str,
        rows_per_share: int = ROWS_PER_SHARE,
    ) -> None:
        self._tables = tables
        self._key = key
        skewed_keys = WorkingTable(self._find(rows_per_share), "crowded-keys")
        self._crowded = skewed_keys.rows
        self._dealt = (
            {name: self._deal(name) for name in tables} if skewed_keys.row_count else {}
        )

    def spread(self, table_name: str) -> DataFrame:
        """Return the named table, salted for joining if any key is skewed."""
        if not self._dealt:
            return self._tables[table_name]
        unsalted_df = self._tables[table_name].join(
            self._dealt_by(table_name), self._key, "left_anti"
        )
        return self.copy_to_shares(unsalted_df).unionByName(self._dealt[table_name])

    def copy_to_shares(self, df: DataFrame, if_in: Sequence[str] = ()) -> DataFrame:
        """Replicate rows to every salt bucket of their key, if all `if_in` tables contain it."""
        if not self._dealt:
            return df
        in_required_tables = " AND ".join(
            ["true", *(f"{quoted(name)} > 0" for name in if_in)]
        )
        assigned_salts = reduce(
            DataFrame.union,
            (
                salted_df.select(self._key, SALT_COLUMN)
                for salted_df in self._dealt.values()
            ),
        )
        salt_buckets = assigned_salts.distinct().join(
            self._crowded.filter(in_required_tables), self._key, "left_semi"
        )
        return df.join(salt_buckets, self._key, "left").fillna(0, [SALT_COLUMN])

    def _find(self, rows_per_share: int) -> DataFrame:
        key_dfs = (
            df.selectExpr(quoted(self._key), f"{literal(name)} AS _table")
            for name, df in self._tables.items()
        )
        key_counts = aggregate(
            reduce(DataFrame.union, key_dfs),
            [self._key],
            **{name: f"count_if(_table = {literal(name)})" for name in self._tables},
        )
        join_cardinality = " * ".join(
            f"greatest({quoted(name)}, 1D)" for name in self._tables
        )
        size_structs = (
            named_struct({"size": quoted(name), "name": literal(name)})
            for name in self._tables
        )
        return key_counts.filter(f"{join_cardinality} > {rows_per_share}").selectExpr(
            "*",
            f"ceil({join_cardinality} / {rows_per_share}) AS _shares",
            f"array_max({array_of(size_structs)}).name AS _dealer",
        )

    def _dealt_by(self, table_name: str) -> DataFrame:
        return self._crowded.filter(f"_dealer = {literal(table_name)}").select(
            self._key, "_shares"
        )

    def _deal(self, table_name: str) -> DataFrame:
        """Salt by row position so exact duplicates are also split, and materialize immediately."""
        skewed_df = self._tables[table_name].join(self._dealt_by(table_name), self._key)
        salt_expr = (
            f"pmod(xxhash64(monotonically_increasing_id()), _shares) AS {SALT_COLUMN}"
        )
        return materialize(
            skewed_df.selectExpr("*", salt_expr).drop("_shares"), "dealt-rows"
        )
