"""Incrementally updated tables whose write cost scales with batch size rather than table size."""

from collections.abc import Callable, Collection, Sequence
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from nightshelf.functions.sql import any_of
from nightshelf.functions.times import is_between
from nightshelf.model.schemas import INT
from nightshelf.operators.columns import aggregate, select_columns
from nightshelf.operators.dedupe import keep_first_per_key
from nightshelf.operators.responses import RESPONSE_DEDUP_KEYS
from nightshelf.storage import files
from nightshelf.storage.bucketed import get_max_buckets, read_bucketed, write_bucketed
from nightshelf.storage.versioned import VersionedTable

_REVISION_COLUMN = "_revision"


class UpsertTable:
    """A keyed merge-on-read table where each upsert appends its rows in one atomic commit.

    On read, `choose` deduplicates or aggregates the data to one row per key. Compaction is tiered:
    every `compact_every` upserts are merged into one folder, every `compact_every` of those are
    merged again, and so on. This keeps reads cheap and write amplification logarithmic.

    A table created with `bucket_by` is bucketed by that column, for use with `build_key_filter`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        choose: Callable[[DataFrame], DataFrame],
        compact_every: int = 30,
        bucket_by: str | None = None,
    ) -> None:
        if compact_every < 2:
            raise ValueError("compact_every must be at least 2")
        storage_schema = StructType(
            [*schema.fields, StructField(_REVISION_COLUMN, INT)]
        )
        self._table = VersionedTable(spark, path, storage_schema)
        self._choose = choose
        self._compact_every = compact_every
        self._bucket_by = bucket_by

    @classmethod
    def last_write_wins(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        **options: Any,
    ) -> Self:
        """Create a table where an upserted row replaces the existing row with the same key."""

        def get_latest_records(df: DataFrame) -> DataFrame:
            return keep_first_per_key(df, keys, [f"{_REVISION_COLUMN} DESC"])

        return cls(spark, path, schema, get_latest_records, **options)

    @property
    def upserts(self) -> int:
        """The number of committed upserts."""
        return self._table.latest_version()

    def clustered(self, df: DataFrame) -> DataFrame:
        """Repartition `df` to match the table's buckets, so merging and writing share a shuffle."""
        num_buckets = self._buckets(self.upserts)
        return df.repartition(num_buckets, self._bucket_by) if num_buckets else df

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df`, which must contain at most one row per key."""
        revision = self.upserts + 1
        num_buckets = self._buckets(revision - 1)
        new_folder = self._stage(
            df.selectExpr("*", f"{revision} AS {_REVISION_COLUMN}"), num_buckets
        )
        folders = [*self._table.folders(revision - 1), new_folder]
        merge_count, versions = 1, revision + 1
        while versions % self._compact_every == 0:
            merge_count = merge_count + self._compact_every - 1
            versions = versions // self._compact_every
        if len(to_compact := folders[-merge_count:]) > 1:
            folders[-merge_count:] = [
                self._stage(
                    self._choose(self._read(to_compact, num_buckets)), num_buckets
                )
            ]
        self._table.commit(folders, based_on=revision - 1, buckets=num_buckets)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current row for each key, applying `key_filter`, if given, before merging."""
        version = self.upserts
        df = self._read(self._table.folders(version), self._buckets(version))
        return self._choose(key_filter(df) if key_filter else df).drop(_REVISION_COLUMN)

    def _buckets(self, version: int) -> int | None:
        if version == 0 and self._bucket_by:
            return get_max_buckets(self._table.spark)
        return self._table.notes(version).get("buckets")

    def _stage(self, df: DataFrame, num_buckets: int | None) -> str:
        if not num_buckets:
            return self._table.stage(df)
        write_bucketed(
            df, folder := self._table.new_data_folder(), self._bucket_by, num_buckets
        )
        return folder

    def _read(self, folders: Sequence[str], num_buckets: int | None) -> DataFrame:
        table = self._table
        if not (num_buckets and folders):
            return table.read_folders(folders)
        return read_bucketed(
            table.spark, folders, table.schema, self._bucket_by, num_buckets
        )


class ResponseLedger:
    """A plain Parquet table of deduplicated responses, partitioned by one column.

    Duplicates share a partition and timestamp, and files are sorted by timestamp. Each batch is
    therefore deduplicated only against the time ranges it covers, regardless of how late it arrives
    or how long the stream has been running.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition_col: str
    ) -> None:
        self._spark = spark
        self._path = path
        self.schema = schema
        self._partition = partition_col

    def land(self, batch: DataFrame) -> list[Any]:
        """Append responses not already stored, and return the batch's sorted partition values."""
        agg_exprs = {"start": "min(received_at)", "end": "max(received_at)"}
        bounds_df = aggregate(batch, [self._partition], **agg_exprs)
        time_ranges = {value: bounds for value, *bounds in bounds_df.collect()}
        if time_ranges:
            in_range = any_of(
                [is_between("received_at", *bounds) for bounds in time_ranges.values()]
            )
            deduped_df = select_columns(batch, self.schema.names).dropDuplicates(
                RESPONSE_DEDUP_KEYS
            )
            new_df = deduped_df.join(
                self.read(time_ranges).filter(in_range),
                RESPONSE_DEDUP_KEYS,
                "left_anti",
            )
            # Rebalance to avoid small files and split skewed partitions.
            rebalanced_df = new_df.hint("rebalance", self._partition)
            writer = rebalanced_df.sortWithinPartitions(
                self._partition, "received_at"
            ).write
            writer.partitionBy(self._partition).mode("append").parquet(self._path)
        return sorted(time_ranges)

    def partitions(self) -> list[str]:
        """Return the existing partition values as strings."""
        return [
            name.partition("=")[2] for name in files.list_names(self._spark, self._path)
        ]

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in other partitions."""
        reader = self._spark.read.schema(self.schema)
        if partitions is None:
            return reader.parquet(*files.get_existing_paths(self._spark, self._path))
        existing = sorted(set(self.partitions()).intersection(map(str, partitions)))
        if existing:
            reader = reader.option("basePath", self._path)
        return reader.parquet(
            *(f"{self._path}/{self._partition}={value}" for value in existing)
        )
