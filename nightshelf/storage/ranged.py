"""A versioned copy-on-write table whose files are range-partitioned by a string key.

Each version lists its files with their min and max keys. An update rewrites only the files that
contain an affected key, and the next version reuses the rest.
"""

import posixpath
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightshelf.functions.sql import quoted
from nightshelf.storage import files
from nightshelf.storage.versioned import VersionedTable

ROWS_PER_FILE = 50_000


class FileRange(NamedTuple):
    """A file with its min and max keys, held as bytes to match Spark's string ordering."""

    path: str
    first: bytes
    last: bytes
    rows: int


class RangePartitionedTable(VersionedTable):
    """A `VersionedTable` with a unique, non-null key.

    Smaller files make scattered updates cheaper, at the cost of a longer file list.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self._rows_per_file = rows_per_file

    def ranges(self, version: int | None = None) -> list[FileRange]:
        """Return the file ranges of a version, by default the latest. Ranges may overlap."""
        version = self.latest_version() if version is None else version
        entries = zip(
            self.folders(version), self.notes(version).get("ranges", []), strict=True
        )
        return [
            FileRange(path, *map(bytes.fromhex, bounds), count)
            for path, (*bounds, count) in entries
        ]

    def adopt(self, parquet_path: str) -> int:
        """Commit the files of an existing Parquet table in place, reading only the key column."""
        return self._commit(self._measure(parquet_path), self.latest_version())

    def save(self, df: DataFrame, based_on: int | None = None) -> int:
        """Commit `df` as a full new version. Saving the table's own rows reclusters its files."""
        return self._commit(self._write(df.orderBy(quoted(self.key))), based_on)

    def rewrite(
        self, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Rewrite the files containing any of the materialized keys by applying `transform`.

        The transform may insert rows for any of those keys not yet in the table. New files are
        packed to the target size so that small updates do not accumulate small files. Returns the
        new version.
        """
        version = self.latest_version()
        affected_files = self.files_holding(keys_df, version)
        max_rows = sum(file.rows for file in affected_files) + keys_df.count()
        updated_df = transform(
            self.read_folders([file.path for file in affected_files])
        )
        sorted_df = self._in_ranges(updated_df, max_rows // self._rows_per_file + 1)
        # Range bounds are sampled, so let a partition exceed the target somewhat without splitting.
        new_files = self._write(sorted_df, leeway=self._rows_per_file // 2)
        return self._commit(
            [*set(self.ranges(version)).difference(affected_files), *new_files], version
        )

    def files_holding(
        self, keys_df: DataFrame, version: int | None = None
    ) -> list[FileRange]:
        """Return the files containing any given key. Reads only the key column of `files_spanning`."""
        candidate_files = self.files_spanning(keys_df, version)
        candidates_df = self.read_folders([file.path for file in candidate_files])
        matched_df = candidates_df.select(self.key, "_metadata.file_name").join(
            keys_df, self.key, "left_semi"
        )
        file_names = {
            row.file_name for row in matched_df.select("file_name").distinct().collect()
        }
        return [
            file
            for file in candidate_files
            if posixpath.basename(file.path) in file_names
        ]

    def files_spanning(
        self, keys_df: DataFrame, version: int | None = None
    ) -> list[FileRange]:
        """Return the files whose min/max range covers any given key, without opening them.

        Range bounds and the gaps between them are numbered in order as slots. Tasks map each key to
        its slot, so about four slots per file are collected at most, regardless of the key count.
        """
        ranges = self.ranges(version)
        bounds = sorted({bound for file in ranges for bound in (file.first, file.last)})

        def find_slot(key: bytes) -> int:
            return bisect_left(bounds, key) + bisect_right(bounds, key)

        @F.arrow_udf("long")
        def find_slots(batch: pa.Array) -> pa.Array:
            return pa.array(map(find_slot, batch.to_pylist()), pa.int64())

        slots_df = keys_df.select(find_slots(F.col(quoted(self.key)).cast("binary")))
        slots = sorted(row[0] for row in slots_df.distinct().collect())
        return [
            file
            for file in ranges
            if bisect_left(slots, find_slot(file.first))
            < bisect_right(slots, find_slot(file.last))
        ]

    def unused_files(self, keep_versions: int) -> list[str]:
        """Return the superseded files in folders still used by the last `keep_versions` versions."""
        referenced = {
            path for v in self.versions()[-keep_versions:] for path in self.folders(v)
        }
        managed_folders = {
            posixpath.dirname(path)
            for path in referenced
            if path.startswith(f"{self.path}/data/")
        }
        existing = {
            f"{f}/{name}"
            for f in managed_folders
            for name in files.list_names(self.spark, f)
        }
        return sorted(existing - referenced)

    def _in_ranges(self, df: DataFrame, num_partitions: int) -> DataFrame:
        key = quoted(self.key)
        return df.repartitionByRange(num_partitions, key).sortWithinPartitions(key)

    def _write(self, sorted_df: DataFrame, leeway: int = 0) -> list[FileRange]:
        folder = self.new_data_folder()
        sorted_df.write.option(
            "maxRecordsPerFile", self._rows_per_file + leeway
        ).parquet(folder)
        return [
            file._replace(path=f"{folder}/{posixpath.basename(file.path)}")
            for file in self._measure(folder)
        ]

    def _measure(self, folder: str) -> list[FileRange]:
        key = F.col(quoted(self.key)).cast("binary")
        grouped_by_file = self.read_folders([folder]).groupBy("_metadata.file_path")
        stats = grouped_by_file.agg(F.min(key), F.max(key), F.count("*")).collect()
        return [
            FileRange(unquote(path), *map(bytes, bounds), count)
            for path, *bounds, count in stats
        ]

    def _commit(self, ranges: Sequence[FileRange], based_on: int | None) -> int:
        sorted_ranges = sorted(ranges, key=lambda file: (file.first, file.path))
        stats = [
            [file.first.hex(), file.last.hex(), file.rows] for file in sorted_ranges
        ]
        return self.commit(
            [file.path for file in sorted_ranges], based_on, ranges=stats
        )
