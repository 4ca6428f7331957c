"""A Parquet table with atomic commits and immutable versions.

    <path>/data/<random name>/      data written by Spark, invisible until a commit references it
    <path>/commits/00000002.json    the data folders that make up version 2

A table supports one writer at a time. A concurrent writer's commit fails because its target
version already exists.
"""

import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from nightshelf.storage import files


class VersionedTable:
    """A versioned Parquet table. Version 0 is empty, and the first commit creates version 1.

    Every version is read with `schema`, resolving columns by name: columns missing from an older
    version are null, and columns that are no longer in the schema are ignored.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return list(range(1, self.latest_version() + 1))

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits.

        Streaming jobs create too many commits to list on every call. Version numbers are
        contiguous, so the latest is found by binary search.
        """
        upper_bound = 1
        while self._is_committed(upper_bound):
            upper_bound *= 2
        next_version = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda v: not self._is_committed(v),
        )
        return next_version - 1

    def folders(self, version: int | None = None) -> list[str]:
        """Return the data folders of a version (the latest by default)."""
        version = self.latest_version() if version is None else version
        return [
            f"{self.path}/{folder}" if folder.startswith("data/") else folder
            for folder in self.notes(version)["folders"]
        ]

    def notes(self, version: int) -> dict[str, Any]:
        """Return the commit metadata of a version."""
        if version == 0:
            return {"folders": []}
        if not self._is_committed(version):
            raise LookupError(f"{self.path} has no version {version}")
        return files.read_record(self.spark, self._commit_path(version))

    def read(
        self, version: int | None = None, also: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read a version (the latest by default). Later commits do not affect the result.

        `also` lists extra fields to read in addition to the schema; the files may not contain them.
        """
        return self.read_folders(self.folders(version), also)

    def read_folders(
        self, folders: Sequence[str], also: Sequence[StructField] = ()
    ) -> DataFrame:
        """Read the given data folders, whether or not they are committed."""
        return self.spark.read.schema(StructType([*self.schema, *also])).parquet(
            *folders
        )

    def new_data_folder(self) -> str:
        """Return a unique path for staging data."""
        return f"{self.path}/data/{uuid.uuid4().hex}"

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a new data folder and return its path. It is invisible until committed."""
        folder = self.new_data_folder()
        df.write.parquet(folder)
        return folder

    def stage_parts(self, df: DataFrame, partition_col: str) -> dict[str, str]:
        """Stage `df` partitioned by `partition_col` in one pass, and return each value's folder."""
        folder = self.new_data_folder()
        df.write.partitionBy(partition_col).parquet(folder)
        names = files.list_names(self.spark, folder)
        return {
            name.removeprefix(f"{partition_col}="): f"{folder}/{name}" for name in names
        }

    def commit(
        self, folders: Sequence[str], based_on: int | None = None, **metadata: Any
    ) -> int:
        """Commit `folders` on top of `based_on` (the latest by default) and return the new version.

        A commit can reference folders from earlier versions or an external Parquet table; no data
        is copied. Retrying a successful commit with the same `based_on` is a no-op.
        """
        version = (self.latest_version() if based_on is None else based_on) + 1
        commit = {"folders": [self._portable(folder) for folder in folders], **metadata}
        try:
            files.create_record(self.spark, self._commit_path(version), commit)
        except FileExistsError:
            if files.read_record(self.spark, self._commit_path(version)) != commit:
                raise RuntimeError(
                    f"another writer has committed version {version} of {self.path}"
                ) from None
        return version

    def save(self, df: DataFrame, based_on: int | None = None) -> int:
        """Stage `df` and commit it as a new version that replaces the table's contents."""
        return self.commit([self.stage(df)], based_on)

    def unused_folders(self, keep_versions: int) -> list[str]:
        """Return the data folders not referenced by the last `keep_versions` versions.

        They are safe to delete once no writer is active and no interrupted run needs to resume.
        """
        if keep_versions < 1:
            raise ValueError("the latest version has to be kept")
        data_dir = f"{self.path}/data/"
        referenced = {
            folder.removeprefix(data_dir).partition("/")[0]
            for version in self.versions()[-keep_versions:]
            for folder in self.folders(version)
        }
        return [
            data_dir + name
            for name in files.list_names(self.spark, data_dir)
            if name not in referenced
        ]

    def _is_committed(self, version: int) -> bool:
        return files.exists(self.spark, self._commit_path(version))

    def _portable(self, folder: str) -> str:
        if folder.startswith(f"{self.path}/data/"):
            return folder.removeprefix(f"{self.path}/")
        return files.qualify_path(self.spark, folder)

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"
