"""Temporary working tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss and gives the planner accurate size statistics, so a
join side is broadcast only when it really is small. Jobs run inside `working_tables`, which drops
the tables on exit. Outside that context, results that a caller reads lazily stay in the directory;
rely on the cluster's checkpoint retention policy to clean them up.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightshelf.storage import files

_scope: ContextVar[list["WorkingFolder"]] = ContextVar("working_tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="nightshelf-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/nightshelf/{label}-{uuid.uuid4().hex}"


class WorkingFolder:
    """A unique `path` under the checkpoint directory, cleaned up by `working_tables`."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.path = new_folder(spark, label)
        _scope.get([]).append(self)

    def drop(self) -> None:
        """Delete this folder. DataFrames backed by it can no longer be read."""
        file_system, hadoop_path = files.locate(self._spark, self.path)
        file_system.delete(hadoop_path, True)


class WorkingTable(WorkingFolder):
    """A DataFrame computed once and written to a new folder; `rows` reads it back."""

    def __init__(self, rows: DataFrame, label: str, count_where: str = "true") -> None:
        super().__init__(rows.sparkSession, label)
        self._written = Observation()
        observed_df = rows.observe(
            self._written, F.expr(f"count_if({count_where}) AS row_count")
        )
        observed_df.write.parquet(self.path)
        self.rows = self._spark.read.schema(rows.schema).parquet(self.path)

    @property
    def row_count(self) -> int:
        """The number of rows matching `count_where`, counted during the write."""
        return self._written.get["row_count"]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a working table so that later steps can reuse it without recomputation."""
    return WorkingTable(rows, label).rows


@contextmanager
def working_tables() -> Iterator[None]:
    """Drop every working table created inside the block on exit, even if the block fails."""
    created_tables: list[WorkingFolder] = []
    token = _scope.set(created_tables)
    try:
        yield
    finally:
        _scope.reset(token)
        for table in created_tables:
            table.drop()
