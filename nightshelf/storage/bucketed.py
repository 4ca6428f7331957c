"""A versioned merge-on-read table with one row per key, shuffle-free joins and incremental updates.

A version consists of a base folder and subsequent delta folders. All are Spark bucketed tables with
the same bucket count, so the rows for a key are co-located in one task, which keeps the latest. A
new version reuses the existing folders and adds one with files only for the buckets that changed.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from nightshelf.functions.sql import is_one_of, literal, quoted
from nightshelf.storage import files
from nightshelf.storage.scratch import WorkingFolder
from nightshelf.storage.versioned import VersionedTable

# Up to this many keys are inlined as filter literals, which enables bucket pruning.
MAX_NAMED_KEYS = 2_000

_MARKS = (
    StructField("_version", IntegerType()),
    StructField("_deleted", BooleanType()),
)
_SMALLEST_BUCKET_BYTES = 8 << 20
_LAYOUT_FILE = "_buckets.json"


def get_max_buckets(spark: SparkSession) -> int:
    """Return the shuffle partition count, to match a join's other side, capped at `maxBuckets`."""
    config_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    return min(int(spark.conf.get(config_key)) for config_key in config_keys)


def choose_num_buckets(rows: DataFrame) -> int:
    """Return `get_max_buckets`, or at most one bucket per core if the inputs of `rows` are small.

    Any other count adds a shuffle on a join's other side, which is acceptable only for small tables.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    max_buckets = get_max_buckets(rows.sparkSession)
    return (
        min(cores, max_buckets)
        if input_bytes < cores * _SMALLEST_BUCKET_BYTES
        else max_buckets
    )


def write_bucketed(rows: DataFrame, folder: str, key: str, buckets: int) -> int:
    """Write a new folder with one sorted file per non-empty bucket, and return the row count."""
    observation = Observation()
    observed_df = rows.repartition(buckets, quoted(key)).observe(
        observation, F.expr("count(*) AS rows")
    )
    with _temporary_table(rows.sparkSession) as name:
        observed_df.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            name, "parquet", path=folder
        )
    return observation.get["rows"]


def read_bucketed(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    key: str,
    buckets: int,
) -> DataFrame:
    """Read sibling bucketed folders as one table, exposing the bucketing to the planner."""
    folder_names = ",".join(map(posixpath.basename, folders))
    location = (
        f"{files.qualify_path(spark, posixpath.dirname(folders[0]))}/{{{folder_names}}}"
    )
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    with _temporary_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({quoted(key)})"
            f" SORTED BY ({quoted(key)}) INTO {buckets} BUCKETS LOCATION {literal(location)}"
        )
        return spark.table(name)


def materialize_bucketed(rows: DataFrame, key: str, label: str) -> DataFrame:
    """Like `materialize`, but bucket the result by `key` for repeated lookups."""
    spark = rows.sparkSession
    folder = WorkingFolder(spark, label).path
    buckets = choose_num_buckets(rows)
    write_bucketed(rows, folder, key, buckets)
    return read_bucketed(spark, [folder], rows.schema, key, buckets)


def build_key_filter(keys: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a bucketed table to materialized string keys without shuffling it.

    A small key set becomes a predicate, so Spark prunes buckets and skips most sorted pages in the
    rest. A large key set would touch every bucket, so it uses a semi join.
    """
    key_rows = keys.select(key, F.is_valid_utf8(key).alias("is_text")).head(
        MAX_NAMED_KEYS + 1
    )
    if len(key_rows) > MAX_NAMED_KEYS or not all(row.is_text for row in key_rows):
        return lambda df: df.join(keys, key, "left_semi")
    return lambda df: df.filter(is_one_of(quoted(key), (row[0] for row in key_rows)))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
    """
    name = f"nightshelf_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class Layer(NamedTuple):
    """One bucketed folder of a version. The `rows` count includes tombstones."""

    folder: str
    buckets: int
    rows: int


class BucketedTable(VersionedTable):
    """A `VersionedTable` that also supports layered versions, starting from `stage_base`.

    Unless `buckets` is set, the bucket count is chosen from the table size on each base write.
    Versions saved any other way are unlayered: they are read as is and may have duplicate keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        buckets: int | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = key
        self._buckets = buckets

    def layers(self, version: int | None = None) -> list[Layer]:
        """Return a version's base and delta layers, oldest first; empty if it is unlayered."""
        layout_paths = {
            folder: f"{folder}/{_LAYOUT_FILE}" for folder in self.folders(version)
        }
        if not all(files.exists(self.spark, path) for path in layout_paths.values()):
            return []
        return [
            Layer(f, **files.read_record(self.spark, path))
            for f, path in layout_paths.items()
        ]

    def takes_changes(self, version: int) -> bool:
        """Return whether `stage_changes` can build on a version. If not, a new base is needed."""
        return any(
            self._buckets in (None, layer.buckets) for layer in self.layers(version)
        )

    def read(
        self, version: int | None = None, also: Sequence[StructField] = ()
    ) -> DataFrame:
        version = self.latest_version() if version is None else version
        layers = self.layers(version)
        return self._visible(layers, also) if layers else super().read(version, also)

    def clustered_like(self, rows: DataFrame, version: int) -> DataFrame:
        """Co-partition `rows` with a version, or Spark would shuffle the side with fewer partitions."""
        layers = self.layers(version)
        return rows.repartition(layers[0].buckets, quoted(self.key)) if layers else rows

    def stage_base(self, rows: DataFrame) -> list[str]:
        """Write a full snapshot, one row per key, and return the folders to commit."""
        base_df = rows.selectExpr("*", "0 AS _version", "false AS _deleted")
        return [self._write(base_df, self._buckets or choose_num_buckets(rows)).folder]

    def stage_changes(
        self, changes_df: DataFrame, delete_condition: str, based_on: int
    ) -> list[str]:
        """Write a delta layer, one row per key, and return the folders to commit.

        Each row is an upsert, or a delete if the SQL `delete_condition` is true. Once a layer has no
        more rows than all newer layers combined, it is compacted with them. This keeps the layer
        count logarithmic, and the base is rewritten when the deltas reach its row count.
        """
        layers = self.layers(based_on)
        metadata_exprs = (
            f"{based_on + 1} AS _version",
            f"{delete_condition} AS _deleted",
        )
        delta_df = changes_df.selectExpr(
            *map(quoted, self.schema.names), *metadata_exprs
        )
        delta_layer = self._write(delta_df, layers[0].buckets)
        if delta_layer.rows:
            layers.append(delta_layer)
        for index, layer in enumerate(layers[:-1]):
            if layer.rows > sum(newer.rows for newer in layers[index + 1 :]):
                continue
            if index == 0:
                return self.stage_base(self._visible(layers))
            layers[index:] = [self._write(self._newest(layers[index:]), layer.buckets)]
            break
        return [layer.folder for layer in layers]

    def _visible(
        self, layers: Sequence[Layer], also: Sequence[StructField] = ()
    ) -> DataFrame:
        return (
            self._newest(layers, also)
            .filter("NOT _deleted")
            .drop(*(f.name for f in _MARKS))
        )

    def _newest(
        self, layers: Sequence[Layer], also: Sequence[StructField] = ()
    ) -> DataFrame:
        stored_schema = StructType([*self.schema, *also, *_MARKS])
        folders = [layer.folder for layer in layers]
        df = read_bucketed(
            self.spark, folders, stored_schema, self.key, layers[0].buckets
        )
        if len(layers) == 1:
            return df
        rank_expr = f"row_number() OVER (PARTITION BY {quoted(self.key)} ORDER BY _version DESC) AS _age"
        return df.selectExpr("*", rank_expr).filter("_age = 1").drop("_age")

    def _write(self, rows: DataFrame, buckets: int) -> Layer:
        folder = self.new_data_folder()
        layout = {
            "buckets": buckets,
            "rows": write_bucketed(rows, folder, self.key, buckets),
        }
        files.create_record(self.spark, f"{folder}/{_LAYOUT_FILE}", layout)
        return Layer(folder, **layout)
