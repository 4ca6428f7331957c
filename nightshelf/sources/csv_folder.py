"""Read source tables from CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.sql import literal
from nightshelf.sources.delimited import (
    CORRUPT_RECORD_COLUMN,
    read_header,
    read_csv_as_strings,
)
from nightshelf.sources.tables import ParquetFolder
from nightshelf.storage.scratch import materialize


class CsvFolder(ParquetFolder):
    """A folder in which each table is `NAME.csv`: one file of any size, or a folder of files.

    Columns are matched by header name, in any order, and extra columns are ignored. A malformed
    record fails the read, because a sync would treat a skipped record as a deleted product.
    """

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        """Materialize the export so that it is parsed and validated only once per job."""
        return materialize(super()._read(spark, name), "export")

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.csv"

    def _load(self, spark: SparkSession, path: str) -> DataFrame:
        error_prefix = literal(f"a record of {path} has too few or too many values: ")
        raise_error_sql = (
            f"raise_error({error_prefix} || left({CORRUPT_RECORD_COLUMN}, 200))"
        )
        raw_df = read_csv_as_strings(spark, path, read_header(spark, path))
        return raw_df.filter(
            f"IF({CORRUPT_RECORD_COLUMN} IS NULL, true, {raise_error_sql})"
        )
