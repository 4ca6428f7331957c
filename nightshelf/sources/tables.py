"""Source table definitions for a sync, and readers for folders of Parquet tables."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, fields
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from nightshelf.functions.casts import exact_cast, is_lossless, is_misfit
from nightshelf.functions.sql import literal, quoted
from nightshelf.model.schemas import TABLES
from nightshelf.session import run_concurrently
from nightshelf.storage import files


@dataclass(frozen=True)
class Sources:
    """The three ERP tables and four web content tables, as stored, from any kind of source."""

    erp_item: DataFrame
    erp_item_vendor: DataFrame
    erp_item_warehouse: DataFrame
    web_general: DataFrame
    web_product_info: DataFrame
    web_google: DataFrame
    web_product_line: DataFrame

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the tables belong to."""
        return self.erp_item.sparkSession


SOURCE_TABLES = tuple(table.name for table in fields(Sources))


def require_columns(table: str, actual: Iterable[str], required: Iterable[str]) -> None:
    """Raise `ValueError` listing any missing required columns. Matching is case-insensitive."""
    present = {column.lower() for column in actual}
    if missing := [column for column in required if column.lower() not in present]:
        raise ValueError(f"table {table} lacks the columns {', '.join(missing)}")


def conform_to_schema(
    df: DataFrame, table: str, schema: StructType, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Select, rename and cast the source columns to match `schema`.

    Reading fails on a value that cannot be cast losslessly, to avoid publishing altered data.
    """
    source_columns = [column_mapping.get(name, name) for name in schema.names]
    require_columns(table, df.columns, source_columns)
    source_types = {column.name.lower(): column.dataType for column in df.schema}

    def build_cast_expr(name: str, target_type: DataType) -> str:
        cast_args = (quoted(name), source_types[name.lower()], target_type)
        if is_lossless(*cast_args[1:]):
            return f"CAST({quoted(name)} AS {target_type.simpleString()})"
        message = f"column {name} of table {table} does not fit {target_type.simpleString()}: "
        error_expr = f"raise_error({literal(message)} || string({quoted(name)}))"
        return f"IF({is_misfit(*cast_args)}, {error_expr}, {exact_cast(*cast_args)})"

    return df.selectExpr(
        *(
            f"{build_cast_expr(name, c.dataType)} AS {quoted(c.name)}"
            for name, c in zip(source_columns, schema)
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()


def table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`, which may be a single file or a folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    The stored schema is validated first. Otherwise Spark would read a missing column as all null,
    and a sync would publish that as a change to every product.
    """
    path = table_path(folder, name)
    require_columns(name, spark.read.parquet(path).columns, TABLES[name].names)
    return spark.read.schema(TABLES[name]).parquet(path)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing their files and validating their schemas concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, folder, name) for name in names)
    )


def read_sources(spark: SparkSession, folder: str) -> Sources:
    """Read the seven source tables."""
    return Sources(*read_tables(spark, folder, *SOURCE_TABLES))


class TableSource(Protocol):
    """A data source that provides some of the source tables."""

    def read_tables(self, spark: SparkSession, *names: str) -> list[DataFrame]:
        """Read source tables with their declared schemas."""


@dataclass(frozen=True)
class ParquetFolder:
    """A folder of Parquet tables, with optional table and per-table column name mappings."""

    folder: str
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def read_tables(self, spark: SparkSession, *names: str) -> list[DataFrame]:
        """Read source tables with their declared schemas."""
        return run_concurrently(
            spark, *(partial(self._read, spark, name) for name in names)
        )

    def _read(self, spark: SparkSession, name: str) -> DataFrame:
        table = self.table_names.get(name, name)
        if not files.exists(spark, path := self._path(table)):
            raise ValueError(f"{self.folder} lacks the table {table}")
        column_mapping = self.column_names.get(name, {})
        return conform_to_schema(
            self._load(spark, path), table, TABLES[name], column_mapping
        )

    def _path(self, table: str) -> str:
        return table_path(self.folder, table)

    def _load(self, spark: SparkSession, path: str) -> DataFrame:
        return spark.read.parquet(path)


def read_erp_and_content_sources(
    spark: SparkSession, erp: TableSource, content: TableSource
) -> Sources:
    """Read the ERP tables from one source and the web content tables from another."""
    erp_tables = [name for name in SOURCE_TABLES if name.startswith("erp_")]
    web_tables = [name for name in SOURCE_TABLES if name.startswith("web_")]
    return Sources(
        *erp.read_tables(spark, *erp_tables), *content.read_tables(spark, *web_tables)
    )
