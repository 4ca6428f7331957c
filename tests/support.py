"""Test helpers for creating small input datasets and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightshelf.sources.tables import Sources, read_sources
from tests.awkward_tables import write_tables


def create_df(spark: SparkSession, schema: StructType | str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a Counter of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    pairs = df.select(key_col, value_col).collect()
    assert len({pair[0] for pair in pairs}) == len(pairs)
    return dict(map(tuple, pairs))


def make_sources(
    spark: SparkSession, directory: Path, products: dict[str, dict]
) -> Sources:
    """Create source tables with one row per product, using the given column values."""
    directory.mkdir()
    rows = [
        {"item_code": code, "warehouse_code": "000", **row}
        for code, row in products.items()
    ]
    table_names = ("erp_item", "erp_item_warehouse", "web_general", "web_product_info")
    return read_sources(
        spark, write_tables(directory, dict.fromkeys(table_names, rows))
    )


def run_sql(query: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on a directory of Parquet tables and return its columns and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, tables_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result, within floating-point tolerance."""
    columns, expected = run_sql(query, tables_dir)
    assert actual_df.columns == columns
    assert expected, "the tables give this statement no rows to compare"

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(map(tuple, actual_df.collect()), key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, sorted(expected, key=sort_key)):
        matches = (
            (
                math.isclose(a, b, rel_tol=1e-9)
                if {type(a), type(b)} == {float}
                else a == b
            )
            for a, b in zip(actual_row, expected_row)
        )
        assert all(matches), f"{actual_row} instead of {expected_row}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. The plan is final once the DataFrame is collected."""
    return df._jdf.queryExecution().executedPlan().toString()
