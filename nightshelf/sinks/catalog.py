"""A stored replica of the PIM catalog that accepts the same upserts as the PIM."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightshelf.model.schemas import PIM_PRODUCT
from nightshelf.operators.catalog import (
    compute_disable_edits,
    merge_into_catalog,
    pack_values_sql,
    unpack_values_sql,
    apply_disable_edits,
)
from nightshelf.storage.ranged import ROWS_PER_FILE, RangePartitionedTable


class CatalogTable(RangePartitionedTable):
    """One row per product, range-partitioned by identifier. Earlier versions stay readable."""

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        super().__init__(spark, path, PIM_PRODUCT, "identifier", rows_per_file)

    def merge(self, updates: DataFrame) -> int:
        """Upsert products, rewriting only the affected files, and return the table version."""
        return self.rewrite(
            updates.select(self.key), lambda df: merge_into_catalog(df, updates)
        )

    def disable(self, identifiers: DataFrame) -> int:
        """Disable and unlink products, rewriting only the affected files; return the version."""
        edits = compute_disable_edits(self.read(), identifiers)
        return self.rewrite(
            edits.select(self.key), lambda df: apply_disable_edits(df, edits)
        )

    def _in_ranges(self, df: DataFrame, num_ranges: int) -> DataFrame:
        column = "attribute_values"
        sorted_df = super()._in_ranges(
            df.withColumn(column, F.expr(pack_values_sql(column))), num_ranges
        )
        return sorted_df.withColumn(column, F.expr(unpack_values_sql(column)))
