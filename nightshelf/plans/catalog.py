"""Jobs that operate on a copy of the PIM catalog."""

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.sql import literal
from nightshelf.operators import catalog
from nightshelf.operators.snapshot import current_rows
from nightshelf.plans.inputs import clone_catalog, read_upserts
from nightshelf.sinks.catalog import CatalogTable
from nightshelf.sources.tables import read_sources, read_table
from nightshelf.storage.scratch import materialize, new_folder


def merge_into_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert today's changes into the catalog; return every field of the result and its origin."""
    return _merge_and_report_fields(
        clone_catalog(spark, tables_dir), read_upserts(spark, tables_dir)
    )


def merge_brand_into_catalog(
    spark: SparkSession,
    tables_dir: str,
    product_line: str = "VORQ",
    rows_per_file: int = 500,
) -> DataFrame:
    """Upsert one brand's changes into a catalog sorted by code, rewriting only affected files."""
    table = CatalogTable(spark, new_folder(spark, "catalog"), rows_per_file)
    table.save(read_table(spark, tables_dir, "pim_product"))
    brand_upserts = read_upserts(spark, tables_dir).filter(
        f"product_line = {literal(product_line)}"
    )
    return _merge_and_report_fields(table, brand_upserts)


def _merge_and_report_fields(table: CatalogTable, rows: DataFrame) -> DataFrame:
    before_df = table.read()
    upserts = materialize(catalog.build_catalog_products(rows), "sent-products")
    return catalog.get_field_merge_results(
        table.read(table.merge(upserts)), before_df, upserts
    )


def catalog_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find PIM data that is missing, stale or different compared with the sources."""
    current_df = current_rows(read_sources(spark, tables_dir))
    return catalog.detect_catalog_drift(
        current_df, read_table(spark, tables_dir, "pim_product")
    )


def disable_removed_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disable and unlink products that were removed from the ERP, since the sync never deletes."""
    table = clone_catalog(spark, tables_dir)
    before_df = table.read()
    items = read_table(spark, tables_dir, "erp_item")
    removed_df = materialize(
        catalog.removed_products(before_df, items), "removed-products"
    )
    table.disable(removed_df)
    return catalog.summarize_disable_effects(before_df, table.read(), removed_df)
