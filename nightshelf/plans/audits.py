"""Audits and profiles of the product data."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.sql import literal
from nightshelf.model.schemas import KEY
from nightshelf.operators import audits, profiles
from nightshelf.operators.columns import strip_trailing_spaces
from nightshelf.operators.erp import filter_active
from nightshelf.operators.snapshot import current_rows
from nightshelf.plans.extracts import ERP_TABLES
from nightshelf.session import run_concurrently
from nightshelf.sources.tables import read_sources, read_table, read_tables

_WEB_TABLES = ("web_general", "web_product_info", "web_google")

# Maps each table to a key that should be unique but has no constraint enforcing it.
_UNENFORCED_KEYS = {
    **dict.fromkeys((*_WEB_TABLES, "last_snapshot"), KEY),
    "web_product_line": "product_line",
}


def items_left_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find ERP items that are silently excluded from the snapshot, with the reason."""
    return audits.find_excluded_items(*read_tables(spark, tables_dir, *ERP_TABLES))


def content_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report ERP items without web content, which row is missing and whether a typo is the cause."""
    return audits.find_content_gaps(
        *read_tables(spark, tables_dir, "erp_item", *_WEB_TABLES)
    )


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find vendor, warehouse and web rows whose item is not in the ERP."""
    table_names = (*ERP_TABLES, *_WEB_TABLES)
    codes_by_table = {
        name: strip_trailing_spaces(df.select(KEY)) if name in ERP_TABLES else df
        for name, df in zip(table_names, read_tables(spark, tables_dir, *table_names))
    }
    return audits.find_orphan_rows(codes_by_table.pop("erp_item"), codes_by_table)


def repeated_key_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate keys that cause fan-out in the snapshot, with their conflicting columns."""

    def audit_table(name: str) -> DataFrame:
        duplicates = audits.repeated_keys(
            read_table(spark, tables_dir, name), _UNENFORCED_KEYS[name]
        )
        return duplicates.selectExpr(f"{literal(name)} AS table_name", "*")

    audit_results = run_concurrently(
        spark, *(partial(audit_table, name) for name in _UNENFORCED_KEYS)
    )
    return reduce(DataFrame.unionByName, audit_results)


def utf8_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find snapshot strings with encoding issues before they are sent."""
    return audits.find_snapshot_encoding_issues(read_sources(spark, tables_dir))


def barcode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find barcodes that a marketplace would reject, including well-formed but invalid ones."""
    return audits.find_invalid_barcodes(read_table(spark, tables_dir, "erp_item"))


def price_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find conflicting published prices, such as a sale price below cost."""
    return audits.find_price_conflicts(read_table(spark, tables_dir, "erp_item"))


def attribute_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each attribute's fill rate among enabled products, per brand and overall."""
    enabled_products = filter_active(current_rows(read_sources(spark, tables_dir)))
    return profiles.attribute_completeness(enabled_products)


def category_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's top-level shopping category and that category's product count."""
    return profiles.extract_category_roots(read_table(spark, tables_dir, "web_google"))


def approx_snapshot_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the saved snapshot in one pass to detect columns that became empty or constant."""
    return profiles.profile_columns(read_table(spark, tables_dir, "last_snapshot"))


def approx_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate price quantiles per brand as a baseline for outlier detection."""
    items = strip_trailing_spaces(read_table(spark, tables_dir, "erp_item"))
    return profiles.compute_price_quantiles(items)
