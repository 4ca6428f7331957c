"""Change detection against the previous run's snapshot."""

from pyspark.sql import DataFrame, SparkSession

from nightshelf.model.schemas import KEY
from nightshelf.operators import changes, diff
from nightshelf.operators.columns import pack_columns_as_json
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.erp import filter_active, filter_by_product_type
from nightshelf.operators.snapshot import build_snapshot
from nightshelf.plans.extracts import SHOWN_COLUMNS
from nightshelf.plans.inputs import (
    read_sources_and_last_snapshot,
    read_pairs,
    read_upserts,
)
from nightshelf.storage.scratch import materialize


def diff_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The products that were added, changed or removed."""
    changed_df = diff.build_change_set(read_pairs(spark, tables_dir))
    return pack_columns_as_json(changed_df, ["change_type", *SHOWN_COLUMNS])


def diff_by_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return products with a row whose content occurs exactly once across the two snapshots."""
    sources, previous_snapshot = read_sources_and_last_snapshot(spark, tables_dir)
    changed_df = diff.diff_by_content(build_snapshot(sources), previous_snapshot)
    return pack_columns_as_json(changed_df, ["taken_from", *SHOWN_COLUMNS])


def diff_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products that the content-based diff misses or sends incorrectly."""
    sources, previous_snapshot = read_sources_and_last_snapshot(spark, tables_dir)
    snapshot = materialize(build_snapshot(sources), "snapshot")
    return changes.diff_disagreements(
        diff.diff_by_key(preferred_rows(snapshot), preferred_rows(previous_snapshot)),
        diff.diff_by_content(snapshot, previous_snapshot),
    )


def filtered_changes(
    spark: SparkSession, tables_dir: str, product_type: str = "D"
) -> DataFrame:
    """Return inserted and updated products that are currently active and match `product_type`."""
    return filter_by_product_type(
        filter_active(read_upserts(spark, tables_dir)), product_type
    ).select(
        KEY,
        "change_type",
        "inactive_item",
        "udf_replacement_item",
        "standard_unit_price",
    )


def column_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the old and new value of every changed column for each updated product."""
    return changes.column_changes(read_pairs(spark, tables_dir))


def change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count added, changed and removed products and values to catch a bad extract early."""
    return changes.change_summary(
        read_pairs(spark, tables_dir), deletions=changes.DeletionLimit()
    )


def needless_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report which phases each updated product needs and which would resend the same document."""
    return changes.get_required_phases(read_pairs(spark, tables_dir))


def patch_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the minimal attribute patch for each updated product, including cleared values."""
    return changes.build_attribute_patches(read_pairs(spark, tables_dir))


def renamed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect product code changes, which otherwise look like a delete and an unrelated insert."""
    return changes.renamed_items(read_pairs(spark, tables_dir))


def association_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the product associations that today's sync adds or removes."""
    return changes.diff_links(read_pairs(spark, tables_dir))


def price_changes_by_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize today's price changes per brand to catch a bad price load before publishing."""
    return changes.price_changes_by_line(read_pairs(spark, tables_dir))
