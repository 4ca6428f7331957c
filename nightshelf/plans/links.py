"""Graph analyses of direct and transitive links between products."""

from pyspark.sql import DataFrame, SparkSession

from nightshelf.model.schemas import KEY
from nightshelf.operators import links
from nightshelf.operators.diff import upserts
from nightshelf.operators.snapshot import current_rows
from nightshelf.plans.inputs import read_sources_and_last_snapshot, read_pairs
from nightshelf.sources.tables import read_table
from nightshelf.storage.scratch import materialize


def _read_association_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "web_product_info")


def association_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode the accessory, related and main unit lists into ordered product references."""
    return links.explode_association_lists(_read_association_lists(spark, tables_dir))


def one_way_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find links with no reverse link, such as an accessory that does not list its main unit."""
    return links.find_one_way_links(_read_association_lists(spark, tables_dir))


def dangling_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find link targets missing from the snapshot, each with its referrer count and the reason."""
    sources, previous_df = read_sources_and_last_snapshot(spark, tables_dir)
    current_df = materialize(current_rows(sources, links.LIST_COLUMNS), "current-lists")
    return links.find_dangling_links(current_df, sources.erp_item, previous_df)


def publish_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return today's upserts plus linked products missing from the PIM, so all links resolve."""
    list_columns = (f"current.{column}" for column in links.LIST_COLUMNS)
    pairs_df = read_pairs(spark, tables_dir).filter("current IS NOT NULL")
    current_df = materialize(
        pairs_df.selectExpr(KEY, "change_type", *list_columns), "current-lists"
    )
    catalog_df = read_table(spark, tables_dir, "pim_product")
    return links.compute_publish_closure(upserts(current_df), current_df, catalog_df)


def association_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of linked products, which must be loaded or reviewed together."""
    return links.find_association_groups(_read_association_lists(spark, tables_dir))


def accessory_main_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each product's root main unit by traversing nested accessories."""
    return links.find_root_main_units(_read_association_lists(spark, tables_dir))


def association_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each product's PageRank in the association graph to prioritize fixes."""
    return links.compute_association_rank(_read_association_lists(spark, tables_dir))


def replacement_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each replaced item's chain of successors to the item currently sold."""
    return links.resolve_replacement_chains(read_table(spark, tables_dir, "erp_item"))


def duplicate_item_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group duplicate ERP items (one product under several codes) by shared barcodes."""
    return links.duplicate_item_groups(read_table(spark, tables_dir, "erp_item"))
