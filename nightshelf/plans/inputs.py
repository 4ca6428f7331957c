"""Input helpers shared across plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightshelf.jobs.nightly import default_run_id
from nightshelf.jobs.state import SnapshotState, snapshot_state
from nightshelf.model.schemas import KEY
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.diff import build_change_set, pair_rows, upserts
from nightshelf.operators.documents import build_documents
from nightshelf.operators.skew import with_shuffle_join_hint
from nightshelf.operators.snapshot import current_rows
from nightshelf.sinks.catalog import CatalogTable
from nightshelf.sinks.outputs import Outputs
from nightshelf.sources.tables import SOURCE_TABLES, Sources, read_tables, table_path
from nightshelf.storage.scratch import materialize, new_folder

# Date of the source data, unless a plan overrides it; `last_snapshot` is from the previous day.
RUN_DATE = date(2025, 3, 7)
RUN_ID = default_run_id(RUN_DATE)


def read_sources_and_last_snapshot(
    spark: SparkSession, tables_dir: str
) -> tuple[Sources, DataFrame]:
    """Read today's source tables and the previous run's snapshot."""
    *source_dfs, previous_df = read_tables(
        spark, tables_dir, *SOURCE_TABLES, "last_snapshot"
    )
    return Sources(*source_dfs), previous_df


def pair_with_last_snapshot(sources: Sources, previous_df: DataFrame) -> DataFrame:
    """Pair each product's current row with its row in the deduplicated previous snapshot."""
    return pair_rows(current_rows(sources), preferred_rows(previous_df))


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the inputs from `tables_dir` and apply `pair_with_last_snapshot`."""
    return pair_with_last_snapshot(*read_sources_and_last_snapshot(spark, tables_dir))


def read_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current rows of new or changed products."""
    return upserts(build_change_set(read_pairs(spark, tables_dir)))


def materialize_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the documents to publish from materialized upserts, so they can be read repeatedly."""
    return build_documents(materialize(read_upserts(spark, tables_dir), "upserts"))


def create_outputs(spark: SparkSession) -> Outputs:
    """Create an `Outputs` sink backed by an empty directory."""
    return Outputs(spark, new_folder(spark, "output"))


def clone_catalog(spark: SparkSession, tables_dir: str) -> CatalogTable:
    """Create a catalog table whose first version references the `pim_product` files."""
    table = CatalogTable(spark, new_folder(spark, "catalog"))
    table.adopt(table_path(tables_dir, "pim_product"))
    return table


def clone_state(spark: SparkSession, tables_dir: str) -> SnapshotState:
    """Create a snapshot state whose first version references `last_snapshot`."""
    state = snapshot_state(spark, new_folder(spark, "state"))
    state.commit([table_path(tables_dir, "last_snapshot")])
    return state


def with_saved_price(df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Left join the saved state on `identifier` to add `in_state` and `state_price`."""
    prices_df = state_df.selectExpr(
        f"{KEY} AS identifier", "true AS in_state", "standard_unit_price AS state_price"
    )
    return df.join(with_shuffle_join_hint(prices_df), "identifier", "left").fillna(
        False, ["in_state"]
    )
