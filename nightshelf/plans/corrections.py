"""Dry runs of the jobs that correct the PIM outside the nightly sync."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightshelf.jobs import corrections
from nightshelf.model.attributes import (
    DEFAULT_MAP,
    Attribute,
    AttributeMap,
    AttributeKind,
)
from nightshelf.model.schemas import AMOUNT, BOOLEAN, INT, TEXT, schema_of
from nightshelf.operators.documents import payload_json_sql
from nightshelf.plans.inputs import (
    RUN_DATE,
    RUN_ID,
    clone_catalog,
    clone_state,
    with_saved_price,
)
from nightshelf.sinks.publish import get_product_outcomes
from nightshelf.sources.tables import create_empty_df, read_sources, read_table
from nightshelf.storage.scratch import new_folder
from nightshelf.transports.stand_in import stand_in_pim

# Drops a closed sales channel from the attribute map and adds previously unexported attributes.
REVISED_MAP = DEFAULT_MAP.revised(
    without=["OnJet"],
    attributes=[
        Attribute("google_description", "meta_description"),
        Attribute("Clearance", "udf_on_clearance", AttributeKind.FLAG),
        Attribute("DropShipOnly", "udf_drp_shp_only", AttributeKind.FLAG),
        Attribute("ReviewReq", "udf_review_required", AttributeKind.FLAG),
        Attribute("SpecialOrder", "udf_specialorder", AttributeKind.FLAG),
        Attribute("OnAmazonSeller", "udf_isamaz002", AttributeKind.FLAG),
        Attribute("OnEbay", "udf_isebay", AttributeKind.FLAG),
        Attribute("ShippingWeight", "ship_weight", AttributeKind.MEASURE, "POUND"),
    ],
)

_ROLLBACK = schema_of(
    identifier=TEXT,
    action=TEXT,
    document=TEXT,
    values_status=INT,
    associations_status=INT,
    in_state=BOOLEAN,
    state_price=AMOUNT,
)


def _build_stub_dispatch(spark: SparkSession) -> corrections.Dispatch:
    return corrections.Dispatch(
        new_folder(spark, "output"), stand_in_pim, RUN_ID, RUN_DATE
    )


def repair_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patch only the drifted catalog data, clearing stale values, and return the repair results."""
    sources = read_sources(spark, tables_dir)
    catalog = clone_catalog(spark, tables_dir)
    return corrections.repair_catalog(sources, catalog, _build_stub_dispatch(spark))


def rollback_catalog(
    spark: SparkSession, tables_dir: str, target_day: date = date(2025, 3, 2)
) -> DataFrame:
    """Roll back the PIM and state to an archived snapshot; return the documents and new state."""
    archive_df = read_table(spark, tables_dir, "snapshot_archive")
    state = clone_state(spark, tables_dir)
    job = corrections.roll_back(
        archive_df, target_day, state, _build_stub_dispatch(spark)
    )
    if job is None:
        return create_empty_df(spark, _ROLLBACK)
    sent_df = job.documents().selectExpr(
        "identifier", "action", f"{payload_json_sql()} AS document"
    )
    outcomes_df = sent_df.join(get_product_outcomes(job.responses()), "identifier")
    return with_saved_price(outcomes_df, state.read()).select(_ROLLBACK.names)


def backfill_attributes(
    spark: SparkSession, tables_dir: str, new_map: AttributeMap = REVISED_MAP
) -> DataFrame:
    """Publish only the values affected by a revised attribute map, for all saved products."""
    state = clone_state(spark, tables_dir)
    job = corrections.backfill_attributes(
        state, DEFAULT_MAP, new_map, _build_stub_dispatch(spark)
    )
    counts_df = job.documents().select("identifier", "added", "changed", "cleared")
    return counts_df.join(job.exchanges().drop("phase"), "identifier")
