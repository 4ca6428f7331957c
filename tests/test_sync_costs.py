"""Sync plans avoid full-table broadcasts and redundant scans and shuffles of the state."""

from datetime import date

import pytest

from nightshelf.jobs import nightly
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.model.schemas import SNAPSHOT
from nightshelf.operators.changes import ClearingLimit, change_summary
from nightshelf.operators.diff import pair_rows
from nightshelf.operators.documents import payload_json_sql
from nightshelf.plans import sync
from nightshelf.transports.stand_in import stand_in_pim
from tests.awkward_tables import write_tables
from tests.support import collect_multiset, collect_dict, create_df, physical_plan

SMALL_ATTRIBUTE_MAP = AttributeMap(
    tuple(a for a in DEFAULT_MAP.attributes if a.code == "Title70")
)
DAY = date(2025, 3, 7)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    dirs = (str(tmp_path_factory.mktemp(name)) for name in ("state", "out"))
    snapshot_df = create_df(spark, SNAPSHOT, [{"item_code": "A", "title70": "Lamp"}])
    options = nightly.SyncOptions(attribute_map=SMALL_ATTRIBUTE_MAP)
    return nightly.run_sync(snapshot_df, *dirs, DAY, stand_in_pim, options)


def test_documents_are_joined_without_a_broadcast(run):
    payloads_df = run.documents().selectExpr(
        "identifier AS item_code", f"{payload_json_sql()} AS document"
    )
    joined_df = run.changes().select("item_code").join(payloads_df, "item_code", "left")
    assert "Lamp" in collect_dict(joined_df, "item_code", "document")["A"]
    assert "Broadcast" not in physical_plan(joined_df)


def test_outcomes_and_saved_prices_are_joined_without_a_broadcast(run):
    joined_df = sync.SyncSandbox.with_saved_price(run.outcomes(), run)
    assert collect_multiset(joined_df, "identifier", "outcome", "in_state") == {
        ("A", "accepted", True): 1
    }
    assert "Broadcast" not in physical_plan(joined_df)


def test_guarded_sync_scans_seeded_state_once_without_shuffling_it(
    spark, tmp_path, written_plans
):
    previous_df, current_df = (
        create_df(
            spark,
            SNAPSHOT,
            [{"item_code": code, "title70": t} for code, t in titles.items()],
        )
        for titles in (
            {
                "same": "a",
                "empty": None,
                "edited": "a",
                "cleared": "a",
                "set": None,
                "gone": "a",
            },
            {
                "same": "a",
                "empty": None,
                "edited": "b",
                "cleared": None,
                "set": "b",
                "new": "b",
            },
        )
    )
    dirs = str(tmp_path / "state"), str(tmp_path / "out")
    nightly.seed_state(previous_df.union(previous_df), dirs[0], by_key=True)
    limit = ClearingLimit(products=1)
    run = nightly.run_sync(
        current_df, *dirs, DAY, stand_in_pim, nightly.SyncOptions(guard=limit)
    )
    assert run.stopped_by == ["title70"]
    assert [
        plan.count("Exchange") for plan in written_plans if "spark_catalog" in plan
    ] == [1]
    summary_df = spark.read.parquet(*run.outputs.locate("change_summary", run.run_id))
    assert collect_multiset(summary_df) == collect_multiset(
        change_summary(pair_rows(current_df, previous_df), limit)
    )


def test_state_and_history_are_seeded_from_a_single_scan(
    spark, tmp_path, written_plans, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    current_rows = [{"item_code": "A", "warehouse_code": "000", "title150": "new"}]
    table_names = ("erp_item", "erp_item_warehouse", "web_general", "web_product_info")
    saved_tables = {"last_snapshot": [{"item_code": "A", "title150": "old"}] * 2}
    tables_dir = write_tables(
        tmp_path, dict.fromkeys(table_names, current_rows) | saved_tables
    )
    versions_df = sync.run_sync_history(spark, tables_dir, DAY)
    assert collect_multiset(versions_df, "title150", "valid_to") == {
        ("old", DAY): 1,
        ("new", None): 1,
    }
    assert sum("last_snapshot.parquet" in plan for plan in written_plans) == 1
