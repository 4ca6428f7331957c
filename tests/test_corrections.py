import json
import re
from datetime import date
from decimal import Decimal

import pytest

from nightshelf.jobs.corrections import (
    Dispatch,
    backfill_attributes,
    repair_catalog,
    roll_back,
)
from nightshelf.jobs.state import snapshot_state
from nightshelf.model.attributes import (
    DEFAULT_MAP,
    Attribute,
    AttributeMap,
    AttributeKind,
)
from nightshelf.model.schemas import PIM_PRODUCT, SNAPSHOT, SNAPSHOT_ARCHIVE
from nightshelf.operators.documents import payload_json_sql
from nightshelf.operators.patches import build_backfill_documents
from nightshelf.sinks.catalog import CatalogTable
from nightshelf.sinks.outputs import Outputs
from nightshelf.transports.stand_in import stand_in_pim
from tests.recording import RecordingTransport
from tests.support import (
    collect_multiset,
    collect_dict,
    create_df,
    physical_plan,
    make_sources,
)

SELECTED_ATTRIBUTE_CODES = ("UPC", "Title70", "Keywords", "product_weight")
SMALL_ATTRIBUTE_MAP = AttributeMap(
    tuple(a for a in DEFAULT_MAP.attributes if a.code in SELECTED_ATTRIBUTE_CODES)
)
GOOD_DAY = date(2025, 3, 2)


@pytest.fixture
def pim(tmp_path):
    return RecordingTransport(tmp_path / "requests")


@pytest.fixture
def dispatch(tmp_path, pim):
    output_dir = str(tmp_path / "out")
    return lambda run_id, transport=pim.transport: Dispatch(
        output_dir, transport, run_id
    )


def get_attribute_values(payload):
    return {
        code: entries[0]["data"] for code, entries in payload.get("values", {}).items()
    }


def saved(spark, tmp_path, products):
    state = snapshot_state(spark, str(tmp_path / "state"))
    state.save(
        create_df(
            spark, SNAPSHOT, [{"item_code": c, **row} for c, row in products.items()]
        )
    )
    return state


def test_repair_sends_drifted_products_and_rerun_retries_failures(
    spark, tmp_path, dispatch
):
    def make_product(code, related=None, **data):
        values = [{"code": attribute, "data": text} for attribute, text in data.items()]
        return (code, True, values, {"related": related})

    source_products = {
        "right": {"title70": "a", "related_products": "x|y,x"},
        "drifted": {"title70": "new", "udf_upc": "12"},
        "inactive": {"inactive_item": "Y"},
        "badly linked": {"related_products": "x|"},
        "new": {"title70": "n"},
        "new but refused": {"udf_upc": "12"},
    }
    catalog_products = [
        make_product("right", ["y", None, "x"], Title70="a"),
        make_product(
            "drifted", Title70="old", Keywords="stale", UPC="12", Unmapped="stays"
        ),
        *map(make_product, ("inactive", "badly linked", "only there")),
    ]
    sources = make_sources(spark, tmp_path / "tables", source_products)
    catalog = CatalogTable(spark, str(tmp_path / "catalog"))
    catalog.save(create_df(spark, PIM_PRODUCT, catalog_products))

    rows = repair_catalog(sources, catalog, dispatch(1), SMALL_ATTRIBUTE_MAP).collect()
    assert {
        row[:2]: (get_attribute_values(json.loads(row.payload)), *row[3:])
        for row in rows
    } == {
        ("drifted", "values"): ({"Title70": "new", "Keywords": None}, 204, True),
        ("inactive", "values"): ({}, 204, True),
        ("badly linked", "associations"): ({}, 422, False),
        ("new", "values"): ({"Title70": "n"}, 204, True),
        ("new", "associations"): ({}, 204, True),
        ("new but refused", "values"): ({"UPC": "12"}, 422, False),
        ("new but refused", "associations"): ({}, 204, False),
    }
    codes = collect_dict(catalog.read(), "identifier", "attribute_values.code")
    assert codes.keys() == source_products.keys() - {"new but refused"} | {"only there"}
    assert codes["drifted"] == ["Title70", "UPC", "Unmapped"]
    alerts_df = Outputs(spark, str(tmp_path / "out")).alerts()
    assert collect_dict(alerts_df, "kind", "item_count") == {"validation": 2}

    rerun_df = repair_catalog(sources, catalog, dispatch(2), SMALL_ATTRIBUTE_MAP)
    assert set(collect_multiset(rerun_df, "identifier", "phase")) == {
        row[:2] for row in rows if not row.repaired
    }


@pytest.fixture
def archive(spark):
    products = {
        "same": {},
        "edited": {"title70": "good"},
        "lost": {},
        "refused": {"udf_upc": "12"},
    }
    rows = [
        {"item_code": c, "snapshot_date": date(2025, 3, 1), **row}
        for c, row in products.items()
    ]
    row_after_cutoff = {"item_code": "later", "snapshot_date": date(2025, 3, 3)}
    return create_df(spark, SNAPSHOT_ARCHIVE, [*rows, *rows, row_after_cutoff])


@pytest.fixture
def spoiled(spark, tmp_path):
    edited = {"title70": "bad", "ship_weight": Decimal(1)}
    return saved(
        spark, tmp_path, {"same": {}, "edited": edited, "added": {}, "refused": edited}
    )


def test_resumed_rollback_clears_disables_and_restores(archive, spoiled, dispatch, pim):
    def fail_after_values_phase(phase, payloads):
        assert phase == "values", "the cluster is gone"
        return pim.transport(phase, payloads)

    with pytest.raises(Exception, match="the cluster is gone"):
        roll_back(
            archive,
            GOOD_DAY,
            spoiled,
            dispatch(1, fail_after_values_phase),
            SMALL_ATTRIBUTE_MAP,
        )
    assert spoiled.versions() == [1]
    job = roll_back(archive, GOOD_DAY, spoiled, dispatch(1), SMALL_ATTRIBUTE_MAP)

    assert pim.sent("values") == ["added", *pim.sent("associations")]
    payloads = {
        p["identifier"]: p for r in pim.requests("values") for p in r["payloads"]
    }
    assert payloads["added"] == {"identifier": "added", "enabled": False}
    assert get_attribute_values(payloads["edited"]) == {
        "Title70": "good",
        "product_weight": None,
    }
    actions = {
        "added": "disable",
        "edited": "revert",
        "lost": "restore",
        "refused": "revert",
    }
    assert collect_dict(job.documents(), "identifier", "action") == actions
    titles = {"same": None, "edited": "good", "lost": None, "refused": "bad"}
    assert collect_dict(spoiled.read(), "item_code", "title70") == titles
    assert collect_dict(spoiled.read(1), "item_code", "title70")["edited"] == "bad"

    rerun_job = roll_back(
        archive, GOOD_DAY, spoiled, dispatch(2, stand_in_pim), SMALL_ATTRIBUTE_MAP
    )
    assert collect_dict(rerun_job.documents(), "identifier", "action") == {
        "refused": "revert"
    }


def test_rollback_before_earliest_snapshot_is_noop(
    archive, spoiled, dispatch, tmp_path
):
    assert roll_back(archive, date(2025, 2, 28), spoiled, dispatch(1)) is None
    assert (spoiled.versions(), (tmp_path / "out").exists()) == ([1], False)


def test_backfill_sends_only_values_changed_by_new_map(
    spark, tmp_path, archive, dispatch, pim
):
    all_values = {
        "title70": "a",
        "title100": "b",
        "keywords": "k",
        "udf_rfq": "Y",
        "udf_upc": "12",
    }
    products = {
        "all": all_values | {"ship_weight": Decimal(2)},
        "equal titles": {"title70": "a", "title100": "a"},
        "blank": {"title70": "nan", "title100": ""},
    }
    state = saved(spark, tmp_path, products)
    revised_attributes = [
        Attribute("Quoted", "udf_rfq", AttributeKind.FLAG),
        Attribute("Title70", "title100"),
        Attribute("product_weight", "ship_weight", AttributeKind.MEASURE, "KILOGRAM"),
    ]
    new_map = SMALL_ATTRIBUTE_MAP.revised(revised_attributes, without=["Keywords"])
    job = backfill_attributes(state, SMALL_ATTRIBUTE_MAP, new_map, dispatch(1))

    ((payload,),) = (request["payloads"] for request in pim.requests())
    assert list(payload) == ["identifier", "values"]
    assert list(get_attribute_values(payload).items()) == [
        ("Title70", "b"),
        ("Keywords", None),
        ("product_weight", {"amount": "2.00", "unit": "KILOGRAM"}),
        ("Quoted", True),
    ]
    assert list(collect_multiset(job.documents(), "added", "changed", "cleared")) == [
        (1, 2, 1)
    ]
    assert (state.versions(), job.outputs.alerts().count()) == ([1], 0)

    assert build_backfill_documents(state.read(), DEFAULT_MAP, DEFAULT_MAP).isEmpty()
    with pytest.raises(ValueError, match="unknown columns: colour"):
        invalid_map = SMALL_ATTRIBUTE_MAP.revised([Attribute("Colour", "colour")])
        backfill_attributes(state, SMALL_ATTRIBUTE_MAP, invalid_map, dispatch(2))
    with pytest.raises(FileExistsError, match="another job"):
        roll_back(archive, GOOD_DAY, state, dispatch(1))


def test_rollback_documents_are_joined_without_broadcast(spark, tmp_path, dispatch):
    state = snapshot_state(spark, str(tmp_path / "state"))
    archive_df = create_df(
        spark, SNAPSHOT_ARCHIVE, [{"item_code": "A", "snapshot_date": GOOD_DAY}]
    )
    job = roll_back(archive_df, GOOD_DAY, state, dispatch(1), SMALL_ATTRIBUTE_MAP)
    payloads_df = job.documents().selectExpr("identifier", "action", payload_json_sql())
    joined_df = payloads_df.join(job.responses(), "identifier")
    assert collect_multiset(joined_df, "identifier", "action", "status_code") == {
        ("A", "restore", 204): 2
    }
    assert "Broadcast" not in physical_plan(joined_df)


def test_repair_avoids_reshuffling_payloads_and_current_rows(
    spark, tmp_path, dispatch, only_shuffles
):
    sources = make_sources(spark, tmp_path / "sources", {"A": {"title70": "Lamp"}})
    catalog = CatalogTable(spark, str(tmp_path / "catalog"))
    catalog.save(create_df(spark, PIM_PRODUCT, [{"identifier": "A", "enabled": True}]))
    result_df = repair_catalog(sources, catalog, dispatch(1), SMALL_ATTRIBUTE_MAP)
    plan = physical_plan(result_df)
    assert plan.count("Bucketed: true") == 2
    assert not re.search(r"hashpartitioning\(identifier#\d+, phase", plan)
    assert collect_multiset(result_df, "phase", "status_code", "repaired") == {
        ("values", 204, True): 1
    }


def test_merge_preserves_missing_and_null_values_of_other_products(spark, tmp_path):
    edge_cases = [
        None,
        [],
        [None, dict.fromkeys(["code", "data", "unit"]), {"code": "UPC", "data": ""}],
    ]
    rows = [
        {"identifier": str(v), "enabled": True, "attribute_values": v}
        for v in edge_cases
    ]
    catalog = CatalogTable(spark, str(tmp_path))
    initial_version = catalog.save(create_df(spark, PIM_PRODUCT, rows))
    catalog.merge(create_df(spark, PIM_PRODUCT, rows[1:2]))
    assert sorted(catalog.read().collect()) == sorted(
        catalog.read(initial_version).collect()
    )
