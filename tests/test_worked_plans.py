"""Test plans against hand-computed results, covering ties, nulls and duplicates."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from nightshelf.cli import get_available_plans
from tests.awkward_tables import write_tables
from tests.logs import make_response, at
from tests.support import collect_multiset

PRODUCT_TABLES = ("erp_item", "erp_item_warehouse", "web_general", "web_product_info")


def item(code, **values):
    return {"item_code": code, "warehouse_code": "000", **values}


def make_priced_item(code, price, **values):
    return item(
        code, standard_unit_price=None if price is None else Decimal(price), **values
    )


@pytest.fixture
def plan(spark, tmp_path_factory):
    """Return a function that runs a plan on the given tables; product tables default to `today`."""

    def run_plan(name, today=(), **tables):
        rows_by_table = dict.fromkeys(PRODUCT_TABLES, list(today)) | tables
        return get_available_plans()[name](
            spark, write_tables(tmp_path_factory.mktemp(name), rows_by_table)
        )

    return run_plan


def assert_rows(result_df, *expected):
    assert collect_multiset(result_df) == Counter(expected)


EDITS = {
    "last_snapshot": [
        item("blanked"),
        item("edited", title150="old", keywords="k", inactive_item="N"),
        item("reordered", accessories="x|y"),
        item("touched", date_updated=datetime(2025, 1, 1)),
        item("touched", title70="of an older row"),
        item("removed", title70="r"),
    ],
    "today": [
        item("blanked", title70=""),
        make_priced_item("edited", "0.5", title150="Old ", keywords="nan"),
        item("reordered", accessories="y,x,x,"),
        item("touched", date_updated=datetime(2025, 1, 2)),
        item("added", title70="a"),
    ],
}


def test_column_changes(plan):
    timestamps = [f"2025-01-0{day} 00:00:00.000000" for day in (1, 2)]
    assert_rows(
        plan("column_changes", **EDITS),
        ("blanked", "title70", None, "", True),
        ("edited", "title150", "old", "Old ", True),
        ("edited", "keywords", "k", "nan", True),
        ("edited", "inactive_item", "N", None, True),
        ("edited", "standard_unit_price", None, "0.50", True),
        ("reordered", "accessories", "x|y", "y,x,x,", True),
        ("touched", "date_updated", *timestamps, False),
    )


def test_patch_values(plan):
    assert_rows(
        plan("patch_values", **EDITS),
        ("edited", "Title150", "changed", "old", "Old "),
        ("edited", "google_description", "changed", "old", "Old "),
        ("edited", "Keywords", "cleared", "k", None),
        ("edited", "SalePrice", "set", None, "0.50"),
        ("reordered", "Accessories", "changed", "x|y", "y,x,x,"),
    )


def test_needless_resends(plan):
    assert_rows(
        plan("needless_resends", **EDITS),
        ("blanked", 1, False, False, True),
        ("edited", 4, True, False, False),
        ("reordered", 1, True, True, False),
        ("touched", 1, False, False, True),
    )


def test_change_summary_reports_deleted_products_under_the_key_column(plan):
    summary_df = plan(
        "change_summary", EDITS["today"][3:], last_snapshot=EDITS["last_snapshot"]
    )
    assert_rows(summary_df.filter("stop"), ("item_code", 5, 1, 0, 4, 0.8, True))


def test_renamed_items(plan):
    old_titles = {"one": None, "twin 1": "t", "twin 2": "t", "split": "s", "other": "x"}
    new_titles = {"uno": None, "twin": "t", "b": "s", "B": "s", "another": "X"}
    previous, current = (
        [item(code, title70=t) for code, t in titles.items()]
        for titles in (old_titles, new_titles)
    )
    assert_rows(
        plan("renamed_items", current, last_snapshot=previous * 2),
        ("one", "uno", 1, True),
        ("twin 1", "twin", 1, False),
        ("twin 2", "twin", 1, False),
        ("split", "B", 2, False),
    )


def test_association_changes(plan):
    previous = [
        item("A", accessories="x|y", main_units="z"),
        item("gone", related_products="x|x"),
    ]
    current = [
        item("A", accessories="y,,x,x", main_units=" z"),
        item("new", related_products="A"),
    ]
    assert_rows(
        plan("association_changes", current, last_snapshot=previous),
        ("A", "mainUnit", "z", "removed", "update"),
        ("A", "mainUnit", " z", "added", "update"),
        ("gone", "related", "x", "removed", "delete"),
        ("new", "related", "A", "added", "insert"),
    )


def test_price_changes_by_line(plan):
    price_pairs = [(10, 30), (8, 4), (0, 5), (7, 7), (None, 1)]
    previous, current = (
        [make_priced_item(str(n), pair[day]) for n, pair in enumerate(price_pairs)]
        for day in (0, 1)
    )
    previous.append(make_priced_item("moved", 3, product_line="was"))
    current.append(make_priced_item("moved", None, product_line="is"))
    assert_rows(
        plan("price_changes_by_line", current, last_snapshot=previous),
        (None, "SalePrice", 2, 1, 1, 0, Decimal(21), 1.75),
        ("is", "SalePrice", 0, 0, 0, 1, Decimal(0), None),
    )


def test_diff_disagreements(plan):
    old_titles = [
        ("same", "s"),
        ("copies", "c"),
        ("gone", "g"),
        ("twice", "t"),
        ("twice", "u"),
    ]
    new_titles = [
        ("same", "s"),
        ("copies", "s"),
        ("twice", "t"),
        ("twin 1", None),
        ("twin 2", None),
    ]
    previous, current = (
        [item(code, title70=title) for code, title in titles]
        for titles in (old_titles, new_titles)
    )
    assert_rows(
        plan(
            "diff_disagreements",
            [*current, item("seen by both", title70="b")],
            last_snapshot=previous,
        ),
        ("copies", "stale", "update", "previous"),
        ("gone", "removed_resent", "delete", "previous"),
        ("twice", "extra", None, "previous"),
        ("twin 1", "missed", "insert", None),
        ("twin 2", "missed", "insert", None),
    )


def test_one_way_associations(plan):
    rows = [
        item("A", accessories="B|C|C|A|unknown|b", related_products="B"),
        item("B"),
        item("B", main_units="A"),
        item("C", accessories="A"),
    ]
    assert_rows(
        plan("one_way_associations", web_product_info=rows),
        ("A", "accessory", "C", "mainUnit"),
        ("A", "related", "B", "related"),
        ("C", "accessory", "A", "mainUnit"),
    )


def test_dangling_associations(plan):
    current = [
        item("a", accessories="old|old||B|unstocked"),
        item("B", accessories="old, A|É"),
    ]
    items = [*current, item("unstocked ")]
    previous = [item("old"), item("unstocked")]
    assert_rows(
        plan("dangling_associations", current, erp_item=items, last_snapshot=previous),
        ("accessory", "old", 2, "B", "removed"),
        ("accessory", "unstocked", 1, "a", "left_out"),
        ("accessory", " A", 1, "B", "mistyped"),
        ("accessory", "É", 1, "B", "unknown"),
    )


def test_duplicate_item_groups(plan):
    items = [
        item("b", udf_upc="1" * 12 + " "),
        item("C", udf_gtin14="00" + "1" * 12),
        item("C ", udf_upc="2" * 12),
        item("d", udf_upc="2" * 12),
        item("alone", udf_upc="3" * 12, udf_gtin14="00" + "3" * 12),
        *(item(code, udf_upc="0" * 12, udf_gtin14="123") for code in "yz"),
    ]
    assert_rows(
        plan("duplicate_item_groups", erp_item=items),
        *((code, "C", 3) for code in "bCd"),
    )


def test_rejections_by_vendor(plan):
    vendors = {"a": "2", "a ": "1 ", "B": "1", "C": None, "D": ""}
    statuses = [
        ("a", 422),
        ("B", 300),
        ("B", 299),
        ("C", 204),
        ("D", None),
        ("a ", 422),
    ]
    responses = [
        make_response(i, 0, *status)
        for i, status in enumerate([*statuses, (None, 422)])
    ]
    items = [item(code, primary_vendor_no=vendor) for code, vendor in vendors.items()]
    assert_rows(
        plan(
            "rejections_by_vendor",
            erp_item=items,
            pim_response=responses + responses[:1],
        ),
        ("1", 3, 2, 2 / 3, 2, 2, "B"),
        (None, 1, 0, 0.0, 1, 0, None),
    )


def test_phase_order_audit(plan):
    responses = [
        make_response(1, 5, "tied", 204),
        make_response(2, 5, "tied", 204, phase="associations"),
        make_response(3, 1, "early", 204),
        make_response(4, 2, "early", None, phase="associations"),
        make_response(5, 3, "early", 422),
        make_response(6, 1, "split", 204),
        make_response(7, 2, "split", 204, run=2, phase="associations"),
        make_response(8, 1, None, 204),
        make_response(9, 1, "other phase", 204, phase="Values"),
    ]
    assert_rows(
        plan("phase_order_audit", pim_response=responses * 2),
        (1, "early", "out_of_order", 2, 1, at(3), at(2)),
        (1, "split", "no_associations", 1, 0, at(1), None),
        (2, "split", "no_values", 0, 1, None, at(2)),
    )


def test_attribute_completeness(plan):
    items = [
        item("A", product_line="L", udf_isjet="N"),
        item("B", product_line="L", udf_isjet="y", title70="nan", inactive_item="N"),
        item("C", udf_isjet="Y"),
        item("inactive", product_line="M", title70="t", inactive_item="Y"),
    ]
    fill_rates = collect_multiset(plan("attribute_completeness", items))
    assert fill_rates.total() == 3 * 72
    assert {
        row
        for row in fill_rates
        if row[2] == "OnJet" or row[:3:2] == ("all", "Title70")
    } == {
        ("line", "L", "OnJet", 2, 1, 0.5),
        ("line", None, "OnJet", 1, 1, 1.0),
        ("all", None, "OnJet", 3, 2, 2 / 3),
        ("all", None, "Title70", 3, 0, 0.0),
    }


def test_reinserted_or_reverted_product_gets_a_new_version_number(plan):
    title_histories = {"same": "aaa", "back": "aba", "returns": "a a"}
    archive_rows = [
        item(code, title70=title, snapshot_date=date(2025, 3, day))
        for code, titles in title_histories.items()
        for day, title in zip((1, 3, 5), titles)
        if title != " "
    ]
    versions_df = plan("snapshot_as_of", snapshot_archive=archive_rows * 2)
    assert_rows(
        versions_df.selectExpr(
            "item_code", "day(as_of)", "version_no", "day(valid_to)"
        ),
        *(("same", day, 1, None) for day in (2, 4, 7)),
        *(("back", 2, 1, 3), ("back", 4, 2, 5), ("back", 7, 3, None)),
        *(("returns", 2, 1, 3), ("returns", 7, 2, None)),
    )
