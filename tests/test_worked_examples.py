"""Test reports and audits against hand-computed results, covering ties, nulls and duplicates."""

from collections import Counter
from decimal import Decimal

from nightshelf.model import schemas
from nightshelf.operators import alerts, audits, failures, nights, profiles, responses
from nightshelf.operators.changes import ClearingLimit, change_summary
from nightshelf.operators.diff import pair_rows
from tests.logs import make_response, at, make_duplicated_log
from tests.support import collect_multiset, create_df


def test_run_summary(spark):
    log_df = make_duplicated_log(
        spark,
        make_response(1, 5, "tied", 204),
        make_response(2, 5, "tied", 300),
        make_response(4, 3, "late", 422),
        make_response(3, 4, "late", 299),
        make_response(5, 9, "lost", None),
        make_response(6, 1, None, 422),
        make_response(7, 2, None, 204, run=2),
    )
    assert sorted(collect_multiset(responses.summarize_runs(log_df))) == [
        (1, "values", 6, 4, 1, 3, 1, 1, 1, 2, at(1), at(9)),
        (2, "values", 1, 1, 1, 0, 0, 0, 0, 0, at(2), at(2)),
    ]


def test_open_failures(spark):
    log_df = make_duplicated_log(
        spark,
        make_response(1, 5, "again", 422),
        make_response(2, 5, "again", 204),
        make_response(3, 5, "again", 199),
        make_response(4, 8, "again", None, run=2, message="timeout"),
        make_response(5, 1, "never", 500),
        make_response(7, 1, "fixed", 422),
        make_response(6, 2, "fixed", 200),
        make_response(8, 9, None, 422),
    )
    assert sorted(collect_multiset(failures.open_failures(log_df)).elements()) == [
        ("again", "values", 2, None, "timeout", 2, 2, at(5), at(5)),
        ("never", "values", 1, 500, None, 1, 1, at(1), None),
    ]


def test_rejection_episodes(spark):
    log_df = make_duplicated_log(
        spark,
        make_response(1, 0.2, "A", 422),
        make_response(2, 30, "A", None),
        make_response(3, 90.1, "A", 422, run=2),
        make_response(4, 90.1, "A", 204, run=2),
        make_response(5, 90.1, "A", 300, run=2),
        make_response(6, 0, None, 422),
    )
    assert sorted(
        collect_multiset(failures.find_rejection_episodes(log_df)).elements()
    ) == [
        ("A", "values", 1, at(0.2), 2, 2, at(90.1), 89),
        ("A", "values", 2, at(90.1), 1, 1, None, None),
    ]


def test_rejection_causes(spark):
    length_error = '{"property": "values", "attribute": "Title", "message": "too long"}'
    log_df = make_duplicated_log(
        spark,
        make_response(1, 1, "A", 422, errors_json=f"[{length_error}, {length_error}]"),
        make_response(2, 2, None, 422, run=2, errors_json=f"[{length_error}]"),
        make_response(3, 3, "A", 204, errors_json=f"[{length_error}]"),
        make_response(4, 4, "A", 422, errors_json=f"[{length_error}", message="own"),
        make_response(5, 5, "B", 422, errors_json="[]", message="own"),
        make_response(
            6,
            6,
            "A",
            422,
            errors_json='[{"property":1.10,"attribute":null,"message":1e3}]',
        ),
        make_response(
            7, 7, "A", 422, errors_json='[{"property": 7, "message": {"a": [true]}}]'
        ),
    )
    assert collect_multiset(
        responses.count_rejection_causes(log_df).drop("phase")
    ) == Counter(
        [
            ("values", "Title", "too long", 3, 2, 1, 2, at(2)),
            (None, None, "own", 2, 2, 2, 1, at(5)),
            ("1.1", None, "1000.0", 1, 1, 1, 1, at(6)),
            ("7", None, '{"a":[true]}', 1, 1, 1, 1, at(7)),
        ]
    )


def test_rejected_values(spark):
    errors = '[{"attribute": "UPC", "message": "b"}, {"attribute": "UPC", "message": "a"}, {}]'
    item_codes = ("edited", "unchanged", "gone", "unknown", "fixed")
    log_df = make_duplicated_log(
        spark,
        *(
            make_response(i, 0, code, 422, errors_json=errors)
            for i, code in enumerate(item_codes)
        ),
        make_response(5, 0, "fixed", 204),
        make_response(6, -9 * 86_400, "edited", 422, run=0, errors_json=errors),
        make_response(
            7, 0, "edited", 422, run=2, errors_json='[{"attribute": "Colour"}]'
        ),
    )
    run_date = at(-1).date()
    latest_date = at(86_400).date()
    rows = [(code, run_date, "1") for code in item_codes if code != "unknown"]
    rows += [("edited", latest_date, "3"), ("edited", latest_date, "2")]
    rows += [("unchanged", latest_date, "1"), ("unknown", latest_date, "1")]
    archive_rows = [
        dict(zip(("item_code", "snapshot_date", "udf_upc"), row)) for row in rows
    ]
    result_df = nights.get_rejected_values(
        log_df, create_df(spark, schemas.SNAPSHOT_ARCHIVE, archive_rows)
    )
    assert sorted(collect_multiset(result_df).elements()) == [
        (1, "edited", "UPC", "a", run_date, "1", "2", "edited"),
        (1, "gone", "UPC", "a", run_date, "1", None, "gone"),
        (1, "unchanged", "UPC", "a", run_date, "1", "1", "unchanged"),
        (1, "unknown", "UPC", "a", run_date, None, "1", "unknown"),
        (2, "edited", "Colour", None, run_date, None, None, "unchanged"),
    ]


def test_alert_tickets(spark):
    # Mock ticket service responses: (receipt ID, run ID, offset in seconds, ticket ID).
    calls = [(1, 2, 0, None), (2, 3, 0, "A"), (3, 3, 1, "A"), (7, 5, 0, "E")]
    calls += [(4, 4, 0, None), (6, 4, 1, "B"), (5, 4, 1, "C")]
    receipts = [
        (
            receipt_id,
            run_id,
            "validation",
            200,
            ticket_id and '{"data":[{"id":"%s"}]}' % ticket_id,
            at(seconds),
        )
        for receipt_id, run_id, seconds, ticket_id in calls * 2
    ]
    alert_rows = [(run_id, "validation", 9) for run_id in (1, 2, 3, 4)]
    reconciled_df = alerts.reconcile_tickets(
        create_df(spark, "run_id long, kind string, item_count long", alert_rows),
        create_df(spark, schemas.TICKET_RECEIPT, receipts),
    )
    assert sorted(collect_multiset(reconciled_df.drop("kind")).elements()) == [
        (1, "no_ticket", 9, 0, 0, None),
        (2, "no_ticket", 9, 1, 0, None),
        (3, "ticketed", 9, 2, 1, "A"),
        (4, "duplicated", 9, 3, 2, "C"),
        (5, "no_alert", None, 1, 1, "E"),
    ]


def test_change_summary(spark):
    schema = "item_code string, half string, most int, empty int"
    previous = [
        ("A", "x", 1, None),
        ("B", "x", 1, None),
        ("C", None, 1, None),
        ("gone", "x", 1, 1),
    ]
    current = [("A", None, None, None), ("B", "", None, None), ("C", "x", 1, None)]
    current.append(("new", "x", 1, 1))
    pairs_df = pair_rows(
        create_df(spark, schema, current), create_df(spark, schema, previous)
    )
    assert sorted(
        collect_multiset(change_summary(pairs_df, ClearingLimit(share=0.5, products=1)))
    ) == [
        ("empty", 0, 0, 0, 0, None, False),
        ("half", 2, 1, 1, 1, 0.5, False),
        ("most", 3, 0, 0, 2, 2 / 3, True),
    ]
    assert (
        change_summary(pairs_df, ClearingLimit(share=0.5, products=3))
        .filter("stop")
        .isEmpty()
    )


def test_price_conflicts(spark):
    def make_item(code, price, cost, **extra_fields):
        prices = {"standard_unit_price": price and Decimal(price)}
        prices["standard_unit_cost"] = Decimal(cost)
        return {"item_code": code, **prices, **extra_fields}

    items = [
        make_item("equal", "5", "5"),
        make_item("unpriced", None, "5"),
        make_item("inactive", "1", "5", inactive_item="Y "),
        make_item("twice ", "4.99", "5", udf_map_price=Decimal(6)),
    ]
    result_df = audits.find_price_conflicts(create_df(spark, schemas.ERP_ITEM, items))
    assert sorted(
        collect_multiset(result_df, "item_code", "conflict", "shortfall").elements()
    ) == [
        ("twice", "price_below_advertised_minimum", Decimal("1.01")),
        ("twice", "price_below_cost", Decimal("0.01")),
    ]


def test_barcode_audit(spark):
    expected = {
        "036000291452 ": None,
        "036000291453": "wrong_check_digit",
        "0" * 12: "placeholder",
    }
    expected |= {"36000291452": "malformed", "nan": None, "": None, None: None}
    items_df = create_df(
        spark,
        schemas.ERP_ITEM,
        [{"item_code": "A", "udf_upc": upc} for upc in expected],
    )
    actual = collect_multiset(
        audits.find_invalid_barcodes(items_df), "barcode", "problem"
    )
    assert actual == Counter(pair for pair in expected.items() if pair[1])


def codes(spark, *item_codes):
    return create_df(spark, "item_code string", [(code,) for code in item_codes])


def test_excluded_items(spark):
    primary_vendors = [
        ("fine ", "V"),
        ("no vendor", None),
        ("blank", " "),
        ("far", "V"),
        ("far", "V"),
    ]
    items = [
        {"item_code": code, "primary_vendor_no": vendor}
        for code, vendor in primary_vendors
    ]
    item_vendors = [("fine", "V "), ("blank", "V"), ("blank ", "V"), ("blank", "W")]
    item_warehouses = [
        ("fine", "000 "),
        ("no vendor", "000"),
        ("blank", "000"),
        ("far", "001"),
    ]
    result_df = audits.find_excluded_items(
        create_df(spark, schemas.ERP_ITEM, items),
        create_df(spark, "item_code string, vendor_no string", item_vendors),
        create_df(
            spark,
            schemas.ERP_ITEM_WAREHOUSE,
            [
                {"item_code": code, "warehouse_code": warehouse}
                for code, warehouse in item_warehouses
            ],
        ),
    )
    assert collect_multiset(result_df) == {
        ("blank", None, "", False, True, 2): 1,
        ("far", None, "V", True, True, 0): 2,
    }


def test_content_gaps(spark):
    result_df = audits.find_content_gaps(
        items=codes(spark, "FULL ", "SLIP", "SLIP ", "HALF", "É"),
        general=codes(spark, "FULL", "FULL", " slip ", "HALF", "é"),
        info=codes(spark, "FULL", "SLIP", "é"),
        google=codes(spark, "HALF", "SLIP "),
    )
    assert sorted(collect_multiset(result_df).elements()) == [
        ("HALF", "no_info", True, False),
        ("SLIP", "no_general", False, True),
        ("É", "neither", False, False),
    ]


def test_orphan_rows(spark):
    tables = {
        "one": codes(spark, "AB", "ab ", "ab ", "gone"),
        "other": codes(spark, "gone"),
    }
    assert sorted(
        collect_multiset(
            audits.find_orphan_rows(codes(spark, "AB ", "Ab", "Ab"), tables)
        ).elements()
    ) == [
        ("one", "ab ", 2, "AB"),
        ("one", "gone", 1, None),
        ("other", "gone", 1, None),
    ]


def test_duplicate_keys(spark):
    rows = [
        ("single", "x", 1),
        *[("copies", None, 1)] * 3,
        ("empty", None, 1),
        ("empty", "", 1),
    ]
    rows += [("both", "x", 1), ("both", "x", 1), ("both", "X", 2)]
    result_df = audits.repeated_keys(
        create_df(spark, "code string, title string, size int", rows), "code"
    )
    assert sorted(collect_multiset(result_df).elements()) == [
        ("both", 3, 2, "size,title"),
        ("copies", 3, 1, ""),
        ("empty", 2, 2, "title"),
    ]


def test_category_roots(spark):
    expected = [
        ("twice", "A > B > C", "A", 2),
        ("twice", "A", "A", 2),
        ("other", "A >B", "A", 2),
        ("tight", "A>B", "A>B", 1),
        ("rootless", " > A", "", 2),
        ("empty", "", "", 2),
        ("unset", None, None, 1),
    ]
    rows = [
        {"item_code": code, "google_product_category": path}
        for code, path, *_ in expected
    ]
    result_df = profiles.extract_category_roots(
        create_df(spark, schemas.WEB_GOOGLE, rows * 2)
    )
    assert collect_multiset(result_df) == Counter(expected)
