from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.types import DoubleType

from nightshelf.functions import json_text, product, sql, status, text, times
from nightshelf.model import schemas
from tests.support import create_df


@pytest.fixture
def check(spark):
    def assert_evaluates_to(expression, expected, data_type=schemas.TEXT):
        df = create_df(
            spark, schemas.schema_of(x=data_type), [(value,) for value in expected]
        )
        actual = [row[0] for row in df.selectExpr(expression).collect()]
        assert dict(zip(expected, actual)) == expected

    return assert_evaluates_to


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${java.version}", "a\nb", "\\%", None]
)
def test_literal_round_trips_value(check, value):
    check(sql.literal(value), {"any": value})


def test_quoted_escapes_special_characters_in_column_name(spark):
    df = spark.range(1).toDF("a`b.c-unit")
    assert df.selectExpr(sql.quoted("a`b.c-unit")).first()[0] == 0


def test_lookup(check):
    mapping = {"a": "1", "b": "1", "c": None, "d": "2"}
    check(sql.lookup("x", mapping), {**mapping, "e": None, None: None})


def test_enabled_unless_inactive_flag_matches_exactly(check):
    check(product.enabled_flag("x"), {"Y": False, "N": True, "y": True, None: True})


def test_yes_no_to_boolean(check):
    check(
        product.yes_no_to_boolean("x"),
        {"Y": True, "N": False, "y": None, "": None, None: None},
    )


@pytest.mark.parametrize(
    ("has_item_pages", "price_list_link"),
    [
        ("true", "base/K?s"),
        ("false", "http://a/pricelist?s"),
        ("NULL", "http://a/pricelist?s"),
    ],
)
def test_product_link(check, has_item_pages, price_list_link):
    link = product.product_link("x", has_item_pages, "'K'", base="base/", suffix="?s")
    check(
        link,
        {None: None, "": None, "a/p": "http://a/p?s", "a/pricelist": price_list_link},
    )


def test_category_root(check):
    check(
        product.category_root("x"),
        {"A > B > C": "A", "A>B": "A>B", " > A": "", None: None},
    )


def test_split_list_keeps_all_tokens_and_link_targets_drop_empties_and_duplicates(
    check,
):
    check(
        product.split_list("x"),
        {"A| B,,A|": ["A", " B", "", "A", ""], "nan": [], None: []},
    )
    check(product.parse_link_targets("x"), {"A| B,,A|": ["A", " B"], "": [], "|": []})


def test_check_digit(check):
    check(
        product.check_digit("x", 12),
        {"036000291452": 2, "012345678905": 5, "n/a": None},
    )
    check(product.check_digit("x", 14), {"10012345678902": 2})


def test_blank_to_null(check):
    check(
        text.blank_to_null("x"),
        {"": None, "nan": None, "NaN": "NaN", " ": " ", "0": "0"},
    )
    check(text.blank_to_null("x", blanks=()), {"": "", "nan": "nan"})


@pytest.mark.parametrize(
    ("data_type", "expected"),
    [
        (
            schemas.AMOUNT,
            {Decimal("0.5"): "0.50", Decimal("1e7"): "10000000.00", None: None},
        ),
        (schemas.DATE, {date(1753, 1, 1): "1753-01-01"}),
        (schemas.TIME, {datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000000"}),
        (
            schemas.TIME,
            {datetime(2024, 1, 1, 0, 0, 0, 500000): "2024-01-01 00:00:00.500000"},
        ),
        (DoubleType(), {float("nan"): None, 1.5: "1.5"}),
    ],
)
def test_as_text(check, data_type, expected):
    check(text.as_text("x", data_type), expected, data_type)


def test_normalize_code_only_uppercases_ascii_and_trims_spaces(check):
    check(text.normalize_code("x"), {" ab-1 ": "AB-1", "é": "é", "\ta": "\tA"})


def test_is_digits(check):
    check(
        text.is_digits("x", 3), {"012": True, "12": False, "012\n": False, "١٢٣": False}
    )


def test_is_numerically_equal(check):
    almost_equal = "10.5" + "0" * 50 + "1"
    check(
        text.is_numerically_equal("x", "'10.50'"),
        {"010.5": True, almost_equal: False, "1.05e1": False},
    )
    check(
        text.is_numerically_equal("x", "'0.00'"),
        {"-0": True, "000": True, ".0": False, "0.": False},
    )
    check(
        text.is_numerically_equal("x", "'100.00'"),
        {"100": True, "1": False, "-100": False},
    )


def test_status_outcome(check):
    outcomes = {199: "rejected", 200: "accepted", 299: "accepted", 300: "rejected"}
    check(status.outcome("x"), {**outcomes, None: "unanswered"}, schemas.INT)


def test_seconds_between_truncates_and_ignores_session_time_zone(check):
    elapsed = times.seconds_between("TIMESTAMP_NTZ '2024-03-10 01:00:00.5'", "x")
    check(elapsed, {datetime(2024, 3, 10, 4): 3 * 3600 - 1}, schemas.TIME)


def test_is_single_json_value(check):
    # Synthetic responses, most of them deliberately malformed.
    valid = [' {"a": [1]} ', "[]", "3"]
    invalid = ['{"a": 1} x', '{"a": 1}]', "1,2", "1,2] x", '{"a":', "", None]
    check(
        json_text.is_single_json_value("x"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_first_record_id(check):
    # Synthetic ticket service responses.
    truncated = '{"data": [{"id": "A"'
    without_id = [
        '{"data": [{"id": 5}]}',
        '{"data": [{}, {"id": "B"}]}',
        truncated,
        None,
    ]
    with_id = {'{"data": [{"by": {"id": "no"}, "id": "\\u00e9"}]}': "é"}
    check(json_text.first_record_id("x"), dict.fromkeys(without_id) | with_id)


def test_first_record_id_is_not_affected_by_other_keys(check):
    # Synthetic ticket service responses.
    expected = {
        '{"data":[{"id":"TK-1"}],"k":1,"k":2}': "TK-1",
        '{"data":[{"k":1,"id":"TK-2","k":{"a":1,"a":2}}, 5],"flaw":"none"}': "TK-2",
        '{"data":["{\\"id\\":\\"TK-3\\"}"]}': None,
        '{"data":{"id":"TK-4"}}': None,
        """{"data":[{"id":"TK-5"}],'k':1}""": None,
        '{"data":[{"id":null}]}': None,
    }
    check(json_text.first_record_id("x"), expected)
