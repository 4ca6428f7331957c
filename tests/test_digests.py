from dataclasses import replace
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from nightshelf.functions.digests import content_digest
from nightshelf.operators.diff import diff_by_content, diff_by_key
from nightshelf.operators.snapshot import current_rows
from nightshelf.sinks.history import SnapshotHistory
from nightshelf.streaming.products import ItemSync
from tests.support import collect_multiset, create_df, make_sources

# Two synthetic Latin-1 titles. Neither is valid UTF-8.
ACUTE = "string(X'436166E9')"
GRAVE = "string(X'436166E8')"
TEXTS = [None, "null", "", "a", "aa", "aaa", "0", "{1}a", "}", ", ", "é"]
# Both instants are 01:30 in the test time zone because of the DST overlap.
DST_OVERLAP_TIMESTAMPS = [
    datetime(2024, 11, 3, hour, 30, tzinfo=UTC) for hour in (5, 6)
]


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", TEXTS),
        ("binary", [None, b"", b"\xe8", b"\xe9", b"\xef\xbf\xbd", b"\xe8\xe9"]),
        ("decimal(12,2)", [None, *map(Decimal, ("0", "-1", "1", "1.01", "11"))]),
        ("double", [None, 0.0, 0.1 + 0.2, 0.3, float("nan"), float("inf")]),
        ("timestamp", [None, *DST_OVERLAP_TIMESTAMPS]),
        (
            "array<string>",
            [None, [], [None], [None, None], [""], ["", ""], ["{0}"], ["a"]],
        ),
        (
            "array<array<int>>",
            [None, [], [[]], [None], [[None]], [[1], [2]], [[1, 2]], [[12]]],
        ),
        ("struct<x: string, y: int>", [None, {}, {"x": ""}, {"y": 0}, {"x": "0"}]),
        (
            "map<string, int>",
            [None, {}, {"": None}, {"a": 1}, {"a": 1, "b": 2}, {"a": 2, "b": 1}],
        ),
    ],
)
def test_distinct_rows_have_distinct_digests(spark, kind, values):
    df = create_df(
        spark, f"a {kind}, element {kind}", list(product(values, repeat=2)) * 2
    )
    digests = collect_multiset(df.selectExpr(f"hex({content_digest(df.schema)})"))
    assert list(digests.values()) == [2] * len(values) ** 2


def test_equal_values_have_same_digest_regardless_of_representation(spark):
    df = spark.sql(
        "VALUES (0D, map('a', 1, 'b', 2)), (double('-0.0'), map('b', 2, 'a', 1))"
    )
    assert (
        len(collect_multiset(df.selectExpr(f"hex({content_digest(df.schema)})"))) == 1
    )


def test_content_diff_and_history_detect_byte_change_in_invalid_utf8(spark, tmp_path):
    old_df, new_df = (
        spark.sql(f"SELECT 'K' AS item_code, {title} AS title")
        for title in (ACUTE, GRAVE)
    )
    changes_df = diff_by_content(new_df, old_df).selectExpr("taken_from", "hex(title)")
    assert list(collect_multiset(changes_df)) == [("current", "436166E8")]

    history = SnapshotHistory(spark, str(tmp_path), old_df.schema.toNullable())
    history.start(old_df, date(2025, 1, 1))
    history.merge(diff_by_key(new_df, old_df), date(2025, 1, 2))
    versions_df = history.read().selectExpr("hex(title)", "valid_to")
    assert set(collect_multiset(versions_df)) == {
        ("436166E9", date(2025, 1, 2)),
        ("436166E8", None),
    }


def test_byte_change_in_invalid_utf8_is_written_to_outbox(spark, tmp_path):
    sources = make_sources(spark, tmp_path / "tables", {"edited": {}, "same": {}})
    title_expr = F.expr(f"IF(item_code = 'edited', {GRAVE}, {ACUTE})")
    content_df = sources.web_product_info.withColumn("title70", title_expr)
    current_sources = replace(sources, web_product_info=content_df)
    previous_df = current_rows(sources).withColumn("title70", F.expr(ACUTE))
    sources.erp_item.write.parquet(str(tmp_path / "inbox"))
    job = ItemSync(spark, str(tmp_path / "job"), current_sources, previous_df)
    job.start(job.read_inbox(str(tmp_path / "inbox"))).awaitTermination()
    assert list(collect_multiset(job.result(), "identifier", "change_type")) == [
        ("edited", "update")
    ]
