import re
from datetime import datetime

import pytest

from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.diff import (
    apply_changes,
    diff_by_content,
    diff_by_key,
    with_content_digest,
)
from nightshelf.operators.snapshot import current_rows
from nightshelf.plans.inputs import read_sources_and_last_snapshot
from nightshelf.storage.scratch import materialize
from tests.support import collect_multiset, create_df, physical_plan

SCHEMA = "item_code string, title string"
PREVIOUS = {
    "same": "a",
    "null": None,
    "edited": "b1",
    "gone": "f",
    "was": "e",
    "collides": "g",
}
CURRENT = {
    "same": "a",
    "null": None,
    "edited": "b2",
    "new": "c",
    "twin1": "d",
    "twin2": "d",
    "now": "e",
    "collides": "a",
}


@pytest.fixture
def days(spark):
    return [
        create_df(spark, SCHEMA, list(snapshot.items()))
        for snapshot in (CURRENT, PREVIOUS)
    ]


def test_diff_by_key_detects_all_changes(days):
    assert sorted(collect_multiset(diff_by_key(*days)).elements()) == [
        ("delete", "gone", "f"),
        ("delete", "was", "e"),
        ("insert", "new", "c"),
        ("insert", "now", "e"),
        ("insert", "twin1", "d"),
        ("insert", "twin2", "d"),
        ("update", "collides", "a"),
        ("update", "edited", "b2"),
    ]


def test_diff_by_content_misses_duplicates_and_renames_and_returns_stale_values(days):
    assert sorted(collect_multiset(diff_by_content(*days)).elements()) == [
        ("current", "edited", "b2"),
        ("current", "new", "c"),
        ("previous", "collides", "g"),
        ("previous", "gone", "f"),
    ]


@pytest.mark.parametrize("diff", [diff_by_key, diff_by_content])
def test_diff_detects_value_moved_to_adjacent_column(spark, diff):
    schema = "item_code string, a string, b string"
    current_df, previous_df = (
        create_df(spark, schema, [r]) for r in [("K", "x", None), ("K", None, "x")]
    )
    assert diff(current_df, previous_df).count() == 1
    assert diff(current_df, current_df).count() == 0


@pytest.mark.parametrize("diff", [diff_by_key, diff_by_content])
def test_diff_aligns_columns_by_name_to_current_schema(spark, diff):
    previous_df = create_df(
        spark, "old int, a int, item_code string", [(9, 1, "K"), (9, 2, "L")]
    )
    current_df = create_df(
        spark, "item_code string, a long, added int", [("K", 1, None), ("L", 2, 5)]
    )
    assert list(
        collect_multiset(diff(current_df, previous_df), "item_code", "a", "added")
    ) == [("L", 2, 5)]


def test_diff_by_key_compares_only_selected_columns(spark):
    schema = "item_code string, a int, b int"
    previous_df = create_df(spark, schema, [("K", 1, 1), ("L", 1, 1)])
    current_df = create_df(spark, schema, [("K", 1, 2), ("L", 2, 1)])
    assert list(
        collect_multiset(diff_by_key(current_df, previous_df, compare=["a"]))
    ) == [("update", "L", 2, 1)]


def test_apply_changes_reproduces_current_snapshot_and_is_idempotent(days):
    current_df, previous_df = days
    changes_df = diff_by_key(current_df, previous_df)
    updated_df = apply_changes(previous_df, changes_df)
    assert (
        collect_multiset(updated_df)
        == collect_multiset(apply_changes(updated_df, changes_df))
        == collect_multiset(current_df)
    )


def test_long_text_columns_are_shuffled_once_per_snapshot(
    spark, sample_dir, only_shuffles
):
    sources, previous_df = read_sources_and_last_snapshot(spark, sample_dir)
    plan = physical_plan(
        diff_by_key(current_rows(sources), preferred_rows(previous_df))
    )
    # One shuffle per table, plus one each after the vendor and brand joins, whose rows are narrow.
    assert plan.count("Exchange hashpartitioning") == 8 + 2


def test_diff_by_content_partitions_and_sorts_only_by_digest_and_key(
    days, only_shuffles
):
    plan = physical_plan(diff_by_content(*days))
    assert set(re.findall(r"hashpartitioning\((\w+)#\d+, 8", plan)) == {
        "_digest",
        "item_code",
    }
    assert set(re.findall(r"Sort \[(\w+)", plan)) == {"_digest", "item_code"}
    # All rows are shuffled once by digest, then the few remaining rows by item code.
    assert (plan.count("Exchange"), plan.count("SortAggregate")) == (2, 0)


def test_stored_digests_give_same_result_and_shuffle_only_changed_rows(days):
    current_df, previous_df = (
        materialize(with_content_digest(df, df.schema), "day") for df in days
    )
    changes_df = diff_by_content(current_df, previous_df)
    assert (
        collect_multiset(changes_df)
        == collect_multiset(diff_by_content(current_df, days[1]))
        == collect_multiset(diff_by_content(*days))
    )
    assert set(re.findall(r"hashpartitioning\((\w+)#", physical_plan(changes_df))) == {
        "item_code"
    }


def test_stored_digest_is_reused_unless_schema_differs(spark, days):
    current_df = materialize(with_content_digest(days[0], days[0].schema), "day")
    assert diff_by_content(
        current_df, current_df.replace("c", "edited behind the digest")
    ).isEmpty()
    wider_df = days[0].selectExpr("*", "1 AS retired")
    assert diff_by_content(
        current_df, with_content_digest(wider_df, wider_df.schema)
    ).isEmpty()


def test_diff_by_content_detects_microsecond_change(spark):
    schema = "item_code string, seen timestamp_ntz"
    snapshots = (
        create_df(spark, schema, [("K", datetime(2025, 3, 9, 2, 30, 0, n))])
        for n in (1, 2)
    )
    assert diff_by_content(*snapshots).count() == 1
