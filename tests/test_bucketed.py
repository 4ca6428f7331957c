import shutil
from pathlib import Path
from random import Random

import pytest

from nightshelf.jobs.state import SnapshotState
from nightshelf.model.schemas import INT, TEXT, schema_of
from nightshelf.storage import bucketed
from tests.support import collect_dict, create_df, physical_plan

SCHEMA = schema_of(item_code=TEXT, price=INT)
PRICES = {f"P{i}": 0 for i in range(60)}


def open_state(spark, path, buckets=None, layout=SCHEMA):
    return SnapshotState(spark, str(path), layout, "item_code", buckets)


@pytest.fixture
def state(spark, tmp_path):
    table = open_state(spark, tmp_path / "it's a state", buckets=6)
    table.commit(table.stage_base(create_df(spark, SCHEMA, list(PRICES.items()))))
    return table


def commit_prices(state, new_prices):
    """Commit new prices. A price of None deletes the product."""
    rows = [
        ("delete" if p is None else "update", code, p) for code, p in new_prices.items()
    ]
    changes_df = create_df(
        state.spark, "change_type string, item_code string, price int", rows
    )
    return state.commit(state.stage_applied(changes_df, state.latest_version()))


def prices(df):
    return collect_dict(df, "item_code", "price")


def test_all_versions_are_preserved_across_layer_appends_and_compaction(state):
    rng = Random(1)
    expected, layer_counts = {1: PRICES}, []
    for base_version, size in enumerate((9, 4, 2, 2, 1, 0, 12, 60), 1):
        codes = (f"P{i}" for i in rng.sample(range(50, 50 + max(20, size)), size))
        changes = {
            code: rng.choice([base_version, base_version, None]) for code in codes
        }
        merged = {
            code: p
            for code, p in (expected[base_version] | changes).items()
            if p is not None
        }
        expected[commit_prices(state, changes)] = merged
        layer_counts.append(len(state.layers()))
    assert {version: prices(state.read(version)) for version in expected} == expected
    assert layer_counts == [2, 3, 4, 3, 4, 4, 2, 1]
    assert state.layers()[0].rows == len(merged)


def test_small_change_writes_only_affected_buckets(state):
    before = set(state.read().inputFiles())
    commit_prices(state, {"P1": 5, "P2": None})
    after = set(state.read().inputFiles())
    assert (len(before), before < after, len(after - before) <= 2) == (6, True, True)
    assert state.unused_folders(keep_versions=1) == []


@pytest.mark.parametrize("partitions", [3, 6, 20])
def test_diff_does_not_shuffle_bucketed_side(
    state, only_shuffles, settings, partitions
):
    version = commit_prices(state, {"P1": 5})
    settings({"spark.sql.shuffle.partitions": str(partitions)})
    current_df = create_df(state.spark, SCHEMA, list(PRICES.items())).dropDuplicates(
        ["item_code"]
    )
    joined_df = state.pair_with(current_df, version)
    plan_above_scan, scan, _ = physical_plan(joined_df).partition("Bucketed: true")
    assert scan and "Exchange" not in plan_above_scan
    changed_df = joined_df.filter("change_type <> 'unchanged'")
    assert collect_dict(changed_df, "item_code", "previous.price") == {"P1": 5}


def test_unbucketed_version_is_bucketed_on_first_change(spark, tmp_path):
    state = open_state(spark, tmp_path)
    state.save(create_df(spark, SCHEMA, [("A", 2), ("A", 1), ("B", 1), ("C", 1)]))
    assert (state.layers(), state.read().count()) == ([], 4)
    commit_prices(state, {"B": 2, "C": None})
    assert prices(state.read()) == {"A": 1, "B": 2}
    assert [layer.rows for layer in state.layers()] == [2]


def test_bucket_count_is_preserved_unless_overridden(spark, state):
    for buckets, expected_bucket_counts in ((None, [6, 6]), (2, [2])):
        commit_prices(open_state(spark, state.path, buckets), {"P1": buckets})
        assert [layer.buckets for layer in state.layers()] == expected_bucket_counts
    assert prices(state.read()) == PRICES | {"P1": 2}


def test_bucket_count_increases_as_table_grows(spark, tmp_path, settings, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    state = open_state(spark, tmp_path)
    settings({"spark.sql.shuffle.partitions": str(cores + 3)})
    commit_prices(state, {"P1": 1})
    monkeypatch.setattr(bucketed, "_SMALLEST_BUCKET_BYTES", 10)
    commit_prices(state, PRICES)
    assert [layer.buckets for v in (1, 2) for layer in state.layers(v)] == [
        cores,
        cores + 3,
    ]
    assert prices(state.read()) == PRICES


def test_copied_state_supports_added_columns_and_leaks_no_tables(
    spark, state, tmp_path
):
    commit_prices(state, {"P1": 5})
    new_schema = schema_of(item_code=TEXT, added=TEXT, price=INT)
    df = open_state(
        spark, shutil.copytree(state.path, tmp_path / "copy"), layout=new_schema
    ).read()
    assert prices(df.filter("added IS NULL")) == PRICES | {"P1": 5}
    assert all("/copy/" in path for path in df.inputFiles())
    assert spark.catalog.listTables() == []


def test_insert_succeeds_after_deleting_all_products(state):
    empty_version = commit_prices(state, dict.fromkeys(PRICES))
    commit_prices(state, {"P1": 1})
    assert (prices(state.read(empty_version)), prices(state.read())) == ({}, {"P1": 1})


def test_key_filter_prunes_buckets_for_small_key_sets(spark):
    df = create_df(spark, SCHEMA, list(PRICES.items()))
    table = bucketed.materialize_bucketed(df, "item_code", "prices")
    file_by_key = collect_dict(
        table.selectExpr("*", "input_file_name() AS file"), "item_code", "file"
    )
    for pruned_file in set(file_by_key.values()) - {
        file_by_key["P0"],
        file_by_key["P9"],
    }:
        Path(pruned_file.removeprefix("file:")).write_bytes(b"")
    key_filter = bucketed.build_key_filter(
        df.filter("item_code IN ('P0', 'P9')"), "item_code"
    )
    assert prices(key_filter(table)) == {"P0": 0, "P9": 0}


def test_key_filter_falls_back_to_join_for_many_keys_or_invalid_utf8(
    spark, monkeypatch
):
    # The second item code is a synthetic Latin-1 value.
    df = spark.sql(
        "VALUES ('A', 1), (string(X'E9'), 2), ('B', 3), ('C', 4) t(item_code, price)"
    )
    table = bucketed.materialize_bucketed(df, "item_code", "prices")
    monkeypatch.setattr(bucketed, "MAX_NAMED_KEYS", 1)
    for expected in ([2], [3, 4], []):
        key_filter = bucketed.build_key_filter(
            df.filter(df.price.isin(expected)), "item_code"
        )
        assert sorted(row.price for row in key_filter(table).collect()) == expected
