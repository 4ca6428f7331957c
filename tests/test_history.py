from collections import Counter
from datetime import date, timedelta
from itertools import groupby, product

import pytest

from nightshelf.model.schemas import INT, TEXT, schema_of
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.sinks import history as history_module
from nightshelf.sinks.history import SnapshotHistory
from nightshelf.storage import sieve
from nightshelf.storage.scratch import WorkingTable
from tests.support import collect_multiset, collect_dict, create_df, physical_plan

SCHEMA = schema_of(item_code=TEXT, price=INT)
DAYS = [date(2025, 1, 1) + timedelta(offset) for offset in range(3)]
PRICES = {f"P{i}": 0 for i in range(60)}
ABSENT = "absent"


@pytest.fixture
def history(spark, tmp_path):
    return SnapshotHistory(spark, str(tmp_path), SCHEMA)


def record(history, prices, day):
    rows = [(code, price) for code, price in prices.items() if price != ABSENT]
    history.record(create_df(history.table.spark, SCHEMA, rows), day)


def reference_versions(code, prices):
    changes = [
        next(group) for _, group in groupby(zip(prices, DAYS), key=lambda pair: pair[0])
    ]
    for (price, start), (next_price, end) in zip(changes, [*changes[1:], (None, None)]):
        if price != ABSENT:
            yield code, price, start, end, end and (
                "delete" if next_price == ABSENT else "update"
            )


def test_all_sequences_of_four_runs_over_three_days_match_reference(history):
    sequences = {
        str(prices): prices for prices in product([ABSENT, None, 1, 2], repeat=4)
    }
    runs = list(enumerate(sorted([*DAYS, DAYS[1]])))
    for run_index, day in runs + runs[2:]:
        record(
            history,
            {code: prices[run_index] for code, prices in sequences.items()},
            day,
        )
    assert history.table.versions() == [1, 2, 3, 4]
    assert collect_multiset(history.read()) == Counter(
        version
        for code, (first, _, second, third) in sequences.items()
        for version in reference_versions(code, [first, second, third])
    )


def test_small_update_does_not_shuffle_or_rewrite_history(
    history, only_shuffles, monkeypatch
):
    plans = []

    def working_table_spy(df, label):
        plans.append(physical_plan(df))
        return WorkingTable(df, label)

    monkeypatch.setattr(history_module, "WorkingTable", working_table_spy)
    record(history, PRICES, DAYS[0])
    files_before = set(history.read().inputFiles())
    record(history, PRICES | {"P1": 5}, DAYS[1])
    assert [plan.count("Exchange") for plan in plans] == [1]

    added_df = history.table.read_folders(
        sorted(files_before ^ set(history.read().inputFiles()))
    )
    assert collect_multiset(added_df, "item_code", "price") == {
        ("P1", 0): 1,
        ("P1", 5): 1,
    }
    assert not any("part=" in path for path in history.as_of(DAYS[1]).inputFiles())
    assert collect_dict(history.as_of(DAYS[0]), "item_code", "price") == PRICES
    assert history.table.unused_folders(keep_versions=1) == []


def test_unbucketed_open_versions_are_bucketed_on_next_change(spark, history):
    closed_row = ("A", 1, DAYS[0], DAYS[1], "update")
    open_row = ("A", 2, DAYS[1], None, None)
    stored_df = create_df(spark, history.table.schema, [closed_row, open_row])
    with_partition_df = stored_df.selectExpr(
        "*", "coalesce(string(valid_to), 'open') AS part"
    )
    history.table.commit(
        list(history.table.stage_parts(with_partition_df, "part").values())
    )
    record(history, {"A": 2, "B": 3}, DAYS[2])
    assert collect_multiset(history.read()) == Counter(
        [closed_row, open_row, ("B", 3, DAYS[2], None, None)]
    )


@pytest.mark.parametrize("is_crowded", [False, True])
def test_unchanged_products_are_filtered_before_deduplication(
    spark, history, monkeypatch, is_crowded
):
    input_counts = []

    def deduplicate_spy(df):
        input_counts.append(df.count())
        return preferred_rows(df)

    if is_crowded:
        monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    record(history, PRICES | {"gone": 1}, DAYS[0])
    new_prices = PRICES | {"P1": None, "new": 1}
    duplicates = [("P2", -1), ("P3", 1), ("P4", 0)]
    history.record(
        create_df(spark, SCHEMA, [*new_prices.items(), *duplicates]),
        DAYS[1],
        deduplicate_spy,
    )
    assert input_counts[0] > 6 if is_crowded else input_counts == [6]
    assert collect_multiset(
        history.versions_on([DAYS[1]]), "item_code", "price", "version_no"
    ) == Counter(
        (code, price, 1 + (code in ("P1", "P2")))
        for code, price in (new_prices | {"P2": -1}).items()
    )
    assert collect_dict(history.as_of(DAYS[0]), "item_code", "price") == PRICES | {
        "gone": 1
    }
