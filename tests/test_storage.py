import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from nightshelf.model.schemas import INT, TEXT, schema_of
from nightshelf.operators.diff import diff_by_key
from nightshelf.session import run_concurrently
from nightshelf.sinks.history import SnapshotHistory
from nightshelf.storage import scratch
from nightshelf.storage.versioned import VersionedTable
from tests.support import collect_multiset, collect_dict, create_df

SCHEMA = schema_of(item_code=TEXT, price=INT)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), SCHEMA)


def prices(df):
    return collect_dict(df, "item_code", "price")


def test_table_without_commits_is_empty(table):
    assert (table.versions(), table.read().count(), table.read().schema) == (
        [],
        0,
        SCHEMA,
    )
    with pytest.raises(LookupError):
        table.read(1)


def test_rows_are_visible_only_after_commit_and_old_versions_remain_readable(
    spark, table
):
    table.save(create_df(spark, SCHEMA, [("A", 1)]))
    earlier_df = table.read()
    staged_dir = table.stage(create_df(spark, SCHEMA, [("A", 2)]))
    assert prices(table.read()) == {"A": 1}
    assert table.commit([staged_dir]) == 2
    assert prices(table.read()) == {"A": 2}
    assert prices(table.read(1)) == prices(earlier_df) == {"A": 1}


def test_commit_is_idempotent_and_rejects_conflicting_writes(spark, table):
    staged_dir, conflicting_dir = (
        table.stage(create_df(spark, SCHEMA, [("A", price)])) for price in (1, 2)
    )
    assert (
        table.commit([staged_dir], based_on=0)
        == table.commit([staged_dir], based_on=0)
        == 1
    )
    with pytest.raises(RuntimeError, match="another writer"):
        table.commit([conflicting_dir], based_on=0)
    assert prices(table.read()) == {"A": 1}


def test_finds_latest_version_after_each_commit(table):
    assert [(table.commit([]), table.latest_version()) for _ in range(18)] == [
        (version, version) for version in range(1, 19)
    ]


def test_folder_is_unused_only_if_no_retained_version_references_its_contents(
    spark, table
):
    df = create_df(spark, SCHEMA, [("A", 1)])
    first_dir = table.stage(df)
    uncommitted_dir = table.stage(df)
    (shared_partition,) = table.stage_parts(
        df.selectExpr("*", "'old' AS part"), "part"
    ).values()
    table.commit([first_dir, shared_partition])
    table.commit([shared_partition])
    assert table.unused_folders(keep_versions=2) == [uncommitted_dir]
    assert table.unused_folders(keep_versions=1) == sorted([first_dir, uncommitted_dir])


def test_data_with_old_schema_is_read_with_declared_schema(spark, table):
    table.save(create_df(spark, "retired int, item_code string", [(5, "A")]))
    assert list(collect_multiset(table.read())) == [("A", None)]


def test_copied_folder_is_an_independent_table(spark, table, tmp_path):
    table.save(create_df(spark, SCHEMA, [("A", 1)]))
    table_copy = VersionedTable(
        spark, str(shutil.copytree(table.path, tmp_path / "copy")), SCHEMA
    )
    assert prices(table_copy.read()) == {"A": 1}
    assert all("/copy/" in path for path in table_copy.read().inputFiles())


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=id
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_tables_use_configured_checkpoint_dir():
    path = scratch.new_folder(fake_session("yarn", "hdfs:///shared/"), "edges")
    assert path.startswith("hdfs:///shared/nightshelf/edges-")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(fake_session("yarn", None))


def test_history_returns_snapshot_as_of_each_date(spark, tmp_path):
    prices_by_day = {
        date(2025, 1, 1): {"A": 1, "B": 1, "C": 1},
        date(2025, 1, 3): {"A": 1, "B": None, "D": 4},
        date(2025, 1, 4): {"A": 1, "B": 3, "C": 1},
    }
    snapshots = {
        day: create_df(spark, SCHEMA, list(rows.items()))
        for day, rows in prices_by_day.items()
    }
    first_day, second_day, third_day = prices_by_day
    history = SnapshotHistory(spark, str(tmp_path), SCHEMA)
    history.start(snapshots[first_day], first_day)
    merges = [(first_day, second_day), (second_day, third_day)]
    for previous_day, day in merges + merges:
        history.merge(diff_by_key(snapshots[day], snapshots[previous_day]), day)

    assert {day: prices(history.as_of(day)) for day in prices_by_day} == prices_by_day
    assert prices(history.as_of(date(2025, 1, 2))) == prices_by_day[first_day]
    assert history.read().count() == 7
    reinserted_df = history.read().filter("item_code = 'C'")
    assert set(
        collect_multiset(reinserted_df, "valid_from", "valid_to", "closed_by")
    ) == {
        (first_day, second_day, "delete"),
        (third_day, None, None),
    }


def test_second_change_on_same_day_overwrites_first(spark, tmp_path):
    yesterday = date(2025, 1, 1)
    today = date(2025, 1, 2)
    states = [
        {"twice": 1, "back": 1, "returns": 1, "leaves": 1, "once": 1},
        {"twice": 2, "back": 2, "leaves": 2, "once": 2, "brief": 2},
        {"twice": 3, "back": 1, "returns": 3, "once": 2},
    ]
    initial_snapshot, *later_snapshots = (
        create_df(spark, SCHEMA, list(state.items())) for state in states
    )
    history = SnapshotHistory(spark, str(tmp_path), SCHEMA)
    history.start(initial_snapshot, yesterday)
    for snapshot in later_snapshots:
        history.merge(diff_by_key(snapshot, history.as_of(today)), today)
    assert sorted(collect_multiset(history.read()).elements()) == [
        ("back", 1, yesterday, None, None),
        ("leaves", 1, yesterday, today, "delete"),
        ("once", 1, yesterday, today, "update"),
        ("once", 2, today, None, None),
        ("returns", 1, yesterday, today, "update"),
        ("returns", 3, today, None, None),
        ("twice", 1, yesterday, today, "update"),
        ("twice", 3, today, None, None),
    ]


def test_scope_drops_only_its_own_scratch_tables_even_on_failure(spark):
    def write_scratch_table():
        files = scratch.materialize(spark.range(1), "test").inputFiles()
        return Path(files[0].removeprefix("file:"))

    unscoped_path, scoped_paths = write_scratch_table(), []
    with pytest.raises(KeyError), scratch.working_tables():
        scoped_paths += [
            write_scratch_table(),
            *run_concurrently(spark, write_scratch_table),
        ]
        raise KeyError
    assert [path.exists() for path in (unscoped_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]
