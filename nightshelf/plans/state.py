"""Plans that persist the snapshot as a baseline, a versioned table or an SCD Type 2 history."""

from collections.abc import Iterable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from nightshelf.jobs.nightly import seed_state
from nightshelf.jobs.state import SnapshotState, snapshot_state
from nightshelf.model.schemas import KEY
from nightshelf.operators.columns import aggregate, pack_columns_as_json, join_null_safe
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.diff import build_change_set, diff_by_key, upserts
from nightshelf.operators.nights import list_snapshot_dates, get_snapshot_for_date
from nightshelf.operators.snapshot import current_rows
from nightshelf.plans.extracts import SHOWN_COLUMNS
from nightshelf.plans.inputs import RUN_DATE, read_sources_and_last_snapshot
from nightshelf.sinks.history import VALIDITY, SnapshotHistory
from nightshelf.sources.tables import read_sources, read_table
from nightshelf.storage.scratch import WorkingTable, new_folder

REPORTING_DAYS = (date(2025, 2, 26), date(2025, 3, 2), date(2025, 3, 4), RUN_DATE)


def snapshot_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seed the state from today's snapshot; return totals and pending change counts per brand."""
    sources = read_sources(spark, tables_dir)
    state_df = seed_state(sources, new_folder(spark, "state")).read()
    totals = aggregate(
        state_df,
        ["product_line"],
        state_rows="count(*)",
        products=f"count(DISTINCT {KEY})",
        titled_rows="count(title150)",
        price_total="sum(standard_unit_price)",
    )
    changes = diff_by_key(current_rows(sources), preferred_rows(state_df))
    pending = aggregate(changes, ["product_line"], pending_changes="count(*)")
    return join_null_safe(totals, pending, ["product_line"], "left").fillna(
        0, ["pending_changes"]
    )


def snapshot_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the last snapshot, then today's changes; return the rows of each committed version.

    A third version is staged but not committed, simulating a crash, and is invisible to readers.
    """
    sources, previous = read_sources_and_last_snapshot(spark, tables_dir)
    state = snapshot_state(spark, new_folder(spark, "state"))
    version = state.commit(state.stage_base(preferred_rows(previous)))
    changes = WorkingTable(
        build_change_set(state.pair_with(current_rows(sources), version)), "changes"
    )
    state.commit(state.stage_applied(changes.rows, version))
    state.stage(upserts(changes.rows).drop("change_type"))
    changes.drop()
    return _list_versions(snapshot_state(spark, state.path))


def snapshot_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the archived snapshots as incremental versions and read every version back."""
    archive = read_table(spark, tables_dir, "snapshot_archive")
    state = snapshot_state(spark, new_folder(spark, "state"))
    first_date, *later_dates = list_snapshot_dates(archive) or [RUN_DATE]
    version = state.commit(
        state.stage_base(preferred_rows(get_snapshot_for_date(archive, first_date)))
    )
    for snapshot_date in later_dates:
        pairs = state.pair_with(
            preferred_rows(get_snapshot_for_date(archive, snapshot_date)), version
        )
        version = state.commit(
            state.stage_applied(build_change_set(pairs), version), version
        )
    return _list_versions(state)


def _list_versions(state: SnapshotState) -> DataFrame:
    versions = state.versions()
    version_dfs = (
        state.read(version).selectExpr(
            f"{version} AS version",
            KEY,
            f"{version == versions[-1]} AS is_latest",
            "standard_unit_price",
            "udf_gsa_temp_price",
            "title150",
            "date_updated",
        )
        for version in versions
    )
    return reduce(DataFrame.unionByName, version_dfs)


def snapshot_history(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Seed a history from the last snapshot and merge today's changes twice to simulate a retry."""
    sources, previous = read_sources_and_last_snapshot(spark, tables_dir)
    previous_date = run_date - timedelta(1)
    history = SnapshotHistory(spark, new_folder(spark, "history"))
    history.start(preferred_rows(previous), previous_date)
    changes = WorkingTable(
        diff_by_key(current_rows(sources), history.as_of(previous_date)), "changes"
    )
    history.merge(changes.rows, run_date)
    history.merge(changes.rows, run_date)
    changes.drop()
    return history.read().select(
        KEY, *VALIDITY.names, "inactive_item", "standard_unit_price", "title150"
    )


def snapshot_as_of(
    spark: SparkSession, tables_dir: str, days: Iterable[date] = REPORTING_DAYS
) -> DataFrame:
    """Merge the archived snapshots into a history and return the catalog as of each given day."""
    archive = read_table(spark, tables_dir, "snapshot_archive")
    history = SnapshotHistory(spark, new_folder(spark, "history"))
    for snapshot_date in list_snapshot_dates(archive):
        history.record(
            get_snapshot_for_date(archive, snapshot_date),
            snapshot_date,
            choose=preferred_rows,
        )
    top_level_columns = [
        "as_of",
        KEY,
        "version_no",
        "valid_from",
        "valid_to",
        *SHOWN_COLUMNS[1:],
    ]
    return pack_columns_as_json(
        history.versions_on(days).drop("closed_by"), top_level_columns
    )
