"""Sandboxed simulations of the nightly sync job, including failure scenarios."""

from dataclasses import replace
from datetime import date, timedelta
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.sql import literal
from nightshelf.functions.status import accepted, rejected
from nightshelf.jobs import nightly
from nightshelf.jobs.policies import ContentSyncPolicy
from nightshelf.jobs.scope import Scope
from nightshelf.model.phases import VALUES
from nightshelf.model.schemas import KEY
from nightshelf.operators.changes import ClearingLimit, DeletionLimit
from nightshelf.operators.columns import aggregate, join_null_safe
from nightshelf.operators.diff import upserts
from nightshelf.operators.documents import attribute_count
from nightshelf.operators.nights import list_snapshot_dates, get_snapshot_for_date
from nightshelf.plans.inputs import RUN_DATE, clone_state, with_saved_price
from nightshelf.sinks.history import VALIDITY, SnapshotHistory
from nightshelf.sources.tables import Sources, read_sources, read_table
from nightshelf.storage.scratch import new_folder
from nightshelf.transports.delivery import Transport
from nightshelf.transports.stand_in import (
    accepting_pim,
    single_item_pim,
    stand_in_pim,
    with_outage,
)


class SyncSandbox:
    """Isolated state and output directories. By default the state points to `last_snapshot`."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        with_state: bool = True,
        sources: Sources | None = None,
    ) -> None:
        state_dir = (
            clone_state(spark, tables_dir).path
            if with_state
            else new_folder(spark, "state")
        )
        self._folders = (state_dir, new_folder(spark, "output"))
        self._sources = sources or read_sources(spark, tables_dir)

    def seed(self, snapshot: DataFrame) -> DataFrame:
        """Initialize a missing state from the deduplicated snapshot and return the stored rows."""
        return nightly.seed_state(snapshot, self._folders[0], by_key=True).read()

    def run(
        self, run_date: date, transport: Transport, **choices: Any
    ) -> nightly.SyncRun:
        """Run or resume the nightly job in this sandbox."""
        return nightly.run_sync(
            self._sources, *self._folders, run_date, transport, **choices
        )

    @staticmethod
    def with_saved_price(rows: DataFrame, run: nightly.SyncRun) -> DataFrame:
        """Add `in_state` and `state_price` for each `identifier` from the run's committed state."""
        return with_saved_price(rows, run.state.read(run.committed_version))


def run_sync(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the nightly job; return each change's outcome and resulting state."""
    run = SyncSandbox(spark, tables_dir).run(run_date, stand_in_pim)
    return SyncSandbox.with_saved_price(run.outcomes(), run)


def run_sync_by_content(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the job with `ContentSyncPolicy`; return each product sent and its status codes."""
    options = nightly.SyncOptions(policy=ContentSyncPolicy())
    run = SyncSandbox(spark, tables_dir).run(run_date, stand_in_pim, options=options)
    sent = run.documents().selectExpr(
        "identifier", "enabled", f"{attribute_count()} AS attributes"
    )
    outcomes = run.outcomes().join(sent, "identifier")
    return outcomes.selectExpr(
        "identifier",
        "taken_from",
        "enabled",
        "attributes AS attribute_count",
        "values_status",
        "associations_status",
        f"{rejected('values_status')} OR {rejected('associations_status')} AS reported",
        f"{run.state.read().count()}L AS state_rows",
    )


def run_sync_first_load(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run an initial full load of the catalog with no existing state; return counts per brand."""
    run = SyncSandbox(spark, tables_dir, with_state=False).run(run_date, stand_in_pim)
    brands = run.changes().selectExpr(f"{KEY} AS identifier", "product_line")
    sent_counts = aggregate(
        run.outcomes().join(brands, "identifier"),
        ["product_line"],
        sent="count(*)",
        values_rejected=f"count_if({rejected('values_status')})",
        associations_rejected=f"count_if({rejected('associations_status')})",
        accepted=f"count_if({accepted('values_status')} AND {accepted('associations_status')})",
    )
    state_counts = aggregate(run.state.read(), ["product_line"], state_rows="count(*)")
    return join_null_safe(sent_counts, state_counts, ["product_line"], "left").fillna(
        0, ["state_rows"]
    )


def run_sync_retry(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run three nightly syncs on the same sources, with no PIM rejections after the first.

    The second run retries only the failures from the first, and the third is a no-op.
    """
    sandbox = SyncSandbox(spark, tables_dir)
    run_dfs = []
    for day_offset, transport in enumerate(
        (stand_in_pim, accepting_pim, accepting_pim)
    ):
        run = sandbox.run(run_date + timedelta(day_offset), transport)
        counts = aggregate(
            run.outcomes(),
            [],
            **{
                f"{t}s": f"count_if(change_type = '{t}')"
                for t in ("insert", "update", "delete")
            },
            **{
                outcome: f"count_if(outcome = '{outcome}')"
                for outcome in ("accepted", "failed")
            },
        )
        row_count = run.state.read(run.committed_version).count()
        run_dfs.append(
            counts.selectExpr(
                f"{day_offset + 1} AS run_no", "*", f"{row_count}L AS state_rows"
            )
        )
    return reduce(DataFrame.unionByName, run_dfs)


def run_sync_restart(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interrupt the job after its values phase and again before its commit, then resume it.

    Returns each stored response with the `attempt` that produced it.
    """
    sandbox = SyncSandbox(spark, tables_dir)
    for last_step in (nightly.Step.SEND_VALUES, nightly.Step.WRITE_STATE):
        sandbox.run(run_date, stand_in_pim, stop_after=last_step)
    run = sandbox.run(run_date, stand_in_pim)
    responses = run.responses().select("identifier", "phase", "status_code", "attempt")
    return SyncSandbox.with_saved_price(responses, run)


def run_sync_outage(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Simulate an outage that fails every values request; show that all upserts stay pending."""
    transport = with_outage(stand_in_pim, during=VALUES, error="connection lost")
    run = SyncSandbox(spark, tables_dir).run(run_date, transport)
    errors = (
        run.responses().filter(f"phase = '{VALUES}'").select("identifier", "message")
    )
    report = run.outputs.error_report(run.run_id).selectExpr(
        "identifier", "true AS listed"
    )
    products = (
        upserts(run.outcomes())
        .join(errors, "identifier")
        .join(report, "identifier", "left")
        .selectExpr(
            "identifier",
            "change_type",
            "values_status",
            "message AS logged_error",
            "associations_status",
            "listed IS NOT NULL AS reported",
        )
    )
    return SyncSandbox.with_saved_price(products, run)


def run_sync_narrowed(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    product_type: str = "D",
) -> DataFrame:
    """Sync sellable items in two runs: active items of `product_type`, then all pending changes."""
    sandbox = SyncSandbox(spark, tables_dir)
    sellable_scope = Scope(sellable_only=True)
    scopes = (
        replace(sellable_scope, active_only=True, product_type=product_type),
        sellable_scope,
    )
    run_dfs = []
    for run_no, scope in enumerate(scopes, 1):
        options = nightly.SyncOptions(scope=scope)
        run = sandbox.run(run_date, stand_in_pim, options=options, run_id=run_no)
        outcomes = SyncSandbox.with_saved_price(run.outcomes(), run)
        run_dfs.append(outcomes.selectExpr(f"{run_no} AS run_no", "*"))
    return reduce(DataFrame.unionByName, run_dfs)


def run_sync_per_item(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the job with one request per product; return each failure's logged error and alert."""
    options = nightly.SyncOptions(per_item=True)
    run = SyncSandbox(spark, tables_dir).run(run_date, single_item_pim, options=options)
    outcomes = run.outcomes().select("identifier", "change_type", "outcome")
    outcomes_with_errors = outcomes.join(
        run.outputs.item_errors(run.run_id), "identifier", "left"
    )
    title, folder = run.outputs.alerts(run.run_id).select(
        "title", "folder"
    ).first() or (None, None)
    return SyncSandbox.with_saved_price(outcomes_with_errors, run).selectExpr(
        "*",
        f"IF(outcome = 'failed', {literal(title)}, NULL) AS alert_title",
        f"IF(outcome = 'failed', {literal(folder)}, NULL) AS alert_folder",
    )


def run_sync_guarded(
    spark: SparkSession, tables_dir: str, guard: ClearingLimit = ClearingLimit()
) -> DataFrame:
    """Sync the archived snapshots in order, aborting any run where too many values became null.

    The first snapshot is the baseline, so a single snapshot is compared with itself and yields no
    rows. After an aborted run, the next one continues from the last committed state.
    """
    archive = read_table(spark, tables_dir, "snapshot_archive")
    first_date, *later_dates = list_snapshot_dates(archive) or [RUN_DATE]
    base_dir = new_folder(spark, "sync")
    sync_dirs = (f"{base_dir}/state", f"{base_dir}/output")
    nightly.seed_state(
        get_snapshot_for_date(archive, first_date), sync_dirs[0], by_key=True
    )
    options = nightly.SyncOptions(guard=guard)
    run_dfs = []
    for run_date in later_dates or [first_date]:
        run = nightly.run_sync(
            get_snapshot_for_date(archive, run_date),
            *sync_dirs,
            run_date,
            stand_in_pim,
            options,
        )
        stopped_by = f"{literal(','.join(run.stopped_by) or None)} AS stopped_by"
        outcomes = SyncSandbox.with_saved_price(run.outcomes(), run)
        run_dfs.append(
            outcomes.selectExpr(f"DATE '{run_date}' AS run_date", "*", stopped_by)
        )
    return reduce(DataFrame.unionByName, run_dfs)


def run_sync_deletion_limit(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    mistyped_warehouse: str = "0",
    limit: DeletionLimit = DeletionLimit(),
) -> DataFrame:
    """Sync with a mistyped warehouse that triggers the deletion limit, then with the correct one.

    Returns each run's product counts by change type and outcome, and the resulting state size.
    """
    sandbox = SyncSandbox(spark, tables_dir)
    run_dfs = []
    for run_no, scope in enumerate((Scope(mistyped_warehouse), Scope()), 1):
        options = nightly.SyncOptions(scope=scope, deletion_limit=limit)
        run = sandbox.run(run_date, stand_in_pim, options=options, run_id=run_no)
        counts = aggregate(
            run.outcomes(), ["change_type", "outcome"], products="count(*)"
        )
        product_count = run.state.products(run.committed_version).count()
        run_dfs.append(
            counts.selectExpr(
                f"{run_no} AS run_no", "*", f"{product_count}L AS state_products"
            )
        )
    return reduce(DataFrame.unionByName, run_dfs)


def run_sync_history(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run two nightly syncs, with no PIM rejections in the second; return the version history.

    A version is valid from the date the PIM accepted it, so a rejected change appears a day later.
    """
    sandbox = SyncSandbox(spark, tables_dir, with_state=False)
    history = SnapshotHistory(spark, new_folder(spark, "history"))
    state_df = sandbox.seed(read_table(spark, tables_dir, "last_snapshot"))
    history.start(state_df, run_date - timedelta(1))
    for day_offset, transport in enumerate((stand_in_pim, accepting_pim)):
        sandbox.run(
            run_date + timedelta(day_offset), transport, history_dir=history.table.path
        )
    return history.read().select(
        KEY, *VALIDITY.names, "udf_upc", "standard_unit_price", "title150"
    )
