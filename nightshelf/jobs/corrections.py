"""Corrections that the nightly sync cannot make: drift repair, rollback and attribute backfill.

Each job persists its documents, sends them and reports failures before updating any table. Its run
ID must be unique within the output directory. Rerunning a job with the same ID resumes it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.status import accepted
from nightshelf.jobs.journal import Journal
from nightshelf.jobs.state import SnapshotState
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.model.phases import ASSOCIATIONS, PHASES, VALUES
from nightshelf.operators import patches
from nightshelf.operators.alerts import DEFAULT_ROUTES, AlertRoute, create_run_date_df
from nightshelf.operators.columns import aggregate, melt
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.diff import build_change_set
from nightshelf.operators.documents import payload_json_sql
from nightshelf.operators.nights import list_snapshot_dates, get_snapshot_for_date
from nightshelf.operators.skew import with_shuffle_join_hint
from nightshelf.operators.snapshot import current_rows
from nightshelf.sinks.catalog import CatalogTable
from nightshelf.sinks.outputs import Outputs
from nightshelf.sinks.publish import RequestLimits, get_product_outcomes, publish_phase
from nightshelf.sources.tables import Sources
from nightshelf.storage.bucketed import materialize_bucketed
from nightshelf.storage.scratch import materialize, working_tables
from nightshelf.transports.delivery import Transport

# Predicates that select the documents with data to send in each phase.
_PHASE_FILTERS = {
    VALUES: "enabled IS NOT NULL OR `values` IS NOT NULL",
    ASSOCIATIONS: "associations IS NOT NULL",
}


@dataclass(frozen=True)
class Dispatch:
    """Settings for sending a correction and storing its documents, responses and alerts."""

    output_dir: str
    transport: Transport
    run_id: int
    run_date: date = field(default_factory=date.today)
    limits: RequestLimits = RequestLimits()
    routes: Mapping[str, AlertRoute] = field(default_factory=DEFAULT_ROUTES.copy)


class CorrectionRun:
    """A resumable run of a correction job, with access to its stored outputs."""

    def __init__(self, spark: SparkSession, job: str, config: Dispatch) -> None:
        self.outputs = Outputs(spark, config.output_dir)
        self.run_id = config.run_id
        self._dispatch = config
        self._journal = Journal(spark, self.outputs.path("journal", self.run_id))
        self._attempt = self._journal.begin_attempt(job)

    def step(self, name: str, action: Callable[[], Any]) -> Any:
        """Run `action` unless the step is already complete, and return its recorded JSON result."""
        if not self._journal.is_done(name):
            with working_tables():
                self._journal.record(
                    name, {"attempt": self._attempt, "result": action()}
                )
        return self._journal.facts(name)["result"]

    def publish(
        self,
        documents: DataFrame,
        phases: Sequence[str] = PHASES,
        is_outdated: Callable[[], bool] = lambda: False,
    ) -> None:
        """Persist the documents, send them phase by phase, and report failures."""

        def send_phase(phase: str) -> None:
            if is_outdated():
                raise RuntimeError(
                    f"a later run has committed, so run {self.run_id} is outdated"
                )
            phase_df = self.outputs.documents(self.run_id).filter(_PHASE_FILTERS[phase])
            transport = self._dispatch.transport
            limits = self._dispatch.limits
            publish_phase(
                phase_df,
                phase,
                transport,
                self.outputs,
                self.run_id,
                limits,
                self._attempt,
            )

        def report_failures() -> None:
            run_date_df = create_run_date_df(
                self.outputs.spark, self.run_id, self._dispatch.run_date
            )
            self.outputs.report_failures(
                self.responses(), run_date_df, self._dispatch.routes
            )

        self.step(
            "record_documents",
            lambda: self.outputs.record_documents(documents, self.run_id),
        )
        for phase in phases:
            self.step(f"send_{phase}", partial(send_phase, phase))
        self.step("report", report_failures)

    def documents(self) -> DataFrame:
        """Return this run's stored documents, with a shuffle join hint to prevent a broadcast."""
        return with_shuffle_join_hint(self.outputs.documents(self.run_id))

    def responses(self) -> DataFrame:
        """Return this run's stored responses."""
        return self.outputs.responses(self.run_id)

    def exchanges(self) -> DataFrame:
        """Return the `payload` and `status_code` for each `identifier` and `phase` sent.

        Payloads are partitioned by `identifier` only, so later joins on that key avoid a reshuffle.
        """
        payload_exprs = {
            p: f"IF({_PHASE_FILTERS[p]}, {payload_json_sql(p)}, NULL)" for p in PHASES
        }
        sent_df = melt(
            self.documents(), ["identifier"], payload_exprs, "phase", "payload"
        )
        collect_expr = "collect_list(struct(phase, status_code))"
        responses_df = aggregate(self.responses(), ["identifier"], answers=collect_expr)
        status_expr = (
            "explode(filter(answers, a -> a.phase = phase).status_code) AS status_code"
        )
        return sent_df.join(responses_df, "identifier").selectExpr(
            *sent_df.columns, status_expr
        )


def repair_catalog(
    sources: Sources,
    catalog: CatalogTable,
    config: Dispatch,
    attribute_map: AttributeMap = DEFAULT_MAP,
) -> DataFrame:
    """Publish corrections where the catalog has drifted from the sources, including stale values.

    Updates accepted by the PIM are merged into the catalog. Products and attributes found only in
    the catalog are preserved. Returns the `exchanges` with a `repaired` flag from a post-merge diff.
    """
    job = CorrectionRun(sources.spark, "repair", config)
    base_version = job.step("begin", catalog.latest_version)
    current_df = materialize_bucketed(
        current_rows(sources), attribute_map.key_column, "current-rows"
    )

    def find_repairs(version: int) -> DataFrame:
        return patches.find_required_repairs(
            current_df, catalog.read(version), attribute_map
        )

    def merge_accepted() -> int:
        outcomes = get_product_outcomes(job.responses())
        accepted_df = patches.accepted_parts(job.documents(), outcomes, attribute_map)
        return catalog.merge(materialize(accepted_df, "accepted-parts"))

    documents = patches.build_repair_documents(
        current_df, find_repairs(base_version), attribute_map
    )
    job.publish(documents, is_outdated=lambda: catalog.latest_version() != base_version)
    remaining_repairs = find_repairs(job.step("merge", merge_accepted))
    needs_repair = f"IF(phase = '{VALUES}', needs_values, needs_associations)"
    exchanges = job.exchanges()
    return exchanges.join(remaining_repairs, "identifier", "left").selectExpr(
        *exchanges.columns, f"{needs_repair} IS NOT TRUE AS repaired"
    )


def roll_back(
    archive: DataFrame,
    target_date: date,
    state: SnapshotState,
    config: Dispatch,
    attribute_map: AttributeMap = DEFAULT_MAP,
) -> CorrectionRun | None:
    """Restore the PIM and the state to the latest archived snapshot on or before `target_date`.

    Values set since the snapshot are cleared, and products added since are disabled. Failed
    products keep their state row, so the next rollback retries them. The pre-rollback state version
    remains readable. Returns None if no such snapshot exists.
    """
    snapshot_dates = [day for day in list_snapshot_dates(archive) if day <= target_date]
    if not snapshot_dates:
        return None
    job = CorrectionRun(state.spark, "rollback", config)
    base_version = job.step("begin", state.latest_version)
    diff_df = state.pair_with(
        preferred_rows(get_snapshot_for_date(archive, snapshot_dates[-1])), base_version
    )
    staging_dir = job.step(
        "compare", lambda: state.stage(diff_df.filter("change_type <> 'unchanged'"))
    )
    changed_df = state.spark.read.schema(diff_df.schema).parquet(staging_dir)

    documents = patches.build_rollback_documents(changed_df, attribute_map)
    job.publish(documents, is_outdated=lambda: state.latest_version() != base_version)
    failed_keys = (
        job.responses()
        .filter(f"NOT {accepted()}")
        .selectExpr(f"identifier AS {state.key}")
    )
    applied_changes = build_change_set(changed_df).join(
        failed_keys, state.key, "left_anti"
    )
    state_dirs = job.step(
        "write_state", lambda: state.stage_applied(applied_changes, base_version)
    )
    job.step("commit", lambda: state.commit(state_dirs, base_version))
    return job


def backfill_attributes(
    state: SnapshotState, old_map: AttributeMap, new_map: AttributeMap, config: Dispatch
) -> CorrectionRun:
    """Publish the attributes that `new_map` adds, changes or drops for every product in the state.

    The rows are unchanged, so the nightly sync would never send these. The state is not modified.
    """
    version = state.latest_version()
    documents = patches.build_backfill_documents(
        state.products(version), old_map, new_map
    )
    job = CorrectionRun(state.spark, "backfill", config)
    base_version = job.step("begin", lambda: version)
    job.publish(
        documents, [VALUES], is_outdated=lambda: state.latest_version() != base_version
    )
    return job
