"""The nightly sync job: compare, record, publish, report and commit in resumable steps."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from enum import StrEnum
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.status import accepted
from nightshelf.jobs.journal import Journal
from nightshelf.jobs.policies import ByKey, ComparisonResult, SyncPolicy
from nightshelf.jobs.scope import Extract, Scope
from nightshelf.jobs.state import SnapshotState, snapshot_state
from nightshelf.model import phases
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.model.schemas import KEY
from nightshelf.operators.alerts import (
    DEFAULT_ROUTES,
    PER_ITEM,
    STOPPED,
    AlertRoute,
    create_run_date_df,
)
from nightshelf.operators.changes import (
    ClearingLimit,
    DeletionLimit,
    ChurnCounts,
    build_churn_summary,
)
from nightshelf.operators.documents import build_documents
from nightshelf.operators.skew import with_shuffle_join_hint
from nightshelf.sinks.history import SnapshotHistory
from nightshelf.sinks.outputs import Outputs
from nightshelf.sinks.publish import RequestLimits, get_product_outcomes, publish_phase
from nightshelf.sources.tables import Sources
from nightshelf.storage.scratch import working_tables
from nightshelf.transports.delivery import Transport

log = logging.getLogger(__name__)


class Step(StrEnum):
    """The steps of a run, in order. State changes become visible to readers only at `COMMIT`."""

    COMPARE = "compare"
    GUARD = "guard"
    RECORD_DOCUMENTS = "record_documents"
    SEND_VALUES = "send_values"
    SEND_ASSOCIATIONS = "send_associations"
    SEND_ITEMS = "send_items"
    REPORT = "report"
    WRITE_STATE = "write_state"
    COMMIT = "commit"


@dataclass(frozen=True)
class SyncOptions:
    """Sync configuration. A run must be resumed with the options it was started with.

    `per_item` sends each full document in its own request instead of in two bulk phases. With a
    `guard`, a run whose extract clears too many values in a column raises an alert and stops
    without sending or committing anything. `deletion_limit` does the same for deleted products.
    `state_buckets` overrides the number of state table buckets for a key-based sync.
    """

    policy: SyncPolicy = ByKey()
    attribute_map: AttributeMap = DEFAULT_MAP
    limits: RequestLimits = RequestLimits()
    routes: Mapping[str, AlertRoute] = field(default_factory=DEFAULT_ROUTES.copy)
    scope: Scope = Scope()
    per_item: bool = False
    guard: ClearingLimit | None = None
    deletion_limit: DeletionLimit | None = None
    state_buckets: int | None = None

    def __post_init__(self) -> None:
        if (self.guard or self.scope.holds_changes) and not isinstance(
            self.policy, ByKey
        ):
            raise ValueError("only a sync by key can be guarded or hold changes back")


def default_run_id(run_date: date) -> int:
    """Return the default id of a daily run: its date as yyyyMMdd."""
    return int(run_date.strftime("%Y%m%d"))


class SyncRun:
    """A single sync run, with its steps and the results they have persisted so far."""

    def __init__(
        self,
        state: SnapshotState,
        outputs: Outputs,
        run_id: int,
        run_date: date,
        options: SyncOptions = SyncOptions(),
    ) -> None:
        self.state = state
        self.outputs = outputs
        self.run_id = run_id
        self.run_date = run_date
        self._options = options
        self._journal = Journal(state.spark, outputs.path("journal", run_id))

    def advance(
        self, extract: Extract, transport: Transport, stop_after: Step | None = None
    ) -> None:
        """Run the steps that previous attempts have not completed."""
        attempt = self._journal.begin_attempt("sync")
        actions = {
            Step.COMPARE: lambda: self._compare(extract),
            Step.GUARD: self._guard,
            Step.RECORD_DOCUMENTS: self._record_documents,
            Step.SEND_VALUES: lambda: self._send(phases.VALUES, transport, attempt),
            Step.SEND_ASSOCIATIONS: lambda: self._send(
                phases.ASSOCIATIONS, transport, attempt
            ),
            Step.SEND_ITEMS: lambda: self._send(
                phases.WHOLE_DOCUMENT, transport, attempt
            ),
            Step.REPORT: self._report_items if self._options.per_item else self._report,
            Step.WRITE_STATE: self._write_state,
            Step.COMMIT: self._commit,
        }
        for step in Step:
            if self._is_needed(step) and not self._journal.is_done(step):
                log.info("run %d, attempt %d: %s", self.run_id, attempt, step)
                with working_tables():
                    self._journal.record(
                        step, {"attempt": attempt, **(actions[step]() or {})}
                    )
            if step is stop_after or self.stopped_by:
                return

    def record_history(self, history: SnapshotHistory) -> None:
        """Add this run's committed state to `history`, unless a later version superseded it."""
        latest_version = self.state.latest_version()
        if (
            self._journal.is_done(Step.COMMIT)
            and self.committed_version == latest_version
        ):
            with working_tables():
                history.record(self.state.products(latest_version), self.run_date)

    @property
    def stopped_by(self) -> list[str]:
        """The sorted columns that failed the guard, if any. The key means too many deletions."""
        guard_done = self._journal.is_done(Step.GUARD)
        return self._journal.facts(Step.GUARD)["stopped_by"] if guard_done else []

    @property
    def committed_version(self) -> int:
        """The state version at the end of the run."""
        if self.stopped_by:
            return self._comparison.based_on
        return self._journal.facts(Step.COMMIT)["version"]

    def changes(self) -> DataFrame:
        """Return the change set detected by this run."""
        return self._options.policy.changes(self.state, self._comparison)

    def turnover(self) -> ChurnCounts:
        """Return the previous product count and the numbers of added and deleted products."""
        return self._options.policy.turnover(self.state, self._comparison)

    def documents(self) -> DataFrame:
        """Return the recorded documents, hinted to avoid a broadcast; empty if nothing to send."""
        if self._has_documents:
            return with_shuffle_join_hint(self.outputs.documents(self.run_id))
        return build_documents(self._rows_to_send(), self._options.attribute_map)

    def responses(self) -> DataFrame:
        """Return the stored responses of both phases."""
        return self.outputs.responses(self.run_id)

    def outcomes(self) -> DataFrame:
        """Return each changed product with its two phase statuses and its `outcome`.

        The outcome is 'accepted' or 'failed' once sent, 'held' if the scope defers it, 'stopped'
        for all products of a stopped run, and otherwise 'not_sent'.
        """
        policy = self._options.policy
        changes = self.changes()
        outcomes = get_product_outcomes(self.responses())
        if self._options.scope.holds_changes and not self.stopped_by:
            held = policy.to_send(changes).join(self._rows_to_send(), KEY, "left_anti")
            held = held.selectExpr(f"{KEY} AS identifier", "'held' AS outcome")
            outcomes = outcomes.unionByName(held, allowMissingColumns=True)
        changed = changes.selectExpr(f"{KEY} AS identifier", policy.label)
        default_outcome = "stopped" if self.stopped_by else "not_sent"
        return changed.join(
            with_shuffle_join_hint(outcomes), "identifier", "left"
        ).fillna(default_outcome, ["outcome"])

    def _is_needed(self, step: Step) -> bool:
        match step:
            case Step.GUARD:
                return bool(self._options.guard or self._options.deletion_limit)
            case Step.RECORD_DOCUMENTS | Step.REPORT:
                return self._has_documents
            case Step.SEND_VALUES | Step.SEND_ASSOCIATIONS:
                return self._has_documents and not self._options.per_item
            case Step.SEND_ITEMS:
                return self._has_documents and self._options.per_item
        return True

    @property
    def _comparison(self) -> ComparisonResult:
        metadata = self._journal.facts(Step.COMPARE)
        return ComparisonResult(*(metadata[name] for name in ComparisonResult._fields))

    @property
    def _has_documents(self) -> bool:
        return self._journal.facts(Step.COMPARE)["has_documents"]

    def _rows_to_send(self, comparison: ComparisonResult | None = None) -> DataFrame:
        changes = self._options.policy.changes(
            self.state, comparison or self._comparison
        )
        return self._options.scope.released(self._options.policy.to_send(changes))

    def _compare(self, extract: Extract) -> dict[str, Any]:
        self._options.attribute_map.check_columns(self.state.schema.names)
        kwargs = {"for_summary": True} if self._options.guard else {}
        comparison = self._options.policy.compare(
            extract, self._options.scope, self.state, **kwargs
        )
        return {
            **comparison._asdict(),
            "has_documents": not self._rows_to_send(comparison).isEmpty(),
        }

    def _guard(self) -> dict[str, Any]:
        summaries = []
        if limit := self._options.deletion_limit:
            summaries.append(
                build_churn_summary(self.state.spark, self.turnover(), limit)
            )
        if limit := self._options.guard:
            summaries.append(
                self._options.policy.summary(self.state, self._comparison, limit)
            )
        summary = reduce(DataFrame.union, summaries)
        violations = self.outputs.write_change_summary(summary, self.run_id).filter(
            "stop"
        )
        columns = sorted(row.column_name for row in violations.collect())
        self._alert(STOPPED, len(columns), ", ".join(columns))
        return {"stopped_by": columns}

    def _record_documents(self) -> None:
        self.outputs.write_documents(
            self._rows_to_send(), self.run_id, self._options.attribute_map
        )
        if self._options.per_item:
            self.outputs.write_document_lines(self.run_id)

    def _send(self, phase: str, transport: Transport, attempt: int) -> None:
        if self.state.latest_version() != self._comparison.based_on:
            raise RuntimeError(
                f"a later run has committed, so run {self.run_id} would send outdated documents"
            )
        limits = self._options.limits
        if phase == phases.WHOLE_DOCUMENT:
            limits = replace(limits, batch_size=1)
        documents = self.outputs.documents(self.run_id)
        publish_phase(
            documents, phase, transport, self.outputs, self.run_id, limits, attempt
        )

    def _this_run(self) -> DataFrame:
        return create_run_date_df(self.state.spark, self.run_id, self.run_date)

    def _report(self) -> None:
        self.outputs.report_failures(
            self.responses(), self._this_run(), self._options.routes
        )
        self.outputs.write_empty_transport_errors(self.run_id)

    def _report_items(self) -> None:
        self.outputs.log_item_errors(self.run_id)
        self._alert(PER_ITEM, self.responses().filter(f"NOT {accepted()}").count())

    def _alert(self, kind: str, count: int, detail: str = "") -> None:
        if count:
            route = self._options.routes[kind]
            route = replace(route, description=f"{route.description} {detail}".rstrip())
            failure = self._this_run().selectExpr(
                "*", f"'{kind}' kind", f"{count}L item_count"
            )
            self.outputs.write_alerts(failure, {**self._options.routes, kind: route})

    def _write_state(self) -> dict[str, Any]:
        policy = self._options.policy
        return {
            "folders": policy.next_state(self.state, self._comparison, self.responses())
        }

    def _commit(self) -> dict[str, Any]:
        folders = self._journal.facts(Step.WRITE_STATE)["folders"]
        base_version = self._comparison.based_on
        return {
            "version": (
                base_version
                if folders is None
                else self.state.commit(folders, base_version)
            )
        }


def _get_spark_session(extract: Extract) -> SparkSession:
    return extract.spark if isinstance(extract, Sources) else extract.sparkSession


def run_sync(
    sources: Extract,
    state_dir: str,
    output_dir: str,
    run_date: date,
    transport: Transport,
    options: SyncOptions = SyncOptions(),
    *,
    run_id: int | None = None,
    stop_after: Step | None = None,
    history_dir: str | None = None,
) -> SyncRun:
    """Publish the changes since the committed state, report failures and save the new state.

    `sources` is either the source tables or a snapshot previously extracted from them.

    A missing state is treated as empty. Calling this again with the same directories and run id
    resumes the run from its stored snapshot and documents, and is a no-op for a finished run. A
    second sync on the same day therefore needs its own `run_id`. `stop_after` pauses the run after
    the given step, for example to review its documents.

    With `history_dir`, the committed state is also added to a `SnapshotHistory` for point-in-time
    queries of the PIM's contents. If a crash prevents that, a restart or the next run catches up.
    """
    run = SyncRun(
        snapshot_state(_get_spark_session(sources), state_dir, options.state_buckets),
        Outputs(_get_spark_session(sources), output_dir),
        default_run_id(run_date) if run_id is None else run_id,
        run_date,
        options,
    )
    run.advance(sources, transport, stop_after)
    if history_dir:
        run.record_history(SnapshotHistory(run.state.spark, history_dir))
    return run


def seed_state(
    sources: Extract, state_dir: str, scope: Scope = Scope(), *, by_key: bool = False
) -> SnapshotState:
    """Commit today's snapshot as the initial state of an already populated PIM, sending nothing.

    With `by_key`, the state is deduplicated to each product's preferred row and bucketed, so even
    the first key-based sync neither shuffles nor rewrites it.
    """
    state = snapshot_state(_get_spark_session(sources), state_dir)
    if state.versions():
        raise FileExistsError(
            f"{state_dir} already has a state; seeding would hide its changes"
        )
    with working_tables():
        if by_key:
            state.commit(state.stage_base(scope.current_rows(sources)), based_on=0)
        else:
            state.save(scope.snapshot(sources), based_on=0)
    return state
