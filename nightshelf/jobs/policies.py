"""Sync policies, which determine what to send and which state to save afterwards.

A policy reads the live sources exactly once, into staging folders of the state table. Documents
and the new state are both derived from these, so the state never records an unsent change.
"""

from abc import ABC, abstractmethod
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nightshelf.functions.sql import array_of, quoted, struct_of
from nightshelf.functions.status import unanswered
from nightshelf.jobs.scope import Extract, Scope
from nightshelf.jobs.state import SnapshotState
from nightshelf.model.schemas import KEY, TEXT
from nightshelf.operators.changes import (
    CHURN_COUNT_EXPRS,
    ClearingLimit,
    ChurnCounts,
    change_summary,
)
from nightshelf.operators.columns import aggregate
from nightshelf.operators.diff import (
    build_change_set,
    diff_by_content,
    pair_rows,
    get_digest_field,
    upserts,
    with_content_digest,
)
from nightshelf.sinks.publish import get_product_outcomes

CHANGED = "changed"

_UNCHANGED = "kept"


class ComparisonResult(NamedTuple):
    """A comparison's base state version, staged folders and observed counts."""

    based_on: int
    parts: dict[str, str]
    counts: dict[str, int | list[int]]


class SyncPolicy(ABC):
    """Base policy. Part `CHANGED` is the change set; `label` names its row classification column."""

    label: str

    @abstractmethod
    def compare(
        self, extract: Extract, scope: Scope, state: SnapshotState
    ) -> ComparisonResult:
        """Diff today's snapshot against the latest state version and stage the changes."""

    def changes(self, state: SnapshotState, comparison: ComparisonResult) -> DataFrame:
        """Read the staged change set."""
        schema = StructType([StructField(self.label, TEXT), *state.schema])
        return state.spark.read.schema(schema).parquet(comparison.parts[CHANGED])

    @abstractmethod
    def turnover(
        self, state: SnapshotState, comparison: ComparisonResult
    ) -> ChurnCounts:
        """Return the previous product count and the numbers of added and deleted products."""

    @abstractmethod
    def to_send(self, changes: DataFrame) -> DataFrame:
        """Return the rows of the change set to publish."""

    @abstractmethod
    def next_state(
        self, state: SnapshotState, comparison: ComparisonResult, responses: DataFrame
    ) -> list[str] | None:
        """Return the folders to commit as the next version, or None to keep the current one."""


class ByKey(SyncPolicy):
    """Compare by product key, and keep a change pending until the PIM has accepted it.

    Only changed rows are written. Unchanged rows are counted in the same pass and not rewritten.
    """

    label = "change_type"

    def compare(
        self,
        extract: Extract,
        scope: Scope,
        state: SnapshotState,
        for_summary: bool = False,
    ) -> ComparisonResult:
        """Stage the changes. `for_summary` keeps extra data so `summary` avoids a state rescan."""
        version = state.latest_version()
        observation = Observation()
        count_exprs = CHURN_COUNT_EXPRS | (
            {_UNCHANGED: _unchanged_fill_counts(state)} if for_summary else {}
        )
        metrics = (F.expr(expr).alias(name) for name, expr in count_exprs.items())
        pairs = state.pair_with(scope.current_rows(extract), version).observe(
            observation, *metrics
        )
        changes = build_change_set(pairs, carry=["previous"] if for_summary else [])
        return ComparisonResult(
            version, {CHANGED: state.stage(changes)}, observation.get
        )

    def turnover(
        self, state: SnapshotState, comparison: ComparisonResult
    ) -> ChurnCounts:
        return ChurnCounts(*(comparison.counts[name] for name in ChurnCounts._fields))

    def summary(
        self, state: SnapshotState, comparison: ComparisonResult, limit: ClearingLimit
    ) -> DataFrame:
        """Return the `change_summary` of the products present in both snapshots."""
        if _UNCHANGED not in comparison.counts:
            return change_summary(self.lasting_pairs(state, comparison), limit)
        value_schema = StructType(
            [field for field in state.schema if field.name != KEY]
        )
        staged_schema = StructType(
            [
                *self.changes(state, comparison).schema,
                StructField("previous", value_schema),
            ]
        )
        changes = state.spark.read.schema(staged_schema).parquet(
            comparison.parts[CHANGED]
        )
        updates = changes.filter("change_type = 'update'")
        pairs = updates.selectExpr(
            "previous", f"{struct_of(value_schema.names)} AS current"
        )
        unchanged_counts = dict(zip(value_schema.names, comparison.counts[_UNCHANGED]))
        return change_summary(pairs, limit, kept=unchanged_counts)

    def lasting_pairs(
        self, state: SnapshotState, comparison: ComparisonResult
    ) -> DataFrame:
        """Return `previous` and `current` structs for each product present in both snapshots."""
        row_struct = struct_of(name for name in state.schema.names if name != KEY)
        changes = self.changes(state, comparison).selectExpr(
            KEY, "change_type", f"{row_struct} AS changed"
        )
        previous = state.products(comparison.based_on).selectExpr(
            KEY, f"{row_struct} AS previous"
        )
        return (
            previous.join(
                state.clustered_like(changes, comparison.based_on), KEY, "left"
            )
            .filter("change_type IS DISTINCT FROM 'delete'")
            .selectExpr("previous", "coalesce(changed, previous) AS current")
        )

    def to_send(self, changes: DataFrame) -> DataFrame:
        return upserts(changes)

    def next_state(
        self, state: SnapshotState, comparison: ComparisonResult, responses: DataFrame
    ) -> list[str]:
        outcomes = get_product_outcomes(responses).selectExpr(
            f"identifier AS {KEY}", "outcome"
        )
        with_outcomes = self.changes(state, comparison).join(outcomes, KEY, "left")
        changes_to_apply = with_outcomes.filter(
            "change_type = 'delete' OR outcome = 'accepted'"
        )
        return state.stage_applied(changes_to_apply, comparison.based_on)


def _unchanged_fill_counts(state: SnapshotState) -> str:
    """Return SQL for per-column non-null counts of unchanged products; an empty array if none."""
    is_unchanged = "change_type = 'unchanged'"
    columns = (quoted(name, "previous") for name in state.schema.names if name != KEY)
    counts = array_of(
        f"count_if({is_unchanged} AND {column} IS NOT NULL)" for column in columns
    )
    return f"IF(count_if({is_unchanged}) > 0, {counts}, array())"


class ContentSyncPolicy(SyncPolicy):
    """Compare by content, resend removed products once, and advance the state despite rejections.

    A rejected product is not resent until it changes. Only a request with no response blocks the
    state update. Each row is saved with its digest, so later comparisons do not recompute it.
    """

    label = "taken_from"

    def compare(
        self, extract: Extract, scope: Scope, state: SnapshotState
    ) -> ComparisonResult:
        version = state.latest_version()
        digest_fields = [get_digest_field(state.schema)]
        snapshot_dir = state.stage(
            with_content_digest(scope.snapshot(extract), state.schema)
        )
        current = state.read_folders([snapshot_dir], digest_fields)
        changes = diff_by_content(current, state.read(version, digest_fields))
        return ComparisonResult(
            version, {"snapshot": snapshot_dir, CHANGED: state.stage(changes)}, {}
        )

    def turnover(
        self, state: SnapshotState, comparison: ComparisonResult
    ) -> ChurnCounts:
        """Compute churn counts on demand, since the content diff does not join on product code."""
        snapshots = (
            state.read_folders([comparison.parts["snapshot"]]),
            state.read(comparison.based_on),
        )
        pairs = pair_rows(
            *(df.selectExpr(KEY, "true AS listed").distinct() for df in snapshots)
        )
        return ChurnCounts(*aggregate(pairs, [], **CHURN_COUNT_EXPRS).first())

    def to_send(self, changes: DataFrame) -> DataFrame:
        return changes

    def next_state(
        self, state: SnapshotState, comparison: ComparisonResult, responses: DataFrame
    ) -> list[str] | None:
        return (
            [comparison.parts["snapshot"]]
            if responses.filter(unanswered()).isEmpty()
            else None
        )
