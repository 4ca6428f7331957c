"""SCD Type 2 history of the snapshot, for point-in-time queries on products."""

import re
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightshelf.functions.digests import content_digest, digest_field
from nightshelf.functions.sql import struct_of
from nightshelf.functions.times import date_array
from nightshelf.model.schemas import DATE, KEY, SNAPSHOT_DATE, SNAPSHOT, TEXT, schema_of
from nightshelf.operators.columns import aggregate, align_to_schema
from nightshelf.operators.diff import apply_changes
from nightshelf.operators.skew import with_shuffle_join_hint
from nightshelf.session import run_concurrently
from nightshelf.storage.bucketed import BucketedTable
from nightshelf.storage.scratch import WorkingTable, working_tables
from nightshelf.storage.sieve import build_bloom_filter
from nightshelf.storage.versioned import VersionedTable

# `valid_to` is exclusive, and null while the version is open.
VALIDITY = schema_of(valid_from=DATE, valid_to=DATE, closed_by=TEXT)

_CLOSED_ON = re.compile(r"/part=(\d{4}-\d\d-\d\d)$")

_Selection = Callable[[DataFrame], DataFrame]


class _OpenVersions(BucketedTable):
    """The open (current) version of each product, stored with its content digest."""

    def folders(self, version: int | None = None) -> list[str]:
        return [
            folder
            for folder in super().folders(version)
            if not _CLOSED_ON.search(folder)
        ]


class SnapshotHistory:
    """One row per product version, with all snapshot columns and a validity interval.

    Open versions are bucketed, and closed versions are partitioned by end date. A daily load
    therefore shuffles no stored versions and writes only those it opens or closes.

    Load days in chronological order. Changes that are already applied or superseded are skipped,
    so reloading a day is a no-op. A product has at most one version per day: a second change on
    the same day replaces the first, and reverting to the previous values undoes it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = SNAPSHOT
    ) -> None:
        self.table = VersionedTable(spark, path, StructType([*schema, *VALIDITY]))
        value_fields = [field for field in schema if field.name != KEY]
        digest = digest_field(value_fields)
        self._digest = content_digest(value_fields)
        self._digest_name = digest.name
        self._open = _OpenVersions(
            spark, path, StructType([*self.table.schema, digest]), KEY
        )
        self._schema = schema
        self._cells = struct_of(name for name in schema.names if name != KEY)

    def read(self, closed_after: date = date.min) -> DataFrame:
        """Read open versions and those closed after `closed_after`, pruning other partitions."""
        version = self.table.latest_version()
        open_df = self._open.read(version).drop(self._digest_name)
        folders = [
            folder
            for day, folder in self._closed(version).items()
            if day > closed_after
        ]
        return open_df.union(self.table.read_folders(folders)) if folders else open_df

    def as_of(self, day: date) -> DataFrame:
        """Return the snapshot as of the end of the given day's run."""
        return (
            self.read(day).filter(f"valid_from <= DATE '{day}'").drop(*VALIDITY.names)
        )

    def as_archive(self, day: date) -> DataFrame:
        """Return the snapshot as of `day` as a single-date archive, usable as a rollback target."""
        return self.as_of(day).selectExpr("*", f"DATE '{day}' AS {SNAPSHOT_DATE}")

    def versions_on(self, days: Iterable[date]) -> DataFrame:
        """Return the versions valid on each day, with `as_of` and `version_no` columns."""
        version = self.table.latest_version()
        closed_df = self.table.read_folders(list(self._closed(version).values()))
        # An open version follows all closed ones, so it can be numbered without shuffling it.
        counts = self._open.clustered_like(
            aggregate(closed_df, [KEY], _closed="count(*)"), version
        )
        with_counts = self._open.read(version).join(
            with_shuffle_join_hint(counts), KEY, "left"
        )
        open_df = with_counts.selectExpr(
            f"* EXCEPT ({self._digest_name}, _closed)",
            "int(nvl(_closed, 0) + 1) AS version_no",
        )
        version_sql = (
            f"row_number() OVER (PARTITION BY {KEY} ORDER BY valid_from) AS version_no"
        )
        is_valid = "day -> valid_from <= day AND (valid_to IS NULL OR valid_to > day)"
        as_of_sql = (
            f"explode(filter({date_array(sorted(set(days)))}, {is_valid})) AS as_of"
        )
        return (
            closed_df.selectExpr("*", version_sql)
            .unionByName(open_df)
            .selectExpr(as_of_sql, "*")
        )

    def start(self, rows: DataFrame, day: date) -> None:
        """Initialize the history with one open version per row. Product keys must be unique."""
        open_df = align_to_schema(
            rows.selectExpr("*", f"DATE '{day}' AS valid_from"), self.table.schema
        )
        self.table.commit(self._open.stage_base(self._with_digest(open_df)), based_on=0)

    def merge(self, changes: DataFrame, run_date: date) -> None:
        """Apply a change set, closing updated or deleted versions and opening new ones."""
        new_values_sql = f"IF(change_type = 'delete', NULL, {self._cells}) AS wanted"
        self._add_day(changes.selectExpr(KEY, new_values_sql), run_date, "left")

    def record(
        self, rows: DataFrame, day: date, choose: _Selection | None = None
    ) -> None:
        """Record a full snapshot, one row per product, effective from `day`.

        Duplicate keys are allowed if `choose` deduplicates them. That requires a shuffle, so digests
        are compared first to filter out most products whose rows all match the open version.
        """
        if not self.table.latest_version():
            self.start(choose(rows) if choose else rows, day)
            return
        with working_tables():
            prefilter = (
                build_bloom_filter(self._unlike_open(rows), KEY) if choose else None
            )
            deduped = align_to_schema(
                choose(prefilter(rows)) if choose else rows, self._schema
            )
            self._add_day(
                deduped.selectExpr(KEY, f"{self._cells} AS wanted"),
                day,
                "full",
                prefilter,
            )

    def _with_digest(self, versions: DataFrame) -> DataFrame:
        return versions.selectExpr("*", f"{self._digest} AS {self._digest_name}")

    def _unlike_open(self, rows: DataFrame) -> DataFrame:
        """Return keys that are new, deleted or have a row that differs from the stored digest."""
        version = self.table.latest_version()
        digests = align_to_schema(rows, self._schema).selectExpr(
            KEY, f"{self._digest} AS digest"
        )
        incoming = aggregate(digests, [KEY], low="min(digest)", high="max(digest)")
        current = self._open.read(version).selectExpr(
            KEY, f"{self._digest_name} AS held"
        )
        joined = self._open.clustered_like(incoming, version).join(current, KEY, "full")
        return joined.filter("(low = held AND high = held) IS NOT TRUE").select(KEY)

    def _closed(self, version: int) -> dict[date, str]:
        matches = filter(None, map(_CLOSED_ON.search, self.table.folders(version)))
        return {date.fromisoformat(match[1]): match.string for match in matches}

    def _add_day(
        self,
        incoming: DataFrame,
        day: date,
        join_type: str,
        prefilter: _Selection | None = None,
    ) -> None:
        version = self.table.latest_version()
        closed_folders = self._closed(version)
        current = (
            prefilter(self._open.read(version))
            if prefilter
            else self._open.read(version)
        )
        changes = WorkingTable(
            self._news(incoming, current, day, join_type, version), "history-changes"
        )
        if changes.row_count:
            same_day_folder = closed_folders.pop(day, None)
            staged_open, staged_closed = run_concurrently(
                self.table.spark,
                lambda: self._stage_open(changes.rows, version),
                lambda: self._stage_closed(changes.rows, same_day_folder),
            )
            self.table.commit(
                [*staged_open, *closed_folders.values(), *staged_closed], version
            )
        changes.drop()

    def _news(
        self,
        incoming: DataFrame,
        current: DataFrame,
        day: date,
        join_type: str,
        version: int,
    ) -> DataFrame:
        """Return changed products with new values (`wanted`) and start-of-day state (`morning`)."""

        def pack_version(versions: DataFrame, name: str) -> DataFrame:
            return versions.selectExpr(
                KEY, f"struct({self._cells} AS cells, valid_from) AS {name}"
            )

        day_sql = f"DATE '{day}'"
        closed_folders = self._closed(version)
        changes = (
            self._open.clustered_like(incoming, version)
            .join(pack_version(current, "held"), KEY, join_type)
            .filter(
                f"NOT (wanted <=> held.cells) AND (held.valid_from > {day_sql}) IS NOT TRUE"
            )
        )
        if later_folders := [
            folder for end_date, folder in closed_folders.items() if end_date > day
        ]:
            changes = changes.join(
                self.table.read_folders(later_folders), KEY, "left_anti"
            )
        start_of_day_sql = f"IF(held.valid_from < {day_sql}, held, NULL)"
        if day in closed_folders:
            changes = changes.join(
                pack_version(self.table.read_folders([closed_folders[day]]), "ended"),
                KEY,
                "left",
            )
            start_of_day_sql = f"coalesce(ended, {start_of_day_sql})"
        return changes.selectExpr(
            KEY, "wanted", f"{start_of_day_sql} AS morning", f"{day_sql} AS today"
        )

    def _stage_open(self, changes: DataFrame, version: int) -> list[str]:
        open_changes = changes.selectExpr(
            "IF(wanted IS NULL, 'delete', 'update') AS change_type",
            KEY,
            "wanted.*",
            "IF(wanted = morning.cells, morning.valid_from, today) AS valid_from",
            "date(NULL) AS valid_to",
            "string(NULL) AS closed_by",
        ).transform(self._with_digest)
        if self._open.takes_changes(version):
            return self._open.stage_changes(
                open_changes, "change_type = 'delete'", version
            )
        return self._open.stage_base(
            apply_changes(self._open.read(version), open_changes)
        )

    def _stage_closed(
        self, changes: DataFrame, same_day_folder: str | None
    ) -> list[str]:
        closed_df = changes.filter(
            "morning IS NOT NULL AND NOT (wanted <=> morning.cells)"
        ).selectExpr(
            KEY,
            "morning.cells.*",
            "morning.valid_from",
            "today AS valid_to",
            "IF(wanted IS NULL, 'delete', 'update') AS closed_by",
        )
        if same_day_folder:
            unchanged = self.table.read_folders([same_day_folder]).join(
                changes, KEY, "left_anti"
            )
            closed_df = closed_df.unionByName(unchanged)
        with_partition_key = closed_df.selectExpr("*", "string(valid_to) AS part")
        return list(self.table.stage_parts(with_partition_key, "part").values())
