"""Streaming jobs for PIM responses. Each produces the same result as its batch operator."""

from datetime import date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from nightshelf.functions.status import outcome, unanswered
from nightshelf.functions.times import is_between, time_literal
from nightshelf.model.schemas import (
    DATE,
    INT,
    LONG,
    PIM_RESPONSE,
    TEXT,
    TIME,
    schema_of,
)
from nightshelf.operators import failures, responses
from nightshelf.operators.columns import select_columns
from nightshelf.sources.tables import create_empty_df
from nightshelf.storage.versioned import VersionedTable
from nightshelf.streaming.base import StreamJob
from nightshelf.streaming.tables import ResponseLedger, UpsertTable

_INGESTED_SCHEMA = StructType(
    [
        *PIM_RESPONSE.fields,
        StructField("outcome", TEXT),
        StructField("received_date", DATE),
    ]
)
_FAILURE_RATE_LEDGER_SCHEMA = schema_of(
    response_id=LONG,
    received_at=TIME,
    phase=TEXT,
    status_code=INT,
    batch=LONG,
    received_date=DATE,
)
_RECEIVED_DATE_EXPR = "CAST(received_at AS DATE) AS received_date"


class ProductStatus(StreamJob):
    """Maintains each product's sync status, with one small row per product in the state store."""

    input_schema = PIM_RESPONSE

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = responses.product_status(create_empty_df(spark, PIM_RESPONSE)).schema
        self._table = UpsertTable.last_write_wins(
            spark, f"{folder}/status", schema, ["identifier"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return responses.product_status(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(batch)

    def result(self) -> DataFrame:
        return self._table.read()


class _LedgerJob(StreamJob):
    """Base job that stores `columns` of deduplicated responses, partitioned by `partition_col`."""

    input_schema = PIM_RESPONSE

    def __init__(
        self, spark: SparkSession, folder: str, partition_col: str, *columns: str
    ) -> None:
        super().__init__(spark, folder)
        selected_cols = {"response_id", "received_at", partition_col, *columns}
        schema = StructType(
            [field for field in _INGESTED_SCHEMA if field.name in selected_cols]
        )
        self._ledger = ResponseLedger(
            spark, f"{folder}/responses", schema, partition_col
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        derived_cols = (f"{outcome()} AS outcome", _RECEIVED_DATE_EXPR)
        return select_columns(
            stream.selectExpr("*", *derived_cols), self._ledger.schema.names
        )


class ResponseIngest(_LedgerJob):
    """Ingests each response exactly once, with its outcome, into a date-partitioned table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "received_date", *_INGESTED_SCHEMA.names)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._ledger.land(batch)

    def result(self) -> DataFrame:
        return self._ledger.read()


class LiveErrorReport(StreamJob):
    """Maintains the error report while sync runs are in progress.

    Each batch writes only its latest response per run, product and phase, without looking up
    existing rows. The latest response across batches takes precedence, so late rows, duplicates
    and replayed batches need no special handling.
    """

    input_schema = PIM_RESPONSE

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = responses.get_latest_phase_responses(
            self.prepare(create_empty_df(spark, PIM_RESPONSE))
        ).schema
        self._table = UpsertTable(
            spark, f"{folder}/verdicts", schema, responses.merge_verdicts
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return responses.with_report_key(stream)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(responses.get_latest_phase_responses(batch))

    def result(self) -> DataFrame:
        return responses.get_unresolved_rejections(self._table.read())


class FailureRates(StreamJob):
    """Maintains the failure rate per phase over sliding windows.

    Each batch counts only its newly ingested responses and adds the counts in a single upsert.
    Replaying a batch whose upsert is already committed is a no-op.
    """

    input_schema = PIM_RESPONSE

    def __init__(
        self, spark: SparkSession, folder: str, minutes: int = 30, every: int = 10
    ) -> None:
        super().__init__(spark, folder)
        self._count = partial(failures.window_counts, minutes=minutes, every=every)
        self._ledger = ResponseLedger(
            spark, f"{folder}/responses", _FAILURE_RATE_LEDGER_SCHEMA, "received_date"
        )
        schema = self._count(create_empty_df(spark, PIM_RESPONSE)).schema
        self._table = UpsertTable(
            spark, f"{folder}/counts", schema, failures.merge_window_counts
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self._table.upserts <= batch_id:
            dates = self._ledger.land(
                batch.selectExpr("*", _RECEIVED_DATE_EXPR, f"{batch_id}L AS batch")
            )
            self._table.upsert(
                self._count(self._ledger.read(dates).filter(f"batch = {batch_id}"))
            )

    def result(self) -> DataFrame:
        return failures.with_failure_rate(self._table.read())


class OutageSessions(_LedgerJob):
    """Maintains a table of outage sessions, which late responses may extend or merge.

    Each batch recomputes the outages around its date range from the ingested responses. The table
    is rewritten in full, since it has at most one row per session gap interval.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 10) -> None:
        super().__init__(
            spark, folder, "received_date", "request_id", "identifier", "status_code"
        )
        self._gap_minutes = gap_minutes
        schema = failures.outages(create_empty_df(spark, PIM_RESPONSE)).schema
        self._table = VersionedTable(spark, f"{folder}/outages", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return super().prepare(stream.filter(unanswered()))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if dates := self._ledger.land(batch):
            version = self._table.latest_version()
            outages_df = self._table.read(version)
            start, end = self._period_affected(outages_df, dates[0], dates[-1])
            ledger_dates = map(date.fromisoformat, self._ledger.partitions())
            ledger_df = self._ledger.read(
                [d for d in ledger_dates if start.date() <= d <= end.date()]
            )
            responses_df = ledger_df.filter(is_between("received_at", start, end))
            unaffected_df = outages_df.filter(
                f"NOT {is_between('started_at', start, end)}"
            )
            recomputed_df = failures.outages(responses_df, self._gap_minutes)
            self._table.save(unaffected_df.unionByName(recomputed_df), based_on=version)

    def result(self) -> DataFrame:
        return self._table.read()

    def _period_affected(
        self, outages_df: DataFrame, start_date: date, end_date: date
    ) -> tuple[datetime, datetime]:
        """Return the date range as timestamps, extended to cover outages within one session gap."""
        start = datetime.combine(start_date, time.min)
        end = datetime.combine(end_date, time.max)
        gap = timedelta(minutes=self._gap_minutes)
        overlapping_df = outages_df.filter(
            f"ended_at >= {time_literal(start - gap)} AND started_at <= {time_literal(end + gap)}"
        )
        earliest, latest = overlapping_df.selectExpr(
            "min(started_at)", "max(ended_at)"
        ).first()
        return min(start, earliest or start), max(end, latest or end)
