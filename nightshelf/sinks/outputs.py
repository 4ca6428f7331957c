"""The output folder, where runs store artifacts for inspection and downstream jobs.

    change_summary/run=<id>/                   Parquet, a guarded run's changes per column
    documents/run=<id>/                        nested Parquet, the documents prepared for sending
    document_lines/run=<id>/                   JSON lines, the same for a per-item run
    payloads/run=<id>/during=<phase>/          Parquet, JSON payloads of a phase sent in waves
    responses/run=<id>/during=<phase>/         Parquet, one row per payload; a folder per wave
    transport_errors/run=<id>/during=<phase>/  CSV, one row per failed request
    error_report/run=<id>/                     CSV, one row per rejected product
    item_errors/run=<id>/                      CSV, one row per failed per-item upsert
    journal/run=<id>/                          the completed steps of a nightly run
    alerts/batch=<name>/                       Parquet, one row per run and kind of failure

Each output is published atomically with a commit marker (see `storage.published`).
Rewriting a run overwrites only that run's partition of a table.
"""

import uuid
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructField, StructType

from nightshelf.functions.status import accepted
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.model.phases import PHASES, WHOLE_DOCUMENT
from nightshelf.model.schemas import INT, LONG, PIM_RESPONSE, TEXT, TIME, schema_of
from nightshelf.operators.alerts import (
    DEFAULT_ROUTES,
    PER_ITEM,
    STOPPED,
    TRANSPORT_KINDS,
    VALIDATION,
    AlertRoute,
    count_failures,
    build_alerts,
)
from nightshelf.operators.documents import build_documents, payload_json_sql
from nightshelf.operators.responses import error_report, transport_errors
from nightshelf.session import run_concurrently
from nightshelf.sources.delimited import csv_reader, csv_writer
from nightshelf.sources.tables import create_empty_df
from nightshelf.storage import files
from nightshelf.storage.published import (
    is_published,
    locate,
    publishing,
    publishing_parts,
)
from nightshelf.storage.scratch import WorkingTable

# `attempt` identifies which attempt of a resumed run sent the payload.
STORED_RESPONSE = StructType([*PIM_RESPONSE.fields, StructField("attempt", INT)])
TRANSPORT_ERROR = schema_of(
    run_id=LONG,
    phase=TEXT,
    request_id=LONG,
    failed_at=TIME,
    message=TEXT,
    item_count=LONG,
    phase_fail_count=LONG,
)
ERROR_REPORT = schema_of(
    run_id=LONG,
    identifier=TEXT,
    status_code_data_sync_error=INT,
    message_data_sync_error=TEXT,
    status_code_associations_sync_error=INT,
    message_associations_sync_error=TEXT,
)
ITEM_ERROR = schema_of(identifier=TEXT, error=TEXT)
ALERT = schema_of(
    run_id=LONG,
    kind=TEXT,
    title=TEXT,
    status=TEXT,
    folder=TEXT,
    item_count=LONG,
    description=TEXT,
    assignees=TEXT,
    report_path=TEXT,
)

# Maps each alert kind to the table and phase of its attached report.
_ATTACHMENTS = {
    VALIDATION: ("error_report", None),
    PER_ITEM: ("item_errors", None),
    STOPPED: ("change_summary", None),
    **{kind: ("transport_errors", phase) for phase, kind in TRANSPORT_KINDS.items()},
}


class Outputs:
    """Reads and writes the tables in an output folder. Reads cover one run or all runs."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def path(
        self,
        table: str,
        run_id: int | None = None,
        phase: str | None = None,
        wave: int | None = None,
    ) -> str:
        """Return the path of a table or of one of its run, phase or wave partitions."""
        partition_spec = {"run": run_id, "during": phase, "wave": wave}
        segments = (
            f"{key}={value}"
            for key, value in partition_spec.items()
            if value is not None
        )
        return "/".join([self.root, table, *segments])

    def locate(
        self, table: str, run_id: int | None = None, phase: str | None = None
    ) -> list[str]:
        """Return the published data paths for a table, run or phase."""
        return locate(self.spark, self.path(table, run_id, phase))

    def write_change_summary(self, summary: DataFrame, run_id: int) -> DataFrame:
        """Write the per-column summary of a run's pending changes and return the stored copy."""
        with publishing(
            self.spark, self.path("change_summary", run_id)
        ) as staging_path:
            summary.write.parquet(staging_path)
        return self.spark.read.schema(summary.schema).parquet(staging_path)

    def write_documents(
        self, df: DataFrame, run_id: int, attribute_map: AttributeMap = DEFAULT_MAP
    ) -> None:
        """Build documents from snapshot rows and write them, globally sorted by identifier.

        Sorting scans its input twice, so pass materialized rows. They are sorted before nesting.
        """
        sorted_df = df.orderBy(attribute_map.key_column)
        self.record_documents(build_documents(sorted_df, attribute_map), run_id)

    def record_documents(self, documents: DataFrame, run_id: int) -> None:
        """Write prebuilt documents unchanged."""
        with publishing(self.spark, self.path("documents", run_id)) as staging_path:
            documents.write.parquet(staging_path)

    def documents(self, run_id: int) -> DataFrame:
        """Read a run's stored documents."""
        return self.spark.read.parquet(*self.locate("documents", run_id))

    def write_document_lines(self, run_id: int) -> None:
        """Write a JSON lines copy of a run's documents as whole-document payloads."""
        with publishing(
            self.spark, self.path("document_lines", run_id)
        ) as staging_path:
            self.documents(run_id).selectExpr(payload_json_sql()).write.text(
                staging_path
            )

    def payload_files(
        self, payloads: DataFrame, run_id: int, phase: str, rows_per_file: int
    ) -> list[str]:
        """List a phase's payload files in a stable order, writing them on the first call only."""
        folder = self.path("payloads", run_id, phase)
        if not is_published(self.spark, folder):
            with publishing(self.spark, folder) as staging_path:
                payloads.write.option("maxRecordsPerFile", rows_per_file).parquet(
                    staging_path
                )
        return files.list_files(self.spark, locate(self.spark, folder))

    def write_responses(
        self, responses: DataFrame, run_id: int, phase: str, wave: int | None = None
    ) -> None:
        """Write the responses for a phase or for one of its waves."""
        with publishing(
            self.spark, self.path("responses", run_id, phase, wave)
        ) as staging_path:
            responses.write.parquet(staging_path)

    def responses(self, run_id: int | None = None) -> DataFrame:
        """Read the stored responses."""
        reader = self.spark.read.format("parquet").schema(STORED_RESPONSE)
        return self._load(reader, self.path("responses", run_id))

    def log_item_errors(self, run_id: int) -> DataFrame:
        """Log a run's failed whole-document upserts and return the log."""
        failed = self.responses(run_id).filter(
            f"phase = '{WHOLE_DOCUMENT}' AND NOT {accepted()}"
        )
        errors = failed.selectExpr(
            "identifier", "coalesce(message, 'status ' || status_code) error"
        )
        with publishing(self.spark, self.path("item_errors", run_id)) as staging_path:
            csv_writer(errors).save(staging_path)
        return self.item_errors(run_id)

    def item_errors(self, run_id: int) -> DataFrame:
        """Read the error log of a per-item run."""
        return self._load(
            csv_reader(self.spark, ITEM_ERROR), self.path("item_errors", run_id)
        )

    def write_transport_errors(self, errors: DataFrame) -> None:
        """Write one log for each run and phase in `errors`."""
        with_partition_keys = errors.selectExpr("*", "run_id AS run", "phase AS during")
        self._replace_runs(with_partition_keys, "transport_errors", "run", "during")

    def write_empty_transport_errors(self, run_id: int) -> None:
        """Write an empty log for each phase of a run that has none, to show that nothing failed."""
        for phase in PHASES:
            path = self.path("transport_errors", run_id, phase)
            if not is_published(self.spark, path):
                with publishing(self.spark, path) as staging_path:
                    csv_writer(create_empty_df(self.spark, TRANSPORT_ERROR)).save(
                        staging_path
                    )

    def transport_errors(self, run_id: int | None = None) -> DataFrame:
        """Read the log of failed requests."""
        reader = csv_reader(self.spark, TRANSPORT_ERROR)
        return self._load(reader, self.path("transport_errors", run_id))

    def write_error_report(self, report: DataFrame) -> None:
        """Write one report for each run in `report`.

        A large run spans multiple files, whose names sort in identifier order.
        """
        sorted_df = report.selectExpr("*", "run_id AS run").orderBy("run", "identifier")
        self._replace_runs(sorted_df, "error_report", "run")

    def error_report(self, run_id: int | None = None) -> DataFrame:
        """Read the stored error reports."""
        return self._load(
            csv_reader(self.spark, ERROR_REPORT), self.path("error_report", run_id)
        )

    def alerts(self, run_id: int | None = None) -> DataFrame:
        """Read the alerts raised so far."""
        stored = self._load(
            self.spark.read.format("parquet").schema(ALERT), self.path("alerts")
        )
        return stored if run_id is None else stored.filter(f"run_id = {run_id}")

    def write_alerts(
        self, failure_counts: DataFrame, routes: Mapping[str, AlertRoute]
    ) -> None:
        """Write an alert for each dated failure count, unless one exists for that run and kind.

        There is one count per published report, few enough to resolve report paths on the driver.
        """
        pending = failure_counts.join(
            self.alerts(), ["run_id", "kind"], "left_anti"
        ).toArrow()
        if not pending.num_rows:
            return
        paths = [
            self._report_path(row["run_id"], row["kind"]) for row in pending.to_pylist()
        ]
        with_report_paths = pending.append_column(
            "report_path", pa.array(paths, pa.string())
        )
        alerts = build_alerts(self.spark.createDataFrame(with_report_paths), routes)
        with publishing(
            self.spark, f"{self.path('alerts')}/batch={uuid.uuid4().hex}"
        ) as staging_path:
            alerts.coalesce(1).write.parquet(staging_path)

    def report_failures(
        self,
        responses: DataFrame,
        run_dates: DataFrame,
        routes: Mapping[str, AlertRoute] = DEFAULT_ROUTES,
    ) -> None:
        """Write each run's transport error logs and error report, then alerts that link to them.

        `run_dates` provides the `run_date` for each run.
        """
        report = WorkingTable(error_report(responses), "error-report")
        run_concurrently(
            self.spark,
            lambda: self.write_transport_errors(transport_errors(responses)),
            lambda: self.write_error_report(report.rows),
        )
        self.write_alerts(
            count_failures(responses, report.rows).join(run_dates, "run_id"), routes
        )
        report.drop()

    def _report_path(self, run_id: int, kind: str) -> str | None:
        table, phase = _ATTACHMENTS[kind]
        return next(iter(self.locate(table, run_id, phase)), None)

    def _replace_runs(self, df: DataFrame, table: str, *partition_columns: str) -> None:
        with publishing_parts(
            self.spark, self.path(table), len(partition_columns)
        ) as staging_path:
            csv_writer(df).partitionBy(*partition_columns).save(staging_path)

    def _load(self, reader: DataFrameReader, path: str) -> DataFrame:
        return reader.option("recursiveFileLookup", "true").load(
            locate(self.spark, path)
        )
