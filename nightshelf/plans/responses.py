"""Reports and alerts derived from the PIM response log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightshelf.jobs import retention
from nightshelf.operators import alerts, failures, nights, responses
from nightshelf.plans.inputs import create_outputs
from nightshelf.sources.tables import read_table, read_tables, table_path
from nightshelf.storage.scratch import materialize, new_folder, working_tables


def _read_response_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pim_response")


def error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return a report of each run's rejected products with errors from both phases."""
    outputs = create_outputs(spark)
    with working_tables():
        report_df = responses.error_report(_read_response_log(spark, tables_dir))
        outputs.write_error_report(materialize(report_df, "error-report"))
    return outputs.error_report()


def transport_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write transport errors to one log per run and phase, and return them."""
    outputs = create_outputs(spark)
    outputs.write_transport_errors(
        responses.transport_errors(_read_response_log(spark, tables_dir))
    )
    return outputs.transport_errors()


def sync_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every run's reports and logs, and return one alert per run and failure type."""
    log_df = _read_response_log(spark, tables_dir)
    outputs = create_outputs(spark)
    outputs.report_failures(log_df, alerts.get_run_dates(log_df))
    return outputs.alerts()


def ticket_receipt_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the ticket ID from each ticket service response, so a report can be attached."""
    return alerts.extract_ticket_ids(
        read_table(spark, tables_dir, "ticket_receipt")
    ).drop("received_at")


def alert_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reconcile alerts with their tickets to find unreported failures."""
    log_df, receipts_df = read_tables(
        spark, tables_dir, "pim_response", "ticket_receipt"
    )
    failure_counts_df = alerts.count_failures(log_df, responses.error_report(log_df))
    return alerts.reconcile_tickets(failure_counts_df, receipts_df)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the products sent, accepted, rejected or missing a response per run and phase."""
    return responses.summarize_runs(_read_response_log(spark, tables_dir))


def rejection_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count PIM validation errors by attribute and message to prioritize fixes."""
    return responses.count_rejection_causes(_read_response_log(spark, tables_dir))


def rejected_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each rejected attribute's value as of that run and whether it has changed since."""
    log_df, archive_df = read_tables(
        spark, tables_dir, "pim_response", "snapshot_archive"
    )
    return nights.get_rejected_values(log_df, archive_df)


def rejections_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute rejections to the primary vendor whose item data caused them."""
    log_df, items_df = read_tables(spark, tables_dir, "pim_response", "erp_item")
    return responses.rejections_by_vendor(log_df, items_df)


def phase_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find products that did not go through both phases of a run in order (values first)."""
    return responses.find_phase_order_violations(_read_response_log(spark, tables_dir))


def open_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the products whose latest attempt failed and when they started failing."""
    return failures.open_failures(_read_response_log(spark, tables_dir))


def rejection_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how long each product stayed rejected before it was accepted again."""
    return failures.find_rejection_episodes(_read_response_log(spark, tables_dir))


def approx_weekly_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate distinct products sent and rejected over a rolling 7-day window for each day."""
    return responses.compute_rolling_product_counts(
        _read_response_log(spark, tables_dir), days=7
    )


def change_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match each archived change to the run that delivered it to the PIM or its failed attempts."""
    archive_df, log_df = read_tables(
        spark, tables_dir, "snapshot_archive", "pim_response"
    )
    return nights.track_change_delivery(archive_df, log_df)


def archive_old_responses(
    spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2025, 2, 5)
) -> DataFrame:
    """Archive old runs, retaining the responses that still determine a product's status."""
    log_table = retention.response_table(spark, new_folder(spark, "log"))
    log_table.commit([table_path(tables_dir, "pim_response")])
    archive_table = retention.archive_old_responses(
        log_table, new_folder(spark, "archive"), cutoff
    )
    live_df, archived_df = (
        table.read(also=[retention.RETENTION_REASON_FIELD]).selectExpr(
            *("response_id", f"'{store}' AS store", "kept_because"),
            *("run_id", "phase", "identifier", "status_code", "received_at"),
        )
        for store, table in (("live", log_table), ("archive", archive_table))
    )
    return live_df.union(archived_df)
