"""Build one alert per run and failure kind, and reconcile alerts with the tickets created."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.json_text import first_record_id
from nightshelf.functions.sql import literal, lookup
from nightshelf.functions.status import unanswered
from nightshelf.model.phases import ASSOCIATIONS, VALUES
from nightshelf.operators.columns import aggregate
from nightshelf.operators.responses import IN_EITHER_PHASE

TRANSPORT_KINDS = {VALUES: "values_transport", ASSOCIATIONS: "associations_transport"}
VALIDATION = "validation"
PER_ITEM = "per_item"
STOPPED = "stopped"


@dataclass(frozen=True)
class AlertRoute:
    """Ticket text and routing settings for one alert kind."""

    title: str
    description: str
    folder: str
    assignees: tuple[str, ...]
    status: str = "Active"


DEFAULT_ROUTES = {
    TRANSPORT_KINDS[VALUES]: AlertRoute(
        "PIM Sync Product Data Failure",
        "Requests with product values got no answer. The attached log has each request's error.",
        "Data Requests",
        ("data-team",),
    ),
    TRANSPORT_KINDS[ASSOCIATIONS]: AlertRoute(
        "PIM Sync Product Associations Failure",
        "Requests with product links got no answer. The attached log has each request's error.",
        "Data Requests",
        ("data-team",),
    ),
    VALIDATION: AlertRoute(
        "PIM Sync Product Data/Associations Validations errors",
        "The PIM refused some products. The attached report has their codes and its reasons.",
        "Web Requests",
        ("web-team", "data-team"),
    ),
    PER_ITEM: AlertRoute(
        "PIM Sync Product Data Failure",
        "Some products' requests failed. The attached log has their codes and errors.",
        "Data Requests",
        ("data-team",),
    ),
    STOPPED: AlertRoute(
        "PIM Sync Stopped",
        "Nothing was sent or saved, because the extract has lost many values in these columns:",
        "Data Requests",
        ("data-team",),
    ),
}


def count_failures(responses: DataFrame, error_report: DataFrame) -> DataFrame:
    """Compute `item_count` per run and failure kind from the responses and their error report."""
    transport_failures = responses.filter(
        f"{unanswered()} AND {IN_EITHER_PHASE}"
    ).selectExpr("run_id", f"{lookup('phase', TRANSPORT_KINDS)} AS kind", "identifier")
    validation_failures = error_report.selectExpr(
        "run_id", f"{literal(VALIDATION)} AS kind"
    )
    keys = ["run_id", "kind"]
    return aggregate(
        transport_failures, keys, item_count="count(DISTINCT identifier)"
    ).unionByName(aggregate(validation_failures, keys, item_count="count(*)"))


def get_run_dates(responses: DataFrame) -> DataFrame:
    """Return each run's `run_date`, the date of its earliest response."""
    return aggregate(responses, ["run_id"], run_date="CAST(min(received_at) AS DATE)")


def create_run_date_df(spark: SparkSession, run_id: int, run_date: date) -> DataFrame:
    """Create a single-row DataFrame with the `get_run_dates` columns for a known run date."""
    return spark.sql(f"SELECT {run_id}L AS run_id, DATE '{run_date}' AS run_date")


def build_alerts(
    failures: DataFrame, routes: Mapping[str, AlertRoute] = DEFAULT_ROUTES
) -> DataFrame:
    """Add ticket text and routing to failure counts, which need `run_date` and `report_path`."""
    if missing := sorted(DEFAULT_ROUTES.keys() - routes.keys()):
        raise ValueError(f"no route for the alert kinds {', '.join(missing)}")

    def route_field_sql(field: str) -> str:
        return lookup(
            "kind", {kind: getattr(route, field) for kind, route in routes.items()}
        )

    def count_sql(kind: str, template: str) -> str:
        return (
            f"IF(kind = {literal(kind)}, format_string('{template}', item_count), '')"
        )

    date_sql = "' - ' || date_format(run_date, 'yy/MM/dd')"
    title_parts = (
        route_field_sql("title"),
        count_sql(PER_ITEM, " (%d)"),
        date_sql,
        count_sql(VALIDATION, "(%d)"),
    )
    assignees = {kind: ",".join(route.assignees) for kind, route in routes.items()}
    return failures.selectExpr(
        "run_id",
        "kind",
        f"{' || '.join(title_parts)} AS title",
        f"{route_field_sql('status')} AS status",
        f"{route_field_sql('folder')} AS folder",
        "item_count",
        f"{route_field_sql('description')} AS description",
        f"{lookup('kind', assignees)} AS assignees",
        "report_path",
    )


def extract_ticket_ids(receipts: DataFrame) -> DataFrame:
    """Return deduplicated receipts with `ticket_id` parsed from the response body, if present."""
    ticket_id_sql = f"{first_record_id('body')} AS ticket_id"
    return receipts.selectExpr(
        "receipt_id", "run_id", "kind", ticket_id_sql, "received_at"
    ).distinct()


def reconcile_tickets(alerts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Classify each run and kind as having no alert, no ticket, one ticket or duplicate tickets."""
    keys = ["run_id", "kind"]
    ticket_receipt_sql = (
        "IF(ticket_id IS NULL, NULL, struct(received_at, receipt_id, ticket_id))"
    )
    ticket_stats = aggregate(
        extract_ticket_ids(receipts),
        keys,
        calls="count(*)",
        tickets="count(DISTINCT ticket_id)",
        ticket_id=f"min({ticket_receipt_sql}).ticket_id",
    )
    joined = alerts.select(*keys, "item_count").join(ticket_stats, keys, "full")
    return joined.fillna(0, ["calls", "tickets"]).selectExpr(
        *keys,
        """CASE WHEN item_count IS NULL THEN 'no_alert'
                WHEN tickets = 0 THEN 'no_ticket'
                WHEN tickets = 1 THEN 'ticketed' ELSE 'duplicated' END AS state""",
        "item_count",
        "calls",
        "tickets",
        "ticket_id",
    )
