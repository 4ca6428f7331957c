"""Reports over the PIM response log, which follows the `schemas.PIM_RESPONSE` schema.

Delivery is at least once, so the log may contain duplicates; every report counts them once. A
product in a resend loop can heavily skew the log, so the latest response is always computed with
an aggregate, which benefits from partial aggregation before the shuffle, and never with a window.
"""

from pyspark.sql import DataFrame

from nightshelf.functions.json_text import is_single_json_container, parse_json_strict
from nightshelf.functions.sql import is_one_of
from nightshelf.functions.status import accepted, rejected, unanswered
from nightshelf.model.phases import ASSOCIATIONS, PHASES, VALUES
from nightshelf.operators.columns import aggregate, select_columns
from nightshelf.operators.profiles import hll_sketch_sql
from nightshelf.operators.skew import join_skewed_to_aggregate

# Column name suffix for each phase in the error report.
REPORT_SUFFIXES = {VALUES: "_data_sync_error", ASSOCIATIONS: "_associations_sync_error"}

# A response without an identifier cannot be matched across phases, so it is keyed by its own id.
REPORT_KEY = ["run_id", "identifier", "keyless_id"]

# The ids we generate are hashes, so the timestamp is included to rule out collisions.
RESPONSE_DEDUP_KEYS = ["response_id", "received_at"]

IN_EITHER_PHASE = is_one_of("phase", PHASES)

_ERROR_LIST_SCHEMA = (
    "array<struct<property: string, attribute: string, message: string>>"
)


def response_sort_struct_sql(*fields: str) -> str:
    """Return SQL for a struct ordered by time, then id, so its `max` is the latest response."""
    return f"struct({', '.join(['received_at', 'response_id', *fields])})"


def deduplicate_responses(responses: DataFrame, *columns: str) -> DataFrame:
    """Select `response_id` and the given columns, and drop duplicate rows."""
    return select_columns(responses, ["response_id", *columns]).distinct()


def with_report_key(responses: DataFrame) -> DataFrame:
    """Filter to the error report's phases and add `keyless_id` to complete `REPORT_KEY`."""
    keyless_id = "IF(identifier IS NULL, response_id, NULL) AS keyless_id"
    return responses.filter(IN_EITHER_PHASE).selectExpr("*", keyless_id)


def get_latest_phase_responses(keyed_df: DataFrame) -> DataFrame:
    """Return the latest response per report key, as one struct per phase with any `rejection`."""
    response_struct = response_sort_struct_sql(
        f"IF({rejected()}, struct(status_code, message), NULL) AS rejection"
    )
    latest_by_phase = {
        phase: f"max({response_struct}) FILTER (WHERE phase = '{phase}')"
        for phase in PHASES
    }
    return aggregate(keyed_df, REPORT_KEY, **latest_by_phase)


def merge_verdicts(verdicts: DataFrame) -> DataFrame:
    """Merge `get_latest_phase_responses` results from possibly overlapping parts of a log."""
    return aggregate(
        verdicts, REPORT_KEY, **{phase: f"max(`{phase}`)" for phase in PHASES}
    )


def get_unresolved_rejections(verdicts: DataFrame) -> DataFrame:
    """Build the error report rows from the output of `get_latest_phase_responses`."""
    has_rejection = " OR ".join(f"`{phase}`.rejection IS NOT NULL" for phase in PHASES)
    return verdicts.filter(has_rejection).selectExpr(
        "run_id",
        "identifier",
        *(
            f"`{phase}`.rejection.{field} AS {field}{suffix}"
            for phase, suffix in REPORT_SUFFIXES.items()
            for field in ("status_code", "message")
        ),
    )


def error_report(responses: DataFrame) -> DataFrame:
    """Report products whose latest response in a phase is a rejection, per run, pivoted by phase.

    Most products are never rejected, so their responses are filtered out before any sorting. The
    filter is a semi join on a hash of the key; collisions only let a few extra rows through.
    """
    keyed_df = with_report_key(responses).selectExpr(
        "*", f"xxhash64({', '.join(REPORT_KEY)}) AS code"
    )
    rejected_hashes = keyed_df.filter(rejected()).select("code").distinct()
    return get_unresolved_rejections(
        get_latest_phase_responses(
            join_skewed_to_aggregate(keyed_df, rejected_hashes, "code", "left_semi")
        )
    )


def transport_errors(responses: DataFrame) -> DataFrame:
    """Return failed requests, with the number of affected products per request and per phase."""
    unanswered_df = responses.filter(unanswered())
    product_count_expr = "count(DISTINCT identifier)"
    per_request = aggregate(
        unanswered_df,
        ["run_id", "phase", "request_id"],
        earliest=f"min({response_sort_struct_sql('message')})",
        item_count=product_count_expr,
    )
    per_phase = aggregate(
        unanswered_df, ["run_id", "phase"], phase_fail_count=product_count_expr
    )
    return per_request.join(per_phase, ["run_id", "phase"]).selectExpr(
        "run_id",
        "phase",
        "request_id",
        "earliest.received_at AS failed_at",
        "nullif(earliest.message, '') AS message",
        "item_count",
        "phase_fail_count",
    )


def product_status(responses: DataFrame) -> DataFrame:
    """Label each product 'in_sync', 'rejected' or 'pending', with its latest code and time per phase.

    This is a single aggregation, so it also works on a streaming DataFrame.
    """
    response_struct = response_sort_struct_sql("status_code")
    latest_df = aggregate(
        responses.filter(f"identifier IS NOT NULL AND {IN_EITHER_PHASE}"),
        ["identifier"],
        **{
            f"last_{phase}": f"max({response_struct}) FILTER (WHERE phase = '{phase}')"
            for phase in PHASES
        },
    )
    status_columns = [f"last_{phase}.status_code" for phase in PHASES]
    return latest_df.selectExpr(
        "identifier",
        f"""CASE WHEN {' OR '.join(map(rejected, status_columns))} THEN 'rejected'
                 WHEN {' AND '.join(map(accepted, status_columns))} THEN 'in_sync'
                 ELSE 'pending' END AS status""",
        *(
            f"last_{phase}.{field} AS {phase}_{suffix}"
            for phase in PHASES
            for suffix, field in (("status", "status_code"), ("at", "received_at"))
        ),
    )


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Summarize requests, responses and final product outcomes per run and phase."""
    group_keys = ["run_id", "phase"]
    per_product = aggregate(
        deduplicate_responses(
            responses, *group_keys, "identifier", "status_code", "received_at"
        ),
        ["identifier", *group_keys],
        answers="count(*)",
        first_at="min(received_at)",
        final=f"max({response_sort_struct_sql('status_code')})",
    )
    has_identifier = "identifier IS NOT NULL"
    totals = aggregate(
        per_product,
        group_keys,
        responses="sum(answers)",
        keyless=f"sum(IF({has_identifier}, 0, answers))",
        products="count(identifier)",
        accepted=f"count_if({has_identifier} AND {accepted('final.status_code')})",
        rejected=f"count_if({has_identifier} AND {rejected('final.status_code')})",
        unanswered=f"count_if({has_identifier} AND {unanswered('final.status_code')})",
        resent=f"count_if({has_identifier} AND answers > 1)",
        started_at="min(first_at)",
        ended_at="max(final.received_at)",
    )
    request_counts = aggregate(
        responses, group_keys, requests="count(DISTINCT request_id)"
    )
    leading_columns = [*group_keys, "responses", "requests"]
    trailing_columns = [
        column for column in totals.columns if column not in leading_columns
    ]
    return select_columns(
        totals.join(request_counts, group_keys), leading_columns + trailing_columns
    )


def with_errors(rejections: DataFrame) -> DataFrame:
    """Add an `errors` array of `property`, `attribute` and `message` structs to each rejection.

    A rejection without a well-formed error list falls back to one error with its own message.
    Missing and JSON null fields become null. Other non-string values are re-serialized as compact
    JSON, with fractions and exponents parsed as doubles, so `1.10` becomes '1.1'.
    """
    is_well_formed = (
        "size(listed) > 0 AND size(array_compact(listed)) = size(listed)"
        f" AND {is_single_json_container('errors_json', '[]')}"
    )
    fallback_expr = (
        "array(named_struct('property', NULL, 'attribute', NULL, 'message', message))"
    )
    parsed_df = rejections.selectExpr(
        "*", f"{parse_json_strict('errors_json', _ERROR_LIST_SCHEMA)} AS listed"
    )
    errors_expr = f"IF({is_well_formed}, listed, {fallback_expr}) AS errors"
    return parsed_df.selectExpr("* EXCEPT (listed)", errors_expr)


def count_rejection_causes(responses: DataFrame) -> DataFrame:
    """Count the errors parsed by `with_errors` per phase, property, attribute and message."""
    passthrough_columns = [
        "response_id",
        "run_id",
        "phase",
        "identifier",
        "received_at",
    ]
    rejections = responses.filter(rejected())
    errors = with_errors(
        deduplicate_responses(
            rejections, *passthrough_columns[1:], "message", "errors_json"
        )
    )
    # One row per response and distinct error, so that responses are counted without DISTINCT.
    causes = errors.selectExpr(
        "*", "explode(array_distinct(errors)) AS cause"
    ).selectExpr(
        *passthrough_columns,
        "cause.*",
        "size(errors) - size(array_remove(errors, cause)) AS repeats",
    )
    return aggregate(
        causes,
        ["phase", "property", "attribute", "message"],
        errors="sum(repeats)",
        responses="count(*)",
        products="count(DISTINCT identifier)",
        runs="count(DISTINCT run_id)",
        last_seen_at="max(received_at)",
    )


def rejections_by_vendor(responses: DataFrame, items: DataFrame) -> DataFrame:
    """Count answered responses and rejections per primary vendor, with its most rejected product."""
    answered_df = responses.filter(f"identifier IS NOT NULL AND NOT {unanswered()}")
    per_product = aggregate(
        deduplicate_responses(answered_df, "identifier", "status_code"),
        ["identifier"],
        answers="count(*)",
        refusals=f"count_if({rejected()})",
    )
    vendors = aggregate(
        items.selectExpr("rtrim(item_code) AS identifier", "primary_vendor_no"),
        ["identifier"],
        primary_vendor_no="min(rtrim(primary_vendor_no))",
    )
    return aggregate(
        per_product.join(vendors, "identifier"),
        ["primary_vendor_no"],
        responses="sum(answers)",
        rejections="sum(refusals)",
        rejection_rate="sum(refusals) / sum(answers)",
        products="count(*)",
        rejected_products="count_if(refusals > 0)",
        worst_identifier="min(IF(refusals > 0, struct(-refusals, identifier), NULL)).identifier",
    )


def find_phase_order_violations(responses: DataFrame) -> DataFrame:
    """Find products in each run that missed a phase or had associations answered before values."""
    identified_df = responses.filter(f"identifier IS NOT NULL AND {IN_EITHER_PHASE}")
    phase_stats = aggregate(
        deduplicate_responses(
            identified_df, "run_id", "identifier", "phase", "received_at"
        ),
        ["run_id", "identifier"],
        values_responses=f"count_if(phase = '{VALUES}')",
        associations_responses=f"count_if(phase = '{ASSOCIATIONS}')",
        last_values_at=f"max(received_at) FILTER (WHERE phase = '{VALUES}')",
        first_associations_at=f"min(received_at) FILTER (WHERE phase = '{ASSOCIATIONS}')",
    )
    problem_expr = """CASE WHEN values_responses = 0 THEN 'no_values'
                      WHEN associations_responses = 0 THEN 'no_associations'
                      WHEN first_associations_at < last_values_at THEN 'out_of_order'
                 END AS problem"""
    checked_df = phase_stats.selectExpr(
        "run_id", "identifier", problem_expr, "* EXCEPT (run_id, identifier)"
    )
    return checked_df.filter("problem IS NOT NULL")


def compute_rolling_product_counts(
    responses: DataFrame, days: int = 7, precision: int = 14
) -> DataFrame:
    """Compute rolling response counts and approximate sent and rejected product counts per phase.

    Each date's window spans `days` days. The log is scanned once to build daily HyperLogLog
    sketches; only these aggregates are replicated to later dates.
    """
    dated_df = responses.selectExpr("*", "CAST(received_at AS DATE) AS day")
    daily_df = aggregate(
        deduplicate_responses(dated_df, "phase", "day", "identifier", "status_code"),
        ["phase", "day"],
        responses="count(*)",
        sent=hll_sketch_sql("identifier", precision),
        refused=hll_sketch_sql("identifier", precision, where=rejected()),
    )
    rolling_df = aggregate(
        daily_df.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age").selectExpr(
            "*", "date_add(day, age) AS received_date"
        ),
        ["phase", "received_date"],
        responses="sum(responses)",
        approx_products="hll_sketch_estimate(hll_union_agg(sent))",
        approx_rejected="hll_sketch_estimate(hll_union_agg(refused))",
        is_active="bool_or(age = 0)",
    )
    return rolling_df.filter("is_active").drop("is_active")
