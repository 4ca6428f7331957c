"""Failure analysis over time: open failures, rejection durations, outages and failure rates.

None of these operators sorts a product's entire history in a single task.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.status import accepted, rejected, unanswered
from nightshelf.functions.times import time_literal, time_slot, seconds_between
from nightshelf.operators.columns import aggregate
from nightshelf.operators.responses import RESPONSE_DEDUP_KEYS, response_sort_struct_sql
from nightshelf.operators.skew import join_skewed_to_aggregate
from nightshelf.storage.scratch import materialize

_PRODUCT_PHASE_KEYS = ["identifier", "phase"]
_WINDOW_KEYS = ["phase", "window_start", "window_end"]


def _deduplicate_joined_responses(joined_df: DataFrame) -> DataFrame:
    """Deduplicate responses after a join on product.

    Shuffling by id redistributes the rows of a constantly failing product, and lets adaptive
    query execution split that product's skewed join partition.
    """
    return joined_df.dropDuplicates(RESPONSE_DEDUP_KEYS)


def failing_products(responses: DataFrame) -> DataFrame:
    """Return each product and phase whose `latest` response failed, with its `last_accepted`."""
    latest_status_df = aggregate(
        responses.filter("identifier IS NOT NULL"),
        _PRODUCT_PHASE_KEYS,
        latest=f"max({response_sort_struct_sql('run_id', 'status_code', 'message')})",
        last_accepted=f"max({response_sort_struct_sql()}) FILTER (WHERE {accepted()})",
    )
    return latest_status_df.filter(f"NOT {accepted('latest.status_code')}")


def open_failures(responses: DataFrame) -> DataFrame:
    """Return failing products with their latest response and failure counts since last accepted."""
    failing_df = materialize(failing_products(responses), "failing-products")
    open_failures_df = _deduplicate_joined_responses(
        responses.filter(f"NOT {accepted()}")
        .join(failing_df.drop("latest"), _PRODUCT_PHASE_KEYS)
        .filter(
            f"last_accepted IS NULL OR {response_sort_struct_sql()} > last_accepted"
        )
    )
    counts_df = aggregate(
        open_failures_df,
        _PRODUCT_PHASE_KEYS,
        failures="count(*)",
        failed_runs="count(DISTINCT run_id)",
        failing_since="min(received_at)",
    )
    return failing_df.join(counts_df, _PRODUCT_PHASE_KEYS).selectExpr(
        *_PRODUCT_PHASE_KEYS,
        "latest.run_id",
        "latest.status_code",
        "latest.message",
        "failures",
        "failed_runs",
        "failing_since",
        "last_accepted.received_at AS last_accepted_at",
    )


def with_retention_reason(responses: DataFrame, cutoff: datetime) -> DataFrame:
    """Deduplicate responses and add `kept_because`, the reason to retain each one, or null.

    The reason is 'recent' if the run has any response at or after `cutoff`. Otherwise it is
    'last_accepted' for the latest accepted response per product and phase, or 'open_failure' for
    a failure with no later accepted response.
    """
    is_recent_expr = f"max(received_at) >= {time_literal(cutoff)}"
    with_recency_df = join_skewed_to_aggregate(
        responses, aggregate(responses, ["run_id"], is_recent=is_recent_expr), "run_id"
    )
    accepted_df = responses.filter(f"identifier IS NOT NULL AND {accepted()}")
    last_accepted_df = aggregate(
        accepted_df,
        _PRODUCT_PHASE_KEYS,
        last_accepted=f"max({response_sort_struct_sql()})",
    )
    reason_expr = f"""CASE WHEN is_recent THEN 'recent' WHEN identifier IS NULL THEN NULL
                      WHEN {response_sort_struct_sql()} = last_accepted THEN 'last_accepted'
                      WHEN {response_sort_struct_sql()} < last_accepted THEN NULL ELSE 'open_failure' END"""
    joined_df = join_skewed_to_aggregate(
        with_recency_df, last_accepted_df, _PRODUCT_PHASE_KEYS, "left"
    )
    return _deduplicate_joined_responses(
        joined_df.selectExpr(*responses.columns, f"{reason_expr} AS kept_because")
    )


def find_rejection_episodes(responses: DataFrame, slot_seconds: int = 60) -> DataFrame:
    """Find episodes of consecutive rejections per product and phase, and when each was fixed.

    Episodes are first numbered within time slots, which spreads a skewed product over many tasks.
    One summary row per slot then provides the offset: the number of earlier episodes. The result
    does not depend on `slot_seconds`.
    """
    slot_keys = [*_PRODUCT_PHASE_KEYS, "slot"]
    answered_df = responses.filter(f"NOT {unanswered()}").selectExpr(
        "*", f"{rejected()} AS refused"
    )
    rejected_keys_df = (
        answered_df.filter("refused AND identifier IS NOT NULL")
        .select(*_PRODUCT_PHASE_KEYS)
        .distinct()
    )
    slot_window = (
        f"OVER (PARTITION BY {', '.join(slot_keys)} ORDER BY received_at, response_id)"
    )
    numbered_df = (
        _deduplicate_joined_responses(
            join_skewed_to_aggregate(answered_df, rejected_keys_df, _PRODUCT_PHASE_KEYS)
        )
        .selectExpr("*", f"{time_slot('received_at', slot_seconds)} AS slot")
        .selectExpr(
            "*",
            f"lag(refused) {slot_window} AS before",
            f"lead(refused) {slot_window} AS after",
        )
        .selectExpr(
            "*", f"count_if(refused AND before IS NOT TRUE) {slot_window} AS local_no"
        )
    )
    required_columns = (
        *slot_keys,
        "run_id",
        "received_at",
        "refused",
        "before",
        "after",
        "local_no",
    )
    numbered_df = materialize(
        numbered_df.select(*required_columns), "numbered-responses"
    )
    cross_slot_window = (
        f"OVER (PARTITION BY {', '.join(_PRODUCT_PHASE_KEYS)} ORDER BY slot)"
    )
    offsets_df = (
        aggregate(
            numbered_df,
            slot_keys,
            episodes="max(local_no)",
            opens_refused="bool_or(refused AND before IS NULL)",
            ends_refused="bool_or(refused AND after IS NULL)",
        )
        .selectExpr("*", f"lag(ends_refused, 1, false) {cross_slot_window} AS inherits")
        .selectExpr(
            "*",
            f"sum(episodes - int(inherits AND opens_refused)) {cross_slot_window} - episodes AS earlier",
        )
        .filter("episodes > 0 OR inherits")
    )
    episode_responses_df = numbered_df.join(offsets_df, slot_keys).selectExpr(
        "*", "earlier + local_no AS episode_no"
    )
    episodes_df = aggregate(
        episode_responses_df.filter("episode_no > 0"),
        [*_PRODUCT_PHASE_KEYS, "episode_no"],
        started_at="min(received_at) FILTER (WHERE refused)",
        rejections="count_if(refused)",
        runs="count(DISTINCT IF(refused, run_id, NULL))",
        fixed_at="min(received_at) FILTER (WHERE NOT refused)",
    )
    return episodes_df.selectExpr(
        "*", f"{seconds_between('started_at', 'fixed_at')} AS seconds_to_fix"
    )


def window_counts(
    responses: DataFrame, minutes: int = 30, every: int = 10
) -> DataFrame:
    """Count responses and failures per phase and sliding window. The input must be deduplicated."""
    window_expr = f"window(received_at, '{minutes} minutes', '{every} minutes') AS span"
    return aggregate(
        responses.selectExpr("phase", "status_code", window_expr).selectExpr(
            "*", "span.start AS window_start", "span.end AS window_end"
        ),
        _WINDOW_KEYS,
        responses="count(*)",
        rejected=f"count_if({rejected()})",
        unanswered=f"count_if({unanswered()})",
    )


def merge_window_counts(counts: DataFrame) -> DataFrame:
    """Sum partial `window_counts` results, which must come from non-overlapping parts of a log."""
    sum_exprs = {
        metric: f"sum({metric})" for metric in ("responses", "rejected", "unanswered")
    }
    return aggregate(counts, _WINDOW_KEYS, **sum_exprs)


def with_failure_rate(counts: DataFrame) -> DataFrame:
    """Add a `failure_rate` column to the output of `window_counts`."""
    return counts.selectExpr("*", "(rejected + unanswered) / responses AS failure_rate")


def failure_rates(
    responses: DataFrame, minutes: int = 30, every: int = 10
) -> DataFrame:
    """Compute the failure rate per phase and sliding window. The input must be deduplicated."""
    return with_failure_rate(window_counts(responses, minutes, every))


def outages(responses: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Sessionize unanswered responses at most `gap_minutes` apart into outages.

    The input must be deduplicated. Responses in the same `gap_minutes` time slot always belong to
    the same outage, so only each slot's first and last timestamps are sessionized. The number of
    these timestamps depends on the time range covered, not on the size of the log.
    """
    unanswered_df = responses.filter(unanswered()).selectExpr(
        "*", f"{time_slot('received_at', gap_minutes * 60)} AS slot"
    )
    slot_bounds_df = aggregate(
        unanswered_df, ["slot"], edges="array(min(received_at), max(received_at))"
    )
    session_expr = f"session_window(edge, '{gap_minutes} minutes')"
    sessions = slot_bounds_df.selectExpr("slot", "explode(edges) AS edge").groupBy(
        F.expr(session_expr)
    )
    outage_slots_df = sessions.agg(
        F.expr("min(slot) AS outage"), F.expr("max(slot) AS last_slot")
    ).selectExpr("outage", "explode(sequence(outage, last_slot)) AS slot")
    return aggregate(
        unanswered_df.join(outage_slots_df, "slot"),
        ["outage"],
        started_at="min(received_at)",
        ended_at="max(received_at)",
        responses="count(*)",
        requests="count(DISTINCT request_id)",
        products="count(DISTINCT identifier)",
    ).drop("outage")
