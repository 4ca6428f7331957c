"""Upsert documents into the PIM from parallel tasks.

Requests are sent only by the action that writes their responses. Everything this module returns
is read back from storage, so evaluating a result never resends a request.
"""

from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from nightshelf.functions.sql import literal
from nightshelf.functions.status import accepted
from nightshelf.model.phases import PHASES, WHOLE_DOCUMENT
from nightshelf.operators.columns import aggregate, select_columns
from nightshelf.operators.documents import payload_json_sql
from nightshelf.sinks.outputs import STORED_RESPONSE, Outputs
from nightshelf.storage.published import is_published
from nightshelf.transports.delivery import (
    DELIVERY_SCHEMA,
    RequestErrors,
    BatchSender,
    Transport,
    deliver,
)


@dataclass(frozen=True)
class RequestLimits:
    """Limits on payloads per request, bytes per request and concurrent requests.

    If the PIM has a lower size limit, each task incurs a few rejected requests; see `BatchSender`.

    Without `max_concurrent`, each running task has one request in flight. With it, a phase is sent
    in waves of that many tasks, each handling up to about `payloads_per_task` payloads.
    `request_errors` lists the exceptions besides `OSError` that signal a failed transport request.
    """

    batch_size: int = 100
    max_concurrent: int | None = None
    payloads_per_task: int = 10_000
    request_errors: RequestErrors = ()
    max_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        limits = (
            self.batch_size,
            self.max_concurrent,
            self.payloads_per_task,
            self.max_bytes,
        )
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("request limits must be at least 1")


def publish_phase(
    documents: DataFrame,
    phase: str,
    transport: Transport,
    outputs: Outputs,
    run_id: int,
    limits: RequestLimits = RequestLimits(),
    attempt: int = 1,
) -> None:
    """Send each document's payload for one phase and store a response per payload.

    A failed request produces responses with a null status and does not fail the task. If Spark
    runs a task twice, its requests are resent but only one set of responses is kept.

    With `max_concurrent`, payloads are first written using all cores. A wave's responses are
    published atomically and act as its checkpoint, so retrying the run sends only unfinished waves.
    """
    sender = BatchSender(
        transport, phase, limits.batch_size, limits.max_bytes, limits.request_errors
    )
    send = partial(deliver, sender=sender)

    def build_responses(payloads: DataFrame, first_task: int = 0) -> DataFrame:
        schema = from_arrow_schema(DELIVERY_SCHEMA, prefer_timestamp_ntz=True)
        responses = payloads.mapInArrow(
            partial(send, first_task=first_task), schema
        ).selectExpr(
            "*",
            f"xxhash64({run_id}L, {literal(phase)}, identifier) AS response_id",
            f"{run_id}L AS run_id",
            f"{literal(phase)} AS phase",
            f"{attempt} AS attempt",
        )
        return select_columns(responses, STORED_RESPONSE.names)

    payloads = documents.selectExpr(
        "identifier", f"{payload_json_sql(phase)} AS payload"
    )
    if not (num_tasks := limits.max_concurrent):
        outputs.write_responses(build_responses(payloads), run_id, phase)
        return
    payload_paths = outputs.payload_files(
        payloads, run_id, phase, limits.payloads_per_task
    )
    for wave, paths in enumerate(batched(payload_paths, num_tasks)):
        if not is_published(
            outputs.spark, outputs.path("responses", run_id, phase, wave)
        ):
            wave_df = outputs.spark.read.schema(payloads.schema).parquet(*paths)
            responses = build_responses(
                wave_df.repartition(num_tasks), first_task=wave * num_tasks
            )
            outputs.write_responses(responses, run_id, phase, wave)


def publish(
    documents: DataFrame,
    transport: Transport,
    outputs: Outputs,
    run_id: int,
    limits: RequestLimits = RequestLimits(),
) -> DataFrame:
    """Send all values, then all associations regardless of failures, and return the responses.

    `documents` is evaluated once per phase, so build it from materialized rows.
    """
    for phase in PHASES:
        publish_phase(documents, phase, transport, outputs, run_id, limits)
    return outputs.responses(run_id)


def get_product_outcomes(responses: DataFrame) -> DataFrame:
    """Return each product's two phase statuses and outcome ('accepted' or 'failed') for one run.

    A whole-document upsert has a single response, so both of its phase statuses are null.
    """
    phases = (*PHASES, WHOLE_DOCUMENT)
    status_aggs = {
        f"{p}_status": f"max(status_code) FILTER (WHERE phase = '{p}')" for p in phases
    }
    *phase_columns, document_column = status_aggs
    is_accepted = (
        f"{' AND '.join(map(accepted, phase_columns))} OR {accepted(document_column)}"
    )
    outcome_sql = f"IF({is_accepted}, 'accepted', 'failed') AS outcome"
    statuses = aggregate(responses, ["identifier"], **status_aggs)
    return statuses.selectExpr("identifier", *phase_columns, outcome_sql)


def upsert_per_item(
    documents: DataFrame,
    transport: Transport,
    outputs: Outputs,
    run_id: int,
    max_concurrent: int | None = None,
) -> DataFrame:
    """Upsert each whole document in a separate request to isolate failures.

    Failures are written to the `item_errors` CSV log. Returns each identifier with `delivered`,
    its logged `error` and the run's total `fail_count`.
    """
    limits = RequestLimits(batch_size=1, max_concurrent=max_concurrent)
    publish_phase(documents, WHOLE_DOCUMENT, transport, outputs, run_id, limits)
    responses = outputs.responses(run_id).where(f"phase = '{WHOLE_DOCUMENT}'")
    errors = outputs.log_item_errors(run_id)
    delivered = responses.where(accepted()).selectExpr(
        "identifier", "true AS delivered"
    )
    outcomes = delivered.unionByName(
        errors.selectExpr("*", "false AS delivered"), allowMissingColumns=True
    )
    fail_count = responses.where(f"NOT {accepted()}").count()
    return outcomes.selectExpr("*", f"{fail_count}L AS fail_count")
