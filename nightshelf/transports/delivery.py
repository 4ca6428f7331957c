"""The transport interface and the per-task loop that sends payloads in batches."""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from http import HTTPStatus
from itertools import accumulate, count
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext


class PimResponse(NamedTuple):
    """The PIM's response to one payload. `errors_json` is the error list, serialized as JSON."""

    status_code: int | None
    message: str | None = None
    errors_json: str | None = None


class TransportError(OSError):
    """An entire request failed, so the status of its payloads is unknown."""


class RequestTooLarge(TransportError):
    """The PIM rejected a request as too large and accepted none of its payloads."""


# The response for a payload that is rejected as too large even when sent on its own.
TOO_LARGE_RESPONSE = PimResponse(
    HTTPStatus.REQUEST_ENTITY_TOO_LARGE.value, "payload too large"
)

# Sends one request: takes the phase and JSON payloads, and returns a response for each, in order.
# It raises an OSError, or an exception listed in `RequestLimits.request_errors`, if the request
# fails; any other exception is a bug and fails the job.
# Spark may run a task twice, so sending a payload must be idempotent.
Transport = Callable[[str, Sequence[str]], Sequence[PimResponse]]
RequestErrors = tuple[type[Exception], ...]

DELIVERY_SCHEMA = pa.schema(
    {
        "identifier": pa.string(),
        "request_id": pa.int64(),
        "received_at": pa.timestamp("us"),
        "status_code": pa.int32(),
        "message": pa.string(),
        "errors_json": pa.string(),
    }
)


def make_request(
    transport: Transport,
    phase: str,
    payloads: Sequence[str],
    errors: RequestErrors = (),
) -> Sequence[PimResponse]:
    """Send one request and return a response for each payload.

    If the request fails, each response has a null status code and the error message.
    `RequestTooLarge` is re-raised unless the request cannot be split further.
    """
    try:
        responses = transport(phase, payloads)
        if len(responses) != len(payloads):
            raise TransportError(
                f"{len(responses)} answers to {len(payloads)} payloads"
            )
        return responses
    except RequestTooLarge:
        if len(payloads) > 1:
            raise
        return [TOO_LARGE_RESPONSE]
    except (OSError, *errors) as error:
        return [PimResponse(None, str(error) or type(error).__name__)] * len(payloads)


class BatchSender:
    """Batches payloads into requests of at most `batch_size` payloads and `max_bytes` bytes.

    Request size is the UTF-8 size of the payloads plus one byte per separator. An oversized payload
    is sent on its own. A request rejected as too large is halved and retried until it fits, and the
    byte limit is lowered so that later multi-payload requests are smaller than the rejected one.
    """

    def __init__(
        self,
        transport: Transport,
        phase: str,
        batch_size: int,
        max_bytes: int,
        errors: RequestErrors = (),
    ) -> None:
        self._request = partial(make_request, transport, phase, errors=errors)
        self._batch_size = batch_size
        self._max_bytes = max_bytes

    def answers(self, payloads: pa.Array) -> Iterator[Sequence[PimResponse]]:
        """Send all payloads in order, yielding the responses for each request."""
        while len(payloads):
            responses = self._send_first(payloads[: self._batch_size])
            payloads = payloads[len(responses) :]
            yield responses

    def _send_first(self, payloads: pa.Array) -> Sequence[PimResponse]:
        payload_sizes = pc.binary_length(payloads).to_pylist()
        cumulative_sizes = list(
            accumulate(payload_sizes, lambda acc, size: acc + 1 + size)
        )
        num_payloads = max(bisect_right(cumulative_sizes, self._max_bytes), 1)
        while True:
            try:
                return self._request(payloads[:num_payloads].to_pylist())
            except RequestTooLarge:
                self._max_bytes = cumulative_sizes[num_payloads - 1] - 1
                num_payloads //= 2


def deliver(
    batches: Iterator[pa.RecordBatch], sender: BatchSender, first_task: int = 0
) -> Iterator[pa.RecordBatch]:
    """Send a task's `payload` column sequentially and yield batches with one row per payload.

    The upper 32 bits of each request ID hold the partition ID, offset by `first_task`.
    """
    request_ids = count((first_task + TaskContext.get().partitionId()) << 32)
    for batch in batches:
        rows = []
        for responses in sender.answers(batch["payload"]):
            request_metadata = (
                next(request_ids),
                datetime.now(UTC).replace(tzinfo=None),
            )
            rows.extend((*request_metadata, *response) for response in responses)
        if rows:
            yield pa.record_batch(
                [batch["identifier"], *zip(*rows)], schema=DELIVERY_SCHEMA
            )
