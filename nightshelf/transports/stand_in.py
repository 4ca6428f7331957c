"""Fake PIM transports for dry runs and failure simulation."""

import json
import re
from collections.abc import Sequence
from typing import Any

from nightshelf.transports.delivery import (
    PimResponse,
    RequestTooLarge,
    Transport,
    TransportError,
)

ACCEPTED_RESPONSE = PimResponse(204)
MAX_DESCRIPTION_LENGTH = 4000

_UPC_PATTERN = re.compile("[0-9]{12}")


def _get_attribute_value(document: dict[str, Any], attribute_code: str) -> Any:
    entries = document.get("values", {}).get(attribute_code)
    return entries[0]["data"] if entries else None


def simulate_response(document: dict[str, Any]) -> PimResponse:
    """Validate a document against the two rules that most often cause a PIM to reject a payload."""
    upc = _get_attribute_value(document, "UPC")
    if upc is not None and not _UPC_PATTERN.fullmatch(upc):
        return PimResponse(422, "bad UPC")
    if any(
        "" in assoc["products"] for assoc in document.get("associations", {}).values()
    ):
        return PimResponse(422, "empty product code")
    return ACCEPTED_RESPONSE


def stand_in_pim(phase: str, payloads: Sequence[str]) -> list[PimResponse]:
    """Simulate a bulk endpoint that validates each payload independently."""
    return [simulate_response(json.loads(payload)) for payload in payloads]


def accepting_pim(phase: str, payloads: Sequence[str]) -> list[PimResponse]:
    """Accept every payload without validation."""
    return [ACCEPTED_RESPONSE] * len(payloads)


def single_item_pim(phase: str, payloads: Sequence[str]) -> list[PimResponse]:
    """Simulate a single-product endpoint, where a rejected payload fails the request."""
    (payload,) = payloads
    document = json.loads(payload)
    if (
        len(_get_attribute_value(document, "TextOnlyDescription") or "")
        > MAX_DESCRIPTION_LENGTH
    ):
        raise TransportError("payload too large")
    response = simulate_response({"values": document["values"]})
    if response != ACCEPTED_RESPONSE:
        raise TransportError(response.message)
    return [response]


def with_outage(transport: Transport, during: str, error: str) -> Transport:
    """Wrap a transport so that every request fails in the phase given by `during`."""

    def send(phase: str, payloads: Sequence[str]) -> Sequence[PimResponse]:
        if phase == during:
            raise TransportError(error)
        return transport(phase, payloads)

    return send


def with_size_limit(transport: Transport, max_bytes: int) -> Transport:
    """Wrap a transport to simulate a gateway that rejects request bodies over `max_bytes`."""

    def send(phase: str, payloads: Sequence[str]) -> Sequence[PimResponse]:
        if len("\n".join(payloads).encode()) > max_bytes:
            raise RequestTooLarge
        return transport(phase, payloads)

    return send
