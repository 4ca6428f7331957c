"""A transport for a PIM's HTTP bulk endpoint, authenticated with the OAuth 2 password grant."""

import base64
import json
import os
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from typing import Any, Self
from urllib.error import HTTPError
from urllib.request import Request, urlopen

from nightshelf.transports.delivery import PimResponse, RequestTooLarge, TransportError
from nightshelf.transports.stand_in import simulate_response

LOGIN_ENV_VARS = (
    "PIM_BASE_URL",
    "PIM_CLIENT_ID",
    "PIM_SECRET",
    "PIM_USERNAME",
    "PIM_PASSWORD",
)


def over_network(request: Request, timeout: float) -> bytes:
    """Send an HTTP request and return the response body."""
    with urlopen(request, timeout=timeout) as response:
        return response.read()


def in_process(request: Request, timeout: float) -> bytes:
    """Return a simulated PIM response body without making a network call."""
    if request.get_method() == "POST":
        return b'{"access_token": "dry-run"}'
    documents = map(json.loads, request.data.split(b"\n"))
    lines = (
        {"identifier": d["identifier"], **simulate_response(d)._asdict()}
        for d in documents
    )
    return "\n".join(map(json.dumps, lines)).encode()


@dataclass
class RemotePim:
    """Sends payloads as JSON lines in a PATCH request and receives one JSON line per payload.

    Each task authenticates once, and again when its token expires. Rate limiting, server errors and
    connection errors are retried with exponential backoff, up to `attempts` tries in total.
    """

    base_url: str
    client_id: str = field(repr=False)
    secret: str = field(repr=False)
    username: str = field(repr=False)
    password: str = field(repr=False)
    token_path: str = "/api/oauth/v1/token"
    products_path: str = "/api/rest/v1/products"
    content_type: str = "application/x-ndjson"
    timeout_seconds: float = 60
    attempts: int = 4
    first_pause_seconds: float = 1
    exchange: Callable[[Request, float], bytes] = field(
        default=over_network, repr=False
    )
    _token: str | None = field(default=None, init=False, repr=False)

    @classmethod
    def from_environment(cls, **settings: Any) -> Self:
        """Create a client with the URL and credentials from the variables in `LOGIN_ENV_VARS`."""
        if missing := [name for name in LOGIN_ENV_VARS if not os.environ.get(name)]:
            raise ValueError(f"set the environment variables {', '.join(missing)}")
        return cls(*(os.environ[name] for name in LOGIN_ENV_VARS), **settings)

    @classmethod
    def dry_run(cls) -> Self:
        """Create a client that builds requests and parses simulated responses, sending nothing."""
        return cls("https://dry-run.invalid", "", "", "", "", exchange=in_process)

    def __call__(self, phase: str, payloads: Sequence[str]) -> list[PimResponse]:
        try:
            response_body = self._patch_with_retries("\n".join(payloads).encode())
            lines = [
                json.loads(line) for line in response_body.splitlines() if line.strip()
            ]
            responses = {
                line.get("identifier"): _parse_response(line) for line in lines
            }
        except (
            HTTPException,
            ValueError,
            TypeError,
            KeyError,
            AttributeError,
        ) as error:
            raise TransportError(f"unreadable reply: {error!r}") from error
        fallback = PimResponse(None, "the reply has no line for this product")
        return [
            responses.get(json.loads(payload)["identifier"], fallback)
            for payload in payloads
        ]

    def _patch_with_retries(self, body: bytes) -> bytes:
        for attempt in range(self.attempts - 1):
            try:
                return self._patch(body)
            except HTTPError as error:
                if error.code == HTTPStatus.UNAUTHORIZED and self._token:
                    self._token = None
                    continue
                if error.code != HTTPStatus.TOO_MANY_REQUESTS and error.code < 500:
                    raise
            except RequestTooLarge:
                raise
            except (OSError, HTTPException):
                pass
            time.sleep(self.first_pause_seconds * 2**attempt)
        return self._patch(body)

    def _patch(self, body: bytes) -> bytes:
        self._token = self._token or self._log_in()
        headers = {
            "Authorization": f"Bearer {self._token}",
            "Content-Type": self.content_type,
        }
        try:
            return self._call("PATCH", self.products_path, body, headers)
        except HTTPError as error:
            if error.code == HTTPStatus.REQUEST_ENTITY_TOO_LARGE:
                raise RequestTooLarge(f"{len(body)} bytes") from error
            raise

    def _log_in(self) -> str:
        credentials = base64.b64encode(
            f"{self.client_id}:{self.secret}".encode()
        ).decode()
        headers = {
            "Authorization": f"Basic {credentials}",
            "Content-Type": "application/json",
        }
        grant = {
            "grant_type": "password",
            "username": self.username,
            "password": self.password,
        }
        response_body = self._call(
            "POST", self.token_path, json.dumps(grant).encode(), headers
        )
        return json.loads(response_body)["access_token"]

    def _call(
        self, method: str, path: str, body: bytes, headers: dict[str, str]
    ) -> bytes:
        request = Request(
            self.base_url.rstrip("/") + path, body, headers, method=method
        )
        return self.exchange(request, self.timeout_seconds)


def _parse_response(line: dict[str, Any]) -> PimResponse:
    status, message, errors = (
        line.get(name) for name in ("status_code", "message", "errors")
    )
    return PimResponse(
        None if status is None else int(status),
        None if message is None else str(message),
        json.dumps(errors) if errors else None,
    )
