import json
from urllib.error import HTTPError

import pyarrow as pa
import pytest

from nightshelf.plans.publishing import publish_to_remote_pim
from nightshelf.plans.publishing_sql import PUBLISH_DOCUMENTS_SQL
from nightshelf.transports.delivery import (
    TOO_LARGE_RESPONSE,
    PimResponse,
    BatchSender,
    make_request,
)
from nightshelf.transports.remote import LOGIN_ENV_VARS, RemotePim
from tests.support import assert_matches_sql, collect_multiset

# All credentials, tokens and responses in this file are fake.
PAYLOADS = ['{"identifier":"A"}', '{"identifier":"B"}']
TOKEN_RESPONSE = b'{"access_token": "first"}'
ALL_ACCEPTED_RESPONSE = (
    b'{"identifier":"A","status_code":204}\n{"identifier":"B","status_code":201}\n'
)


def make_http_error(code):
    return HTTPError("https://pim.example", code, "refused", None, None)


def make_mock_client(*responses):
    """Return a client that receives the given responses in order, and a list recording its requests."""
    requests, pending_responses = [], list(responses)

    def mock_exchange(request, timeout):
        requests.append(request)
        if isinstance(response := pending_responses.pop(0), Exception):
            raise response
        return response

    credentials = ("https://pim.example/", "id", "made-up", "user", "made-up")
    return (
        RemotePim(
            *credentials, attempts=3, first_pause_seconds=0, exchange=mock_exchange
        ),
        requests,
    )


def test_authenticates_once_and_sends_one_payload_per_line():
    pim, requests = make_mock_client(
        TOKEN_RESPONSE, ALL_ACCEPTED_RESPONSE, ALL_ACCEPTED_RESPONSE
    )
    assert (
        pim("values", PAYLOADS)
        == pim("values", PAYLOADS)
        == [PimResponse(204), PimResponse(201)]
    )
    assert [request.get_method() for request in requests] == ["POST", "PATCH", "PATCH"]
    assert json.loads(requests[0].data)["username"] == "user"
    assert requests[1].full_url == "https://pim.example/api/rest/v1/products"
    assert requests[1].get_header("Authorization") == "Bearer first"
    assert requests[1].data.decode().split("\n") == PAYLOADS


def test_responses_match_by_identifier_and_missing_response_has_no_status():
    errors = [{"attribute": "UPC"}]
    line = {"identifier": "B", "status_code": 422, "message": "no", "errors": errors}
    pim, _ = make_mock_client(TOKEN_RESPONSE, json.dumps(line).encode())
    missing, rejected = pim("values", PAYLOADS)
    assert missing.status_code is None
    assert rejected == PimResponse(422, "no", '[{"attribute": "UPC"}]')


def test_refreshes_expired_token():
    pim, requests = make_mock_client(
        TOKEN_RESPONSE,
        make_http_error(401),
        b'{"access_token": "second"}',
        ALL_ACCEPTED_RESPONSE,
    )
    assert pim("values", PAYLOADS)[0] == PimResponse(204)
    assert requests[-1].get_header("Authorization") == "Bearer second"


def test_retries_on_rate_limit_and_connection_reset():
    pim, _ = make_mock_client(
        TOKEN_RESPONSE,
        make_http_error(429),
        ConnectionResetError(),
        ALL_ACCEPTED_RESPONSE,
    )
    assert pim("values", PAYLOADS)[0] == PimResponse(204)


@pytest.mark.parametrize(
    ("replies", "error"),
    [
        (
            [
                TOKEN_RESPONSE,
                make_http_error(503),
                make_http_error(503),
                make_http_error(503),
            ],
            "503",
        ),
        ([TOKEN_RESPONSE, make_http_error(400)], "400"),
        ([make_http_error(401)], "401"),
        ([TOKEN_RESPONSE, b"<html>"], "unreadable reply"),
        (
            [TOKEN_RESPONSE, b'{"identifier": "A", "status_code": "fine"}'],
            "unreadable reply",
        ),
    ],
)
def test_permanent_request_failure_leaves_payloads_without_status(replies, error):
    pim, requests = make_mock_client(*replies)
    responses = make_request(pim, "values", PAYLOADS)
    assert [response.status_code for response in responses] == [None, None]
    assert error in responses[0].message
    assert len(requests) == len(replies)


def test_reads_credentials_from_environment_and_omits_password_from_repr(monkeypatch):
    for name in LOGIN_ENV_VARS:
        monkeypatch.setenv(name, f"made-up {name}")
    pim = RemotePim.from_environment()
    assert pim.password == "made-up PIM_PASSWORD"
    assert "PIM_PASSWORD" not in repr(pim)

    monkeypatch.delenv("PIM_SECRET")
    with pytest.raises(ValueError, match="PIM_SECRET"):
        RemotePim.from_environment()


def test_publish_without_base_url_is_marked_as_dry_run(spark, awkward_dir, monkeypatch):
    monkeypatch.delenv("PIM_BASE_URL", raising=False)
    responses = publish_to_remote_pim(spark, awkward_dir)
    assert set(collect_multiset(responses, "sent_to")) == {("https://dry-run.invalid",)}
    assert_matches_sql(responses.drop("sent_to"), PUBLISH_DOCUMENTS_SQL, awkward_dir)


def test_oversized_request_is_split_in_half_instead_of_retried():
    pim, requests = make_mock_client(
        TOKEN_RESPONSE,
        make_http_error(413),
        make_http_error(413),
        ALL_ACCEPTED_RESPONSE,
    )
    response_batches = BatchSender(pim, "values", 100, 10**6).answers(
        pa.array(PAYLOADS)
    )
    assert list(response_batches) == [[TOO_LARGE_RESPONSE], [PimResponse(201)]]
    sent_batches = [request.data.decode().split("\n") for request in requests[1:]]
    assert sent_batches == [PAYLOADS, PAYLOADS[:1], PAYLOADS[1:]]
