import time
from http.client import HTTPException, IncompleteRead
from pathlib import Path

import pyarrow as pa
import pytest

from nightshelf.model.schemas import SNAPSHOT
from nightshelf.operators.documents import build_documents
from nightshelf.sinks.outputs import Outputs
from nightshelf.sinks.publish import (
    RequestLimits,
    get_product_outcomes,
    publish,
    upsert_per_item,
)
from nightshelf.transports.delivery import TOO_LARGE_RESPONSE, BatchSender, make_request
from nightshelf.transports.stand_in import (
    ACCEPTED_RESPONSE,
    accepting_pim,
    single_item_pim,
    with_size_limit,
)
from tests.recording import RecordingTransport
from tests.support import collect_multiset, collect_dict, create_df

CODES = [f"P{number:02d}" for number in range(20)]


@pytest.fixture
def documents(spark):
    rows = [
        {"item_code": code, "udf_upc": "12" if code == "P03" else None}
        for code in CODES
    ]
    return build_documents(create_df(spark, SNAPSHOT, rows).repartition(4))


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "output"))


def test_sends_values_before_associations_once_in_bounded_batches(
    documents, outputs, tmp_path
):
    pim = RecordingTransport(tmp_path / "requests")
    responses = publish(
        documents, pim.transport, outputs, 1, RequestLimits(batch_size=3)
    )
    outcomes = collect_dict(get_product_outcomes(responses), "identifier", "outcome")
    assert outcomes == dict.fromkeys(CODES, "accepted") | {"P03": "failed"}
    assert responses.select("response_id").distinct().count() == 40

    values = pim.requests("values")
    associations = pim.requests("associations")
    assert pim.sent("values") == pim.sent("associations") == CODES
    assert max(len(request["payloads"]) for request in values + associations) == 3
    assert max(r["closed"] for r in values) < min(r["opened"] for r in associations)
    assert list(values[0]["payloads"][0]) == ["identifier", "enabled", "values"]
    assert list(associations[0]["payloads"][0]) == ["identifier", "associations"]


def test_respects_max_concurrent_requests(documents, outputs, tmp_path):
    def slow_transport(phase, payloads):
        time.sleep(0.05)
        return accepting_pim(phase, payloads)

    pim = RecordingTransport(tmp_path / "requests", slow_transport)
    publish(
        documents,
        pim.transport,
        outputs,
        1,
        RequestLimits(batch_size=1, max_concurrent=2),
    )
    requests = pim.requests()
    in_flight_counts = (
        sum(r["opened"] <= request["opened"] < r["closed"] for r in requests)
        for request in requests
    )
    assert max(in_flight_counts) <= 2


def test_failed_request_affects_only_its_own_payloads(documents, outputs, tmp_path):
    def flaky_transport(phase, payloads):
        if phase == "values" and any('"P07"' in payload for payload in payloads):
            raise TimeoutError("no answer")
        return accepting_pim(phase, payloads)

    pim = RecordingTransport(tmp_path / "requests", flaky_transport)
    responses = publish(
        documents, pim.transport, outputs, 1, RequestLimits(batch_size=2)
    )
    batches = ({p["identifier"] for p in r["payloads"]} for r in pim.requests("values"))
    failed_batch = next(batch for batch in batches if "P07" in batch)
    transport_errors = responses.filter("status_code IS NULL")
    assert collect_dict(transport_errors, "identifier", "message") == dict.fromkeys(
        failed_batch, "no answer"
    )
    assert responses.count() == 40


def test_task_retry_does_not_duplicate_responses(documents, outputs, tmp_path):
    crash_marker = tmp_path / "crashed"

    def fail_once(phase, payloads):
        if (
            any('"P15"' in payload for payload in payloads)
            and not crash_marker.exists()
        ):
            crash_marker.touch()
            raise RuntimeError("the executor is gone")
        return accepting_pim(phase, payloads)

    pim = RecordingTransport(tmp_path / "requests", fail_once)
    responses = publish(
        documents, pim.transport, outputs, 1, RequestLimits(batch_size=1)
    )
    assert pim.sent("values").count("P15") == 2
    assert list(collect_multiset(responses, "identifier", "phase").values()) == [1] * 40


def test_interrupted_phase_resends_only_uncommitted_payloads(
    documents, outputs, tmp_path
):
    limits = RequestLimits(batch_size=1, max_concurrent=2, payloads_per_task=3)
    first_attempt_dir = tmp_path / "first try"

    def failing_transport(phase, payloads):
        if len(list(first_attempt_dir.iterdir())) >= 13:
            raise RuntimeError("the cluster is gone")
        return accepting_pim(phase, payloads)

    with pytest.raises(Exception, match="the cluster is gone"):
        publish(
            documents,
            RecordingTransport(first_attempt_dir, failing_transport).transport,
            outputs,
            1,
            limits,
        )
    committed_ids = set(collect_dict(outputs.responses(1), "identifier", "phase"))
    assert 13 - 2 * 3 < len(committed_ids) <= 14

    pim = RecordingTransport(tmp_path / "second try")
    responses = publish(documents, pim.transport, outputs, 1, limits)
    assert pim.sent("values") == sorted(set(CODES) - committed_ids)
    assert list(collect_multiset(responses, "identifier", "phase").values()) == [1] * 40
    assert len(collect_multiset(responses, "phase", "request_id")) == 40


def test_configured_exception_type_is_stored_as_transport_error(documents, outputs):
    def raise_incomplete_read(phase, payloads):
        raise IncompleteRead(b"")

    limits = RequestLimits(request_errors=(HTTPException,))
    responses = publish(documents, raise_incomplete_read, outputs, 1, limits)
    assert collect_multiset(responses, "status_code", "message") == {
        (None, "IncompleteRead(0 bytes read)"): 40
    }
    with pytest.raises(IncompleteRead):
        make_request(raise_incomplete_read, "values", ["{}"])


def test_too_few_responses_fail_the_request():
    responses = make_request(lambda phase, payloads: [], "values", ["{}"])
    assert [(r.status_code, r.message) for r in responses] == [
        (None, "0 answers to 1 payloads")
    ]


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        RequestLimits(batch_size=0)


def test_per_item_upserts_make_one_request_each_and_log_failures(
    documents, outputs, tmp_path
):
    pim = RecordingTransport(tmp_path / "requests", single_item_pim)
    results = upsert_per_item(documents, pim.transport, outputs, 1)
    assert [len(request["payloads"]) for request in pim.requests()] == [1] * 20
    assert collect_multiset(results, "delivered", "error", "fail_count") == {
        (True, None, 1): 19,
        (False, "bad UPC", 1): 1,
    }
    (log_dir,) = outputs.locate("item_errors")
    log_text = "".join(part.read_text() for part in Path(log_dir).glob("part-*"))
    assert "P03,bad UPC" in log_text


def send(payloads, max_bytes, pim_bytes):
    """Send payloads to a size-limited stub PIM and return the responses and all requests made."""
    requests = []

    def recording_transport(phase, batch):
        requests.append(batch)
        return with_size_limit(accepting_pim, pim_bytes)(phase, batch)

    response_batches = BatchSender(
        recording_transport, "values", 100, max_bytes
    ).answers(pa.array(payloads))
    return [
        response for responses in response_batches for response in responses
    ], requests


def test_batches_up_to_byte_limit_and_sends_oversized_payload_alone():
    payloads = ["éé", "abcde", "a", "x" * 11, "abcde", "abcde", "b"]
    responses, requests = send(payloads, max_bytes=10, pim_bytes=99)
    assert requests == [["éé", "abcde"], ["a"], ["x" * 11], ["abcde"], ["abcde", "b"]]
    assert responses == [ACCEPTED_RESPONSE] * 7


@pytest.mark.parametrize("place", [0, 37, 99])
def test_oversized_payload_does_not_fail_rest_of_batch(place):
    payloads = ["x" * (5_000 if i == place else 9) for i in range(100)]
    responses, requests = send(payloads, max_bytes=10**6, pim_bytes=2_000)
    assert responses == [
        TOO_LARGE_RESPONSE if i == place else ACCEPTED_RESPONSE for i in range(100)
    ]
    assert len(requests) <= 20


def test_batch_size_converges_to_unknown_server_limit():
    responses, requests = send(["x" * 99] * 1_000, max_bytes=10**6, pim_bytes=1_000)
    assert responses == [ACCEPTED_RESPONSE] * 1_000
    assert [len(request) for request in requests[:9]] == [
        100,
        50,
        25,
        12,
        6,
        11,
        5,
        10,
        10,
    ]
    assert max(map(len, requests[9:])) == 10


def test_oversized_product_is_stored_as_rejected(spark, outputs):
    rows = [
        {"item_code": c, "description": "long " * 999 * (c == "P07")} for c in CODES
    ]
    documents = build_documents(create_df(spark, SNAPSHOT, rows).coalesce(1))
    responses = publish(documents, with_size_limit(accepting_pim, 3_000), outputs, 1)
    rejected_df = responses.filter("status_code IS DISTINCT FROM 204")
    assert list(
        collect_multiset(rejected_df, "identifier", "phase", "status_code")
    ) == [("P07", "values", 413)]
    assert responses.count() == 40
