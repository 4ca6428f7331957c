"""Helpers for building small response logs."""

from datetime import datetime, timedelta

from nightshelf.model import schemas
from tests.support import create_df


def at(offset_seconds):
    return datetime(2025, 1, 2) + timedelta(seconds=offset_seconds)


def make_response(response_id, offset_seconds, identifier, status, run=1, **overrides):
    return {
        "response_id": response_id,
        "run_id": run,
        "phase": "values",
        "request_id": response_id // 2,
        "identifier": identifier,
        "status_code": status,
        "received_at": at(offset_seconds),
    } | overrides


def make_duplicated_log(spark, *responses):
    """Build a response log with every row included twice to simulate duplicate delivery."""
    return create_df(spark, schemas.PIM_RESPONSE, [*responses, *responses])
