"""Date and TIMESTAMP_NTZ helpers. All are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from nightshelf.functions.sql import array_of


def time_literal(timestamp: datetime) -> str:
    """Build a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{timestamp}'"


def date_array(dates: Iterable[date]) -> str:
    """Build a date array literal, which may be empty."""
    return "CAST({} AS ARRAY<DATE>)".format(array_of(f"DATE '{day}'" for day in dates))


def is_between(timestamp: str, start: datetime, end: datetime) -> str:
    """Check whether `timestamp` is between `start` and `end`, inclusive."""
    return (
        f"({timestamp} >= {time_literal(start)} AND {timestamp} <= {time_literal(end)})"
    )


def seconds_between(start: str, end: str) -> str:
    """Compute the number of whole seconds from `start` to `end`."""
    return f"(({end} - {start}) DIV INTERVAL '1' SECOND)"


def time_slot(timestamp: str, seconds: int) -> str:
    """Map `timestamp` to a `seconds`-long tumbling window. Later windows have higher indexes."""
    return f"(({timestamp} - TIMESTAMP_NTZ '0001-01-01 00:00:00') DIV INTERVAL '{seconds}' SECOND)"
