"""Classification of PIM status codes. A null code means the request itself failed.

The three predicates are mutually exclusive and never evaluate to null.
"""


def accepted(status: str = "status_code") -> str:
    """Check whether the PIM accepted the payload (2xx status)."""
    return f"({status} IS NOT NULL AND {status} >= 200 AND {status} <= 299)"


def rejected(status: str = "status_code") -> str:
    """Check whether the PIM responded and rejected the payload (non-2xx status)."""
    return f"({status} IS NOT NULL AND ({status} < 200 OR {status} > 299))"


def unanswered(status: str = "status_code") -> str:
    """Check whether the request got no response, leaving the payload's outcome unknown."""
    return f"({status} IS NULL)"


def outcome(status: str = "status_code") -> str:
    """Classify a status code as 'accepted', 'rejected' or 'unanswered'."""
    return (
        f"CASE WHEN {accepted(status)} THEN 'accepted'"
        f" WHEN {rejected(status)} THEN 'rejected' ELSE 'unanswered' END"
    )
