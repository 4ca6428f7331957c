"""String formatting, validation and normalization."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StringType,
    TimestampNTZType,
)

from nightshelf.functions.sql import is_one_of, literal

# Placeholder strings that represent missing values in the source data.
BLANK_TEXTS = ("", "nan")

_DECIMAL_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_REDUNDANT_ZEROS = r"\A(-?)0+(?=[0-9])|\.0+\z|(\.[0-9]*[1-9])0+\z"
_CONTROL_CHARACTER = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def blank_to_null(text: str, blanks: Sequence[str] = BLANK_TEXTS) -> str:
    """Replace values in `blanks` with null. By default, whitespace and zero are preserved."""
    return f"IF({is_one_of(text, blanks)}, NULL, {text})"


def as_text(value: str, data_type: DataType) -> str:
    """Format a value as a string using its declared type, independently of other rows.

    Decimals keep their scale, dates use ISO format, TIMESTAMP_NTZ values have six fractional
    digits and NaN becomes null.
    """
    if isinstance(data_type, StringType):
        return value
    text = f"CAST({value} AS STRING)"
    if isinstance(data_type, TimestampNTZType):
        # date_format would convert via the session time zone and shift timestamps in a DST gap.
        return f"overlay('0000-00-00 00:00:00.000000' PLACING {text} FROM 1)"
    if isinstance(data_type, (FloatType, DoubleType)):
        return f"IF(isnan({value}), NULL, {text})"
    return text


def normalize_code(code: str) -> str:
    """Trim a code and uppercase its ASCII letters, for detecting data entry errors."""
    return f"translate(trim({code}), '{ascii_lowercase}', '{ascii_uppercase}')"


def matches(text: str, pattern: str) -> str:
    """Check whether `text` contains a match for a Java regular expression."""
    return f"({text} RLIKE {literal(pattern)})"


def is_digits(text: str, length: int) -> str:
    """Check whether `text` consists of exactly `length` ASCII digits."""
    return matches(text, rf"\A[0-9]{{{length}}}\z")


def is_numerically_equal(left: str, right: str) -> str:
    """Check whether two strings are plain decimal numbers of equal value, at any precision."""

    def normalize_decimal(text: str) -> str:
        stripped = f"regexp_replace({text}, {literal(_REDUNDANT_ZEROS)}, '$1$2')"
        return f"IF({stripped} = '-0', '0', {stripped})"

    return (
        f"({matches(left, _DECIMAL_NUMBER)} AND {matches(right, _DECIMAL_NUMBER)}"
        f" AND {normalize_decimal(left)} = {normalize_decimal(right)})"
    )


def encoding_checks(text: str) -> dict[str, str]:
    """Return predicates that detect encoding errors, keyed by error type."""
    is_valid = f"is_valid_utf8({text})"
    return {
        "invalid_utf8": f"(NOT {is_valid})",
        "replacement_char": f"(contains({text}, '\ufffd') AND {is_valid})",
        "control_char": f"({matches(text, _CONTROL_CHARACTER)} AND {is_valid})",
    }
