"""Row hashes for byte-exact change detection.

A row is serialized as a header followed by the raw bytes of its variable-length fields. The header
holds fixed-width values such as numbers and dates, the byte length of every other field, and null
markers. Nothing is escaped or decoded, so invalid UTF-8 is preserved and field boundaries are
unambiguous.
"""

from collections.abc import Iterable
from hashlib import sha256

import pyspark
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from nightshelf.functions.sql import quoted


def content_digest(fields: Iterable[StructField]) -> str:
    """Return SQL for the 32-byte SHA-256 digest of the given columns. The digest is never null.

    Digests are comparable only if computed over the same columns and types.
    """
    serialized = _encode_fields(
        (quoted(field.name), field.dataType) for field in fields
    )
    return f"coalesce(unhex(sha2({serialized}, 256)), X'')"


def digest_field(fields: Iterable[StructField]) -> StructField:
    """Return the field that stores the digest of the given columns.

    Its name depends on the schema and on the Spark version, which determines the header format.
    A digest written with a different schema or version therefore reads as null.
    """
    signature = f"{StructType(list(fields)).simpleString()} {pyspark.__version__}"
    return StructField(
        f"_digest_{sha256(signature.encode()).hexdigest()[:12]}", BinaryType()
    )


def _encode_fields(fields: Iterable[tuple[str, DataType]]) -> str:
    header, contents = [], []
    for value, data_type in fields:
        if content := _content(value, data_type):
            contents.append(content)
        header.append(
            f"octet_length({content})" if content else _encode_value(value, data_type)
        )
    parts = [f"string(struct({', '.join(header)}))", *contents]
    return f"concat_ws('', {', '.join(parts)})"


def _content(value: str, data_type: DataType) -> str | None:
    """Return SQL that serializes a variable-length value, or None for fixed-width types."""
    match data_type:
        case StringType() | BinaryType():
            return f"CAST({value} AS STRING)"
        case StructType():
            fields = _encode_fields(
                (quoted(field.name, value), field.dataType) for field in data_type
            )
            return f"IF({value} IS NULL, NULL, {fields})"
        case ArrayType():
            element = _encode_fields([("element", data_type.elementType)])
            return f"array_join(transform({value}, element -> {element}), '')"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _content(f"array_sort(map_entries({value}))", ArrayType(entry_type))
    return None


def _encode_value(value: str, data_type: DataType) -> str:
    match data_type:
        case TimestampType():
            # Timestamp strings are ambiguous during the repeated hour when DST ends.
            return f"unix_micros({value})"
        case FloatType() | DoubleType():
            # Adding zero normalizes -0.0 to 0.0, so equal values hash the same.
            return f"{value} + 0D"
    return value
