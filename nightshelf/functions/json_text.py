"""Strict parsing of JSON responses, which may be truncated or not JSON at all."""

from nightshelf.functions.sql import literal, string_map
from nightshelf.functions.text import matches

# Disable the non-standard JSON syntax that Spark's parser allows by default.
_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_strict(text: str, schema: str, **options: str) -> str:
    """Build a `from_json` expression that accepts only standard JSON."""
    return (
        f"from_json({text}, {literal(schema)}, {string_map(_STRICT_OPTIONS | options)})"
    )


def is_single_json_value(text: str) -> str:
    """Check whether `text` is one complete JSON value with no trailing content.

    Spark's parsers ignore anything after the first value. Wrapping the text in an array forces the
    rest to be parsed, and a sentinel element verifies that the text did not close the array early.
    """
    return (
        f"(json_array_length('[' || {text} || ']') <=> 1"
        f" AND json_array_length('[' || {text} || ',0]') <=> 2)"
    )


def is_single_json_container(text: str, brackets: str) -> str:
    """Check whether `text`, assumed to parse, is exactly one JSON object ('{}') or array ('[]').

    If the first closing bracket is the last character, there can be no trailing content. This fast
    path avoids reparsing most inputs.
    """
    opening, closing = brackets
    starts_with_bracket = matches(text, rf"\A[ \t\r\n]*\{opening}")
    return f"({starts_with_bracket} AND (instr({text}, '{closing}') = length({text}) OR {is_single_json_value(text)}))"


def first_record_id(body: str) -> str:
    """The string id of the first record in a body such as {"data": [{"id": "TK-1"}]}, or null.

    Only the id is read as a variant, which tells its type but cannot hold a repeated key.
    """
    corrupt_record = parse_json_strict(
        body, "flaw string", columnNameOfCorruptRecord="flaw"
    )
    record_id = f"from_json(get_json_object({body}, '$.data[0]'), 'id variant').id"
    conditions = (
        is_single_json_value(body),
        f"{corrupt_record} <=> named_struct('flaw', {literal(None)})",
        f"get_json_object({body}, '$.data[0].id') IS NOT NULL",
        f"schema_of_variant({record_id}) = 'STRING'",
    )
    return f"IF({' AND '.join(conditions)}, CAST({record_id} AS STRING), NULL)"
