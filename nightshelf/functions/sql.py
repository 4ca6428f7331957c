"""Helpers for quoting and composing SQL expression strings."""

from collections.abc import Iterable, Mapping, Sequence


def quoted(column: str, parent: str | None = None) -> str:
    """Backtick-quote a column name, optionally qualifying it with the struct `parent`."""
    name = "`" + column.replace("`", "``") + "`"
    return f"{parent}.{name}" if parent else name


def literal(text: str | None) -> str:
    """Escape `text` as a SQL string literal, preventing `${...}` variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def array_of(elements: Iterable[str]) -> str:
    """Build an array from the given expressions."""
    return f"array({', '.join(elements)})"


def struct_of(columns: Iterable[str]) -> str:
    """Build a struct from the given columns. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(map(quoted, columns))})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    pairs = (f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def is_one_of(value: str, candidates: Iterable[str]) -> str:
    """Check whether `value` is one of the strings in `candidates`."""
    in_list = ", ".join(map(literal, candidates))
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Sequence[str]) -> str:
    """Combine conditions with OR, using a balanced tree that scales to thousands of conditions."""
    if mid := len(conditions) // 2:
        return f"({any_of(conditions[:mid])} OR {any_of(conditions[mid:])})"
    return conditions[0]


def text_at(index: str, values: Iterable[str | None]) -> str:
    """Select from a constant string array by zero-based index, as produced by `posexplode`."""
    return f"{array_of(map(literal, values))}[{index}]"


def lookup(expr: str, mapping: Mapping[str, str | None]) -> str:
    """Look up `expr` in a constant mapping, returning null if there is no match."""
    keys_by_value: dict[str | None, list[str]] = {}
    for key, value in mapping.items():
        keys_by_value.setdefault(value, []).append(key)
    cases = (
        f"WHEN {is_one_of(expr, keys)} THEN {literal(v)}"
        for v, keys in keys_by_value.items()
    )
    return f"CASE {' '.join(cases)} END"


def string_map(entries: Mapping[str, str]) -> str:
    """Build a string map literal, such as the options for `from_json`."""
    return f"map({', '.join(f'{literal(key)}, {literal(value)}' for key, value in entries.items())})"
