"""Helpers for reshaping the columns of wide tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from nightshelf.functions.sql import array_of, named_struct, quoted, text_at
from nightshelf.functions.text import as_text


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select columns by name, using fewer JVM calls than `select`."""
    return rows.selectExpr(*map(quoted, columns))


def aggregate(rows: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Group by `keys` and compute one column per named SQL aggregate."""
    columns = (F.expr(f"{expr} AS {quoted(name)}") for name, expr in agg_exprs.items())
    return rows.groupBy(*keys).agg(*columns)


def strip_trailing_spaces(rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Trim the ERP's trailing spaces from every string column except those in `keep`."""
    columns_to_trim = set(get_string_columns(rows)).difference(keep)
    return rows.selectExpr(
        *(
            f"rtrim({quoted(c)}) AS {quoted(c)}" if c in columns_to_trim else quoted(c)
            for c in rows.columns
        )
    )


def align_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match `schema`, filling missing columns with null."""
    if rows.schema.simpleString() == schema.simpleString():
        return rows
    source_columns = {column.lower(): quoted(column) for column in rows.columns}
    return rows.selectExpr(
        *(
            f"CAST({source_columns.get(field.name.lower(), 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {quoted(field.name)}"
            for field in schema
        )
    )


def melt(
    rows: DataFrame,
    keep: Sequence[str],
    value_exprs: Mapping[str, str],
    label_column: str,
    value_column: str,
) -> DataFrame:
    """Unpivot `value_exprs` to one row per non-null value: the `keep` columns, label and value.

    This uses a single generator, whereas `unpivot` plans one projection per value column.
    """
    id_columns = [quoted(column) for column in keep]
    return (
        rows.selectExpr(
            *id_columns,
            f"posexplode({array_of(value_exprs.values())}) AS (_position, {value_column})",
        )
        .filter(f"{value_column} IS NOT NULL")
        .selectExpr(
            *id_columns,
            f"{text_at('_position', value_exprs)} AS {label_column}",
            value_column,
        )
    )


def pack_columns_as_json(
    rows: DataFrame,
    passthrough_columns: Sequence[str],
    json_column: str = "other_columns",
) -> DataFrame:
    """Keep `passthrough_columns` and pack all other columns into one JSON object of strings."""
    json_fields = {
        field.name: as_text(quoted(field.name), field.dataType)
        for field in rows.schema
        if field.name not in passthrough_columns
    }
    json_expr = (
        f"to_json({named_struct(json_fields)}, map('ignoreNullFields', 'false'))"
    )
    return rows.selectExpr(
        *map(quoted, passthrough_columns), f"{json_expr} AS {quoted(json_column)}"
    )


def full_outer_join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    key: str,
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Full outer join on `key`, adding suffixes to non-key columns present on both sides."""
    shared_columns = set(left.columns).intersection(right.columns) - {key}
    left, right = (
        df.withColumnsRenamed({column: column + suffix for column in shared_columns})
        for df, suffix in zip((left, right), suffixes)
    )
    return left.join(right, key, "full")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join on identically named key columns using null-safe equality."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in right_key_aliases.items()
    )
    joined_df = left.join(
        right.withColumnsRenamed(right_key_aliases), F.expr(condition), how
    )
    return joined_df.drop(*right_key_aliases.values())
