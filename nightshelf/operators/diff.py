"""Change detection between the current and previous snapshots.

Columns are matched by name against the current schema: columns missing from the previous snapshot
are treated as null, and columns found only there are ignored. Comparisons are null-safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from nightshelf.functions.digests import content_digest, digest_field
from nightshelf.functions.sql import named_struct, quoted, struct_of
from nightshelf.model.schemas import KEY
from nightshelf.operators.columns import align_to_schema, select_columns
from nightshelf.operators.dedupe import (
    UPDATED_AT_COLUMN,
    drop_all_duplicates,
    drop_all_duplicates_by_digest,
    keep_first_per_key,
)


def pair_rows(
    current: DataFrame,
    previous: DataFrame,
    key: str = KEY,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Full outer join two snapshots and classify each change. Inputs must have one row per key.

    The result has the key, the structs `previous` and `current` (null where the row is absent)
    and `change_type`: 'insert', 'update', 'delete' or 'unchanged'. `compare` restricts the columns
    used to detect updates.
    """
    row_struct = struct_of(column for column in current.columns if column != key)
    packed_previous_df = align_to_schema(previous, current.schema).selectExpr(
        quoted(key), f"{row_struct} AS previous"
    )
    packed_current_df = current.selectExpr(quoted(key), f"{row_struct} AS current")

    def comparison_struct_sql(side: str) -> str:
        return (
            side
            if compare is None
            else named_struct({c: quoted(c, side) for c in compare})
        )

    return packed_previous_df.join(packed_current_df, key, "full").selectExpr(
        "*",
        f"""CASE WHEN previous IS NULL THEN 'insert'
                 WHEN current IS NULL THEN 'delete'
                 WHEN {comparison_struct_sql('previous')} = {comparison_struct_sql('current')} THEN 'unchanged'
                 ELSE 'update' END AS change_type""",
    )


def build_change_set(
    pairs: DataFrame, key: str = KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Build a change set with `change_type` and the current row, or the previous row for deletes.

    Columns listed in `carry` are passed through.
    """
    passthrough_columns = [quoted(column) for column in carry]
    return (
        pairs.filter("change_type <> 'unchanged'")
        .selectExpr(
            "change_type",
            quoted(key),
            "coalesce(current, previous) AS latest",
            *passthrough_columns,
        )
        .selectExpr("change_type", quoted(key), "latest.*", *passthrough_columns)
    )


def diff_by_key(
    current: DataFrame,
    previous: DataFrame,
    key: str = KEY,
    compare: Sequence[str] | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes between two tables that have one row per key."""
    return build_change_set(pair_rows(current, previous, key, compare), key)


def upserts(changes: DataFrame) -> DataFrame:
    """Return the inserts and updates to publish. Deletes are reported but never published."""
    return changes.filter("change_type IN ('insert', 'update')")


def apply_changes(
    target_df: DataFrame, changes: DataFrame, key: str = KEY
) -> DataFrame:
    """Apply a change set to `target_df`. This operation is idempotent."""
    unchanged_df = target_df.join(changes.select(key), key, "left_anti")
    return unchanged_df.unionByName(select_columns(upserts(changes), target_df.columns))


def get_digest_field(schema: StructType, key: str = KEY) -> StructField:
    """Return the field that `with_content_digest` adds for the given schema."""
    return digest_field(field for field in schema if field.name != key)


def with_content_digest(df: DataFrame, schema: StructType, key: str = KEY) -> DataFrame:
    """Align to `schema` and append a digest of the non-key columns, reusing any existing digest."""
    digest_column = get_digest_field(schema, key)
    digest_expr = content_digest(field for field in schema if field.name != key)
    return align_to_schema(df, StructType([*schema, digest_column])).selectExpr(
        f"* EXCEPT ({digest_column.name})",
        f"coalesce({digest_column.name}, {digest_expr}) AS {digest_column.name}",
    )


def diff_by_content(
    current: DataFrame, previous: DataFrame, key: str = KEY
) -> DataFrame:
    """Return rows whose non-key content is unique across both snapshots, deduplicated by key.

    `taken_from` is 'current' or 'previous'; the current row takes precedence. Since keys are not
    compared, products with identical content are dropped as duplicates and a deleted product is
    returned with its old values. Prefer `diff_by_key` unless a consumer relies on this behaviour.

    If `current` was stored using `with_content_digest`, the stored digests are compared first.
    """
    content_schema = current.schema[:-1]
    has_digest = get_digest_field(content_schema, key).name in current.columns
    if has_digest:
        previous = with_content_digest(previous, content_schema, key)
    combined_df = current.selectExpr("'current' AS taken_from", "*").union(
        align_to_schema(previous, current.schema).selectExpr(
            "'previous' AS taken_from", "*"
        )
    )
    if has_digest:
        unique_df = drop_all_duplicates_by_digest(combined_df, current.columns[-1])
    else:
        unique_df = drop_all_duplicates(combined_df, ignoring=["taken_from", key])
    newest_first = (
        [f"{UPDATED_AT_COLUMN} DESC NULLS LAST"]
        if UPDATED_AT_COLUMN in current.columns
        else []
    )
    order_by = [
        "taken_from = 'previous'",
        *newest_first,
        struct_of(unique_df.columns[1:]),
    ]
    return keep_first_per_key(unique_df, [key], order_by)
