"""Row deduplication by key or by content."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from nightshelf.functions.digests import content_digest
from nightshelf.functions.sql import quoted, struct_of
from nightshelf.model.schemas import KEY
from nightshelf.operators.columns import aggregate
from nightshelf.operators.skew import join_skewed_to_aggregate

UPDATED_AT_COLUMN = "date_updated"


def keep_first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by the SQL expressions in `order_by`.

    Spark also applies this limit before the shuffle (`WindowGroupLimit`), so at most one row per
    key and input partition is shuffled, even for skewed keys.
    """
    window_spec = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {', '.join(order_by)}"
    )
    ranked_df = rows.selectExpr("*", f"row_number() OVER ({window_spec}) AS _place")
    return ranked_df.filter("_place = 1").drop("_place")


def preferred_rows(
    rows: DataFrame,
    key: str = KEY,
    columns: Collection[str] | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per key, breaking ties by the smallest values in column order.

    If `columns` is given, only those columns and the key are returned. Columns after the last
    requested one cannot affect the tie-break result, so they are pruned from it. `per` lists
    additional key columns.
    """
    keys = [key, *per]
    non_key_columns = [column for column in rows.columns if column not in keys]
    selected_columns = [
        column for column in non_key_columns if columns is None or column in columns
    ]
    if not selected_columns:
        return rows.select(*keys).distinct()
    # Pack the row into a struct so it is copied as one value and serves as its own sort key.
    row_struct = struct_of(
        non_key_columns[: non_key_columns.index(selected_columns[-1]) + 1]
    )
    updated_at_expr = UPDATED_AT_COLUMN if UPDATED_AT_COLUMN in non_key_columns else "0"
    packed_df = rows.selectExpr(
        *map(quoted, keys), f"{updated_at_expr} AS _edited", f"{row_struct} AS _row"
    )
    latest_df = keep_first_per_key(packed_df, keys, ["_edited DESC NULLS LAST", "_row"])
    fields = (
        ["_row.*"]
        if columns is None
        else [quoted(column, "_row") for column in selected_columns]
    )
    return latest_df.selectExpr(*map(quoted, keys), *fields)


def drop_all_duplicates(rows: DataFrame, ignoring: Sequence[str]) -> DataFrame:
    """Drop every copy of duplicated rows, comparing all columns except those in `ignoring`.

    Nulls compare equal. Rows are read once and partitioned by digest. Two copies are enough to
    detect a duplicate, so each input partition shuffles at most two rows per digest.
    """
    digest_expr = content_digest(
        field for field in rows.schema if field.name not in ignoring
    )
    return (
        rows.selectExpr("struct(*) AS _row", f"{digest_expr} AS _digest")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY _digest ORDER BY _digest) AS _copy"
        )
        .filter("_copy <= 2")
        .selectExpr("_row", "count(*) OVER (PARTITION BY _digest) AS _copies")
        .filter("_copies = 1")
        .select("_row.*")
    )


def drop_all_duplicates_by_digest(rows: DataFrame, digest_column: str) -> DataFrame:
    """Like `drop_all_duplicates`, but use a stored digest column and drop it from the result.

    Counting reads only the digest column, and the full rows are not shuffled if few are unique.
    """
    counts_df = aggregate(rows, [digest_column], copies="count(*)")
    unique_digests_df = counts_df.filter("copies = 1").drop("copies")
    return join_skewed_to_aggregate(
        rows, unique_digests_df, digest_column, "left_semi"
    ).drop(digest_column)
