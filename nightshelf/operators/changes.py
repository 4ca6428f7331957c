"""Change reports for a nightly run. The inputs are paired rows from `diff.pair_rows`."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.product import parse_link_targets
from nightshelf.functions.sql import array_of, is_one_of, named_struct, quoted, text_at
from nightshelf.functions.text import as_text
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap, AttributeKind
from nightshelf.model.schemas import KEY
from nightshelf.operators.columns import aggregate, join_null_safe, melt
from nightshelf.operators.documents import RowMapping
from nightshelf.operators.quantiles import exact_median
from nightshelf.operators.skew import join_skewed_to_aggregate
from nightshelf.storage.scratch import materialize

_SIDES = ("previous", "current")


def _filter_updates(pairs: DataFrame) -> DataFrame:
    return pairs.filter("change_type = 'update'")


def _previous_and_current_columns(column: str) -> list[str]:
    return [quoted(column, side) for side in _SIDES]


def _build_row_mappings(
    pairs: DataFrame, attribute_map: AttributeMap
) -> list[RowMapping]:
    return [
        RowMapping(attribute_map, pairs.schema[side].dataType, side) for side in _SIDES
    ]


def _diff_struct_sql(old: str, new: str) -> str:
    return f"IF({old} <=> {new}, NULL, {named_struct({'old': old, 'new': new})})"


def column_changes(
    pairs: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings.

    `exported` indicates whether the column is exported to the PIM.
    """
    diff_exprs = {
        field.name: _diff_struct_sql(
            *(
                as_text(v, field.dataType)
                for v in _previous_and_current_columns(field.name)
            )
        )
        for field in pairs.schema["current"].dataType
    }
    return melt(
        _filter_updates(pairs), [KEY], diff_exprs, "column_name", "cell"
    ).selectExpr(
        KEY,
        "column_name",
        "cell.old AS old_value",
        "cell.new AS new_value",
        f"{is_one_of('column_name', sorted(attribute_map.source_columns))} AS exported",
    )


@dataclass(frozen=True)
class ClearingLimit:
    """Threshold for flagging a column with too many cleared values.

    It is exceeded when more than `share` of the column's values are cleared and at least
    `products` products are affected. The minimum count prevents a few edits to a sparse column
    from stopping a run.
    """

    share: float = 0.2
    products: int = 10


@dataclass(frozen=True)
class DeletionLimit:
    """Threshold for flagging an extract as possibly truncated.

    It is exceeded when more than `share` of the saved products are missing. As with
    `ClearingLimit`, at least `products` products must be affected.
    """

    share: float = 0.2
    products: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.share < 1:
            raise ValueError(
                "the share of deleted products must be at least 0 and below 1"
            )


class ChurnCounts(NamedTuple):
    """Counts of previously saved, inserted and deleted products in a snapshot comparison."""

    saved: int
    inserted: int
    deleted: int


# Aggregate expressions that compute the `ChurnCounts` fields from paired rows.
CHURN_COUNT_EXPRS = {
    "saved": "count_if(change_type <> 'insert')",
    "inserted": "count_if(change_type = 'insert')",
    "deleted": "count_if(change_type = 'delete')",
}


def change_summary(
    pairs: DataFrame,
    limit: ClearingLimit = ClearingLimit(),
    deletions: DeletionLimit | None = None,
    kept: Mapping[str, int] | None = None,
) -> DataFrame:
    """Count the set, changed and cleared values per column for products in both snapshots.

    A partially extracted source table shows up as a column with many cleared values, and `stop`
    flags columns that exceed `limit`. Missing products are reported only if `deletions` is given,
    which adds a row for the key column where inserts count as set and deletes as cleared.

    Unchanged products can be omitted from `pairs` if `kept` gives their non-null count per column.
    """
    columns = pairs.schema["current"].dataType.names

    def change_status_sql(column: str) -> str:
        old, new = _previous_and_current_columns(column)
        return f"""CASE WHEN {old} IS NULL THEN IF({new} IS NULL, 'empty', 'set')
                        WHEN {new} IS NULL THEN 'cleared'
                        WHEN {old} = {new} THEN 'kept' ELSE 'changed' END"""

    statuses_expr = f"""CASE WHEN previous IS NULL THEN array('set')
                     WHEN current IS NULL THEN array('cleared')
                     ELSE {array_of(["'kept'", *map(change_status_sql, columns)])} END"""
    counts_df = aggregate(
        pairs.selectExpr(f"posexplode({statuses_expr}) AS (place, fate)"),
        ["place"],
        filled_before="count_if(fate NOT IN ('empty', 'set'))",
        newly_set="count_if(fate = 'set')",
        changed="count_if(fate = 'changed')",
        cleared="count_if(fate = 'cleared')",
    )
    if kept:
        unchanged_counts_expr = array_of(f"{kept[column]}L" for column in columns)
        unchanged_counts_df = pairs.sparkSession.sql(
            f"SELECT pos + 1, col, 0L, 0L, 0L FROM posexplode({unchanged_counts_expr})"
        )
        sum_exprs = {metric: f"sum({metric})" for metric in counts_df.columns[1:]}
        counts_df = aggregate(
            counts_df.union(unchanged_counts_df), ["place"], **sum_exprs
        )
    name_expr = text_at("place", [KEY, *columns])
    if deletions is None:
        return _build_summary_rows(
            counts_df.filter("place > 0"), name_expr, _exceeds_limit_sql(limit)
        )
    return _build_summary_rows(
        counts_df,
        name_expr,
        f"IF(place = 0, {_exceeds_limit_sql(deletions)}, {_exceeds_limit_sql(limit)})",
    )


def build_churn_summary(
    spark: SparkSession, churn: ChurnCounts, limit: DeletionLimit
) -> DataFrame:
    """Build the `change_summary` row for the key column from precomputed counts."""
    counts_df = spark.sql(
        f"SELECT {churn.saved}L AS filled_before, {churn.inserted}L AS newly_set,"
        f" 0L AS changed, {churn.deleted}L AS cleared"
    )
    return _build_summary_rows(counts_df, f"'{KEY}'", _exceeds_limit_sql(limit))


def _exceeds_limit_sql(limit: ClearingLimit | DeletionLimit) -> str:
    return f"cleared >= {limit.products} AND cleared > {limit.share} * filled_before"


def _build_summary_rows(
    counts_df: DataFrame, name_expr: str, stop_condition: str
) -> DataFrame:
    return counts_df.selectExpr(
        f"{name_expr} AS column_name",
        *("filled_before", "newly_set", "changed", "cleared"),
        "try_divide(cleared, filled_before) AS cleared_share",
        f"{stop_condition} AS stop",
    )


def build_attribute_patches(
    pairs: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return the attributes to set, change or clear for each update.

    Documents omit null values, so the PIM would keep the old value of a cleared attribute. The
    'cleared' rows are the only record of those changes.
    """
    old_mapping, new_mapping = _build_row_mappings(pairs, attribute_map)
    diff_exprs = {
        a.code: _diff_struct_sql(old_mapping.text(a), new_mapping.text(a))
        for a in attribute_map.attributes
    }
    return melt(
        _filter_updates(pairs), [KEY], diff_exprs, "attribute", "cell"
    ).selectExpr(
        f"{KEY} AS identifier",
        "attribute",
        """CASE WHEN cell.old IS NULL THEN 'set'
                WHEN cell.new IS NULL THEN 'cleared' ELSE 'changed' END AS action""",
        "cell.old AS old_data",
        "cell.new AS new_data",
    )


def get_required_phases(
    pairs: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Flag which phases have changes to send for each update; `needless` means neither does."""
    mappings = _build_row_mappings(pairs, attribute_map)
    value_exprs = [
        named_struct({"enabled": m.enabled, "texts": m.texts()}) for m in mappings
    ]
    association_exprs = [
        array_of(map(m.tokens, attribute_map.associations)) for m in mappings
    ]
    unchanged_exprs = (
        " <=> ".join(_previous_and_current_columns(c))
        for c in pairs.schema["current"].dataType.names
    )
    compared_df = _filter_updates(pairs).selectExpr(
        f"{KEY} AS identifier",
        f"size(array_remove({array_of(unchanged_exprs)}, true)) AS changed_columns",
        f"{' <> '.join(value_exprs)} AS values_changed",
        f"{' <> '.join(association_exprs)} AS associations_changed",
    )
    return compared_df.selectExpr(
        "*", "NOT (values_changed OR associations_changed) AS needless"
    )


def diff_links(
    pairs: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Return the links added or removed by each change, ignoring list order and duplicates."""

    def link_difference_sql(left: str, right: str) -> str:
        return f"array_except({parse_link_targets(left)}, {parse_link_targets(right)})"

    diff_exprs = {}
    for association in attribute_map.associations:
        old, new = _previous_and_current_columns(association.column)
        link_changes_expr = f"map('added', {link_difference_sql(new, old)}, 'removed', {link_difference_sql(old, new)})"
        diff_exprs[association.name] = f"IF({old} <=> {new}, NULL, {link_changes_expr})"
    changed_df = pairs.filter("change_type <> 'unchanged'")
    return (
        melt(changed_df, [KEY, "change_type"], diff_exprs, "association", "moves")
        .selectExpr(
            KEY, "association", "change_type", "explode(moves) AS (action, targets)"
        )
        .selectExpr(
            KEY, "association", "explode(targets) AS target", "action", "change_type"
        )
    )


def renamed_items(pairs: DataFrame) -> DataFrame:
    """Find likely renames: deleted items whose content exactly matches an inserted item.

    Inserts and deletes are aggregated by content, which avoids a many-to-many join between
    identical placeholder rows.
    """
    inserts_and_deletes_df = materialize(
        pairs.filter("change_type IN ('insert', 'delete')")
        .selectExpr(
            KEY, "previous IS NULL AS is_new", "coalesce(current, previous) AS content"
        )
        .selectExpr("*", "xxhash64(content) AS digest"),
        "inserts-and-deletes",
    )
    content_counts_df = aggregate(
        inserts_and_deletes_df,
        ["digest", "content"],
        new_item_code=f"min({KEY}) FILTER (WHERE is_new)",
        candidates="count_if(is_new)",
        deletes="count_if(NOT is_new)",
    )
    matches_df = content_counts_df.filter("candidates > 0 AND deletes > 0")
    return join_skewed_to_aggregate(
        inserts_and_deletes_df.filter("NOT is_new"), matches_df, ["digest", "content"]
    ).selectExpr(
        f"{KEY} AS old_item_code",
        "new_item_code",
        "candidates",
        "candidates = 1 AND deletes = 1 AS certain",
    )


def price_changes_by_line(
    pairs: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Summarize price changes by product line (brand) and price attribute.

    Each row has the counts of raised, lowered, newly set and cleared prices, the net change and
    the median ratio of new to old price.
    """
    group_keys = ["product_line", "attribute"]
    prices = attribute_map.of_kind(AttributeKind.PRICE)
    diff_exprs = {
        price.code: _diff_struct_sql(*_previous_and_current_columns(price.column))
        for price in prices
    }
    updates_df = _filter_updates(pairs).selectExpr("*", "current.product_line")
    price_changes_df = melt(
        updates_df, ["product_line"], diff_exprs, "attribute", "price"
    ).selectExpr(
        "*", "IF(price.old > 0, double(price.new) / double(price.old), NULL) AS ratio"
    )
    ratio_counts_df = materialize(
        aggregate(
            price_changes_df,
            [*group_keys, "ratio"],
            products="count(*)",
            raised="count_if(price.new > price.old)",
            lowered="count_if(price.new < price.old)",
            newly_set="count_if(price.old IS NULL)",
            cleared="count_if(price.new IS NULL)",
            net_change="sum(price.new - price.old)",
        ),
        "price-moves",
    )
    totals_df = aggregate(
        ratio_counts_df,
        group_keys,
        **{
            metric: f"sum({metric})"
            for metric in ("raised", "lowered", "newly_set", "cleared")
        },
        net_change="CAST(coalesce(sum(net_change), 0) AS DECIMAL(22, 2))",
    )
    medians_df = exact_median(ratio_counts_df, group_keys, "ratio", "products")
    summary_df = join_null_safe(totals_df, medians_df, group_keys, "left")
    return summary_df.withColumnRenamed("median", "median_ratio")


def diff_disagreements(key_diff_df: DataFrame, content_diff_df: DataFrame) -> DataFrame:
    """Return the products the content-based diff misses or gets wrong, with the mismatch type."""
    joined_df = key_diff_df.select(KEY, "change_type").join(
        content_diff_df.select(KEY, "taken_from"), KEY, "full"
    )
    problem_expr = """CASE WHEN change_type IS NULL THEN 'extra'
                      WHEN change_type <> 'delete' AND taken_from IS NULL THEN 'missed'
                      WHEN change_type = 'update' AND taken_from = 'previous' THEN 'stale'
                      WHEN change_type = 'delete' AND taken_from IS NOT NULL THEN 'removed_resent'
                 END AS problem"""
    return joined_df.selectExpr(KEY, problem_expr, "change_type", "taken_from").filter(
        "problem IS NOT NULL"
    )
