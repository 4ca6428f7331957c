"""Product data profiling. Each profile uses one pass with partial aggregation to avoid hot keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.functions.product import category_root
from nightshelf.functions.sql import array_of, is_one_of, named_struct, quoted, text_at
from nightshelf.functions.text import BLANK_TEXTS
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap, AttributeKind
from nightshelf.model.schemas import KEY
from nightshelf.operators.columns import (
    aggregate,
    join_null_safe,
    melt,
    get_string_columns,
)
from nightshelf.operators.documents import RowMapping
from nightshelf.storage.scratch import materialize

PRICE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def hll_sketch_sql(value_sql: str, precision: int, where: str = "true") -> str:
    """Return SQL for a HyperLogLog sketch of the non-null values.

    The relative error is 1.04 / 2^(precision / 2). Values are hashed first because the sketch
    supports few types and ignores empty strings.
    """
    hash_sql = f"IF({value_sql} IS NOT NULL AND {where}, xxhash64({value_sql}), NULL)"
    return f"hll_sketch_agg({hash_sql}, {precision})"


def attribute_completeness(
    df: DataFrame, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Compute each attribute's fill rate per brand (scope 'line') and overall (scope 'all')."""
    mapping = RowMapping(attribute_map, df.schema)
    attributes = attribute_map.attributes
    has_values_sql = array_of(
        f"({mapping.value(attribute)}) IS NOT NULL" for attribute in attributes
    )
    presence_flags = df.selectExpr(
        "product_line", f"posexplode({has_values_sql}) AS (place, has_value)"
    )
    counts_by_line = aggregate(
        presence_flags,
        ["product_line", "place"],
        products="count(*)",
        filled="count_if(has_value)",
    )
    totals = counts_by_line.groupingSets(
        [["place", "product_line"], ["place"]], "place", "product_line"
    ).agg(
        F.expr("IF(grouping(product_line) = 1, 'all', 'line') AS scope"),
        F.expr("sum(products) AS products"),
        F.expr("sum(filled) AS filled"),
    )
    return totals.selectExpr(
        "scope",
        "product_line",
        f"{text_at('place', (attribute.code for attribute in attributes))} AS attribute",
        "products",
        "filled",
        "filled / products AS share",
    )


def profile_columns(df: DataFrame, precision: int = 12) -> DataFrame:
    """Return exact row, null and blank counts and an approximate distinct count per column."""
    string_columns = set(get_string_columns(df))

    def column_metrics_sql(column: str) -> str:
        value_sql = quoted(column)
        is_blank_sql = (
            is_one_of(value_sql, BLANK_TEXTS) if column in string_columns else "false"
        )
        return named_struct(
            {
                "row_count": "count(*)",
                "null_count": f"count(*) - count({value_sql})",
                "blank_count": f"count_if({is_blank_sql})",
                "approx_distinct": f"hll_sketch_estimate({hll_sketch_sql(value_sql, precision)})",
            }
        )

    return (
        aggregate(df, [], profiles=array_of(map(column_metrics_sql, df.columns)))
        .selectExpr("posexplode(profiles) AS (place, profile)")
        .selectExpr(f"{text_at('place', df.columns)} AS column_name", "profile.*")
    )


def compute_price_quantiles(
    df: DataFrame,
    attribute_map: AttributeMap = DEFAULT_MAP,
    quantiles: Mapping[str, float] = PRICE_QUANTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Compute the count, min, max and approximate quantiles per brand and price attribute.

    The quantiles have a relative rank error of at most 1 / `accuracy`.
    """
    price_exprs = {
        price.code: quoted(price.column)
        for price in attribute_map.of_kind(AttributeKind.PRICE)
    }
    probabilities_sql = array_of(
        f"{probability}D" for probability in quantiles.values()
    )
    price_stats = aggregate(
        melt(df, ["product_line"], price_exprs, "attribute", "amount"),
        ["product_line", "attribute"],
        amounts="count(*)",
        lowest="min(amount)",
        highest="max(amount)",
        estimates=f"percentile_approx(amount, {probabilities_sql}, {accuracy})",
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return price_stats.selectExpr("*", *quantile_exprs).drop("estimates")


def extract_category_roots(
    df: DataFrame, path_column: str = "google_product_category"
) -> DataFrame:
    """Return each product's category paths with their root category and its product count."""
    paths = df.select(KEY, path_column).distinct()
    paths_with_roots = paths.selectExpr(
        "*", f"{category_root(quoted(path_column))} AS category_root"
    )
    root_counts = aggregate(
        paths_with_roots, ["category_root"], root_products=f"count(DISTINCT {KEY})"
    )
    return join_null_safe(
        paths_with_roots, materialize(root_counts, "root-sizes"), ["category_root"]
    )
