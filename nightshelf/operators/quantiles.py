"""Exact median computation without collecting all of a group's values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nightshelf.functions.sql import struct_of
from nightshelf.operators.columns import aggregate

_BUCKETS_PER_LOG_UNIT = 2**16


def exact_median(
    value_counts: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    weight_column: str,
) -> DataFrame:
    """Compute the exact `median` per group, given one row per non-null value with its weight.

    Spark's `median` collects a whole group in one buffer. This instead uses a histogram of narrow,
    ordered buckets to find the one or two containing the median, and ranks only their values.
    `value_counts` is read twice, so pass a materialized DataFrame.
    """
    bucketed_values = value_counts.filter(f"{value_column} IS NOT NULL").selectExpr(
        f"{struct_of(group_keys)} AS grouped_by",
        f"floor(signum({value_column}) * log1p(abs({value_column})) * {_BUCKETS_PER_LOG_UNIT}) AS bucket",
        f"{value_column} AS value",
        f"{weight_column} AS weight",
    )

    def contains_median_sql(cumulative_weight: str, row_weight: str) -> str:
        return f"2 * {cumulative_weight} >= total AND 2 * ({cumulative_weight} - {row_weight}) <= total"

    median_buckets = (
        aggregate(bucketed_values, ["grouped_by", "bucket"], size="sum(weight)")
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY grouped_by ORDER BY bucket) AS bucket_end",
            "sum(size) OVER (PARTITION BY grouped_by) AS total",
        )
        .filter(contains_median_sql("bucket_end", "size"))
    )
    bucket_running_total_sql = (
        "sum(weight) OVER (PARTITION BY grouped_by, bucket ORDER BY value)"
    )
    middle_values = (
        bucketed_values.join(median_buckets, ["grouped_by", "bucket"])
        .selectExpr("*", f"bucket_end - size + {bucket_running_total_sql} AS value_end")
        .filter(contains_median_sql("value_end", "weight"))
    )
    medians = aggregate(
        middle_values, ["grouped_by"], median="(min(value) + max(value)) / 2"
    )
    return medians.selectExpr("grouped_by.*", "median")
