"""Test that a hot key holding a third of all rows is split across tasks."""

import pytest

from nightshelf.operators.skew import join_skewed_to_aggregate
from tests.support import collect_multiset

NUM_ROWS = 60_000

# Lower the AQE thresholds so that a partition of a few thousand rows counts as large.
LOW_SKEW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def skewed(spark, only_shuffles, settings):
    settings(LOW_SKEW_THRESHOLDS)
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def get_max_rows_per_task(df):
    rows_per_task = (
        df.selectExpr("id", "spark_partition_id() AS task")
        .toPandas()
        .task.value_counts()
    )
    assert rows_per_task.sum() == NUM_ROWS
    return rows_per_task.max()


def test_plain_join_to_aggregate_leaves_hot_key_in_one_task(skewed):
    assert (
        get_max_rows_per_task(skewed.join(skewed.groupBy("key").count(), "key"))
        > NUM_ROWS / 3
    )


def test_skew_join_splits_hot_key_across_tasks(skewed):
    joined_df = join_skewed_to_aggregate(skewed, skewed.groupBy("key").count(), "key")
    assert get_max_rows_per_task(joined_df) < NUM_ROWS / 6
    assert collect_multiset(joined_df, "count") == {
        (NUM_ROWS // 3,): NUM_ROWS // 3,
        (1,): 2 * NUM_ROWS // 3,
    }
