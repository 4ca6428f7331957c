import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nightshelf.llm.plans import document_shards
from nightshelf.llm.sharding import ShardLayout, rebalance_slots, shard_records
from tests.llm.texts import documents, make_edge_case_rows
from tests.support import collect_multiset, collect_dict


def test_adding_shard_moves_proportional_share_and_preserves_old_versions(
    spark, tmp_path
):
    df = spark.range(20_000).selectExpr("id", "id % 97 * id % 1000 AS size")
    layout = ShardLayout(spark, str(tmp_path), ["id"], slots=2_048)
    loads = layout.measure(df, F.col("size"))
    initial_map, unchanged_map, expanded_map = (
        layout.rebalance(loads, num_shards) for num_shards in (10, 10, 11)
    )
    assert (unchanged_map.version, unchanged_map.moved) == (2, [])
    assert loads.sizes[expanded_map.moved].sum() < 1.1 * loads.sizes.sum() / 11
    assert (layout.read(1), layout.read()) == (initial_map, expanded_map)
    sizes = collect_dict(
        layout.assign(df, expanded_map).groupBy("shard").sum("size"),
        "shard",
        "sum(size)",
    )
    assert len(sizes) == 11
    assert max(sizes.values()) < 1.011 * min(sizes.values())


def test_removing_shard_moves_only_its_slots():
    sizes = Random(1).choices(range(100), k=1_000)
    before = rebalance_slots(sizes, [], 8, 0.01)
    after = rebalance_slots(sizes, before, 7, 0.01)
    assert all(new == old or old == 7 for old, new in zip(before, after))


def test_oversized_slot_is_isolated_and_other_shards_are_balanced():
    sizes = [30_000] + [100] * 600
    totals = np.bincount(
        rebalance_slots(sizes, [slot % 3 for slot in range(601)], 5, 0.0), sizes
    )
    assert sorted(totals) == [15_000] * 4 + [30_000]


def test_edge_case_rows_get_contiguous_positions(spark, tmp_path):
    df = documents(spark, make_edge_case_rows())
    clashing_df = df.withColumn("shard", F.lit("old"))
    sharded_df = shard_records(
        clashing_df, str(tmp_path), 3, ["doc_id"], F.octet_length("text")
    )
    assert collect_multiset(
        sharded_df.drop("shard", "virtual_slot", "position")
    ) == collect_multiset(df)
    for _, shard in sharded_df.select("shard", "position").toPandas().groupby("shard"):
        assert sorted(shard.position) == list(range(len(shard)))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_skewed_key_is_split_across_tasks(spark, tmp_path, only_shuffles, hot_key):
    key_expr = f"IF(id % 3 = 0, {hot_key}, id) AS count"
    df = spark.range(0, 6_000, 1, 16).selectExpr("'old' AS position", "id", key_expr)
    layout = ShardLayout(spark, str(tmp_path / "map"), ["count"], slots=64)
    loads = layout.measure(df, F.lit(1))
    slot_map = layout.rebalance(loads, 2)
    sharded_df = layout.number(df, slot_map, loads).withColumn(
        "task", F.spark_partition_id()
    )
    sharded_df = sharded_df.toPandas().fillna({"count": -1}).sort_values("position")
    assert sorted(sharded_df.id) == list(range(6_000))
    assert sharded_df[sharded_df.id % 3 == 0].task.value_counts().max() <= 1_000
    for _, shard in sharded_df.groupby("shard"):
        assert list(shard.position) == list(range(len(shard)))
        assert shard.set_index(["virtual_slot", "count"]).index.is_monotonic_increasing

    layout.write(df, slot_map, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).where("id % 3 = 0")
    assert max(collect_multiset(written_df, "_metadata.file_path").values()) <= 1_000


def test_written_shards_match_slot_map(spark, tmp_path):
    df = spark.range(500)
    layout = ShardLayout(spark, str(tmp_path / "map"), ["id"])
    slot_map = layout.rebalance(layout.measure(df, F.lit(1)), 4)
    layout.write(df, slot_map, str(tmp_path / "shards"))
    assert collect_multiset(
        spark.read.parquet(str(tmp_path / "shards"))
    ) == collect_multiset(layout.assign(df, slot_map))


def test_empty_input_persists_slot_map_and_key_mismatch_raises(spark, tmp_path):
    assert shard_records(
        documents(spark, []), str(tmp_path), 4, ["doc_id"], F.lit(1)
    ).isEmpty()
    with pytest.raises(ValueError, match="other keys"):
        ShardLayout(spark, str(tmp_path), ["text"]).read()


def test_plan_matches_greedy_largest_first_assignment(spark, tmp_path):
    texts = {n: None if n % 50 == 0 else "é" * (n * n % 301) for n in range(3_000)}
    documents(spark, list(texts.items())).write.parquet(f"{tmp_path}/documents.parquet")
    slots = defaultdict(list)
    for doc_id, text in texts.items():
        content, key_hash = (text or "").encode(), 42
        for key in (doc_id, zlib.crc32(content)):
            key_hash = xxh64_intdigest(key.to_bytes(8, "little"), key_hash)
        slots[key_hash % 8192].append((key_hash % 8192, doc_id, len(content) + 16))

    def total_size(records):
        return sum(size for *_, size in records)

    shards = [[] for _ in range(40)]
    for slot in sorted(slots, key=lambda slot: (-total_size(slots[slot]), slot)):
        min(shards, key=total_size).extend(slots[slot])
    expected = (
        (*record, shard, position)
        for shard, records in enumerate(shards)
        for position, record in enumerate(sorted(records))
    )
    result_df = document_shards(spark, str(tmp_path))
    assert collect_multiset(
        result_df, "virtual_slot", "doc_id", "size", "shard", "slot"
    ) == Counter(expected)
