"""Size-balanced sharding using a fixed set of virtual slots.

Each record's key is hashed to one of several thousand slots, and that assignment never changes. A
small versioned map assigns slots to shards. Rebalancing updates the map, so only records in
reassigned slots move. Only per-slot totals are collected to the driver.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.joins import unused_name
from nightshelf.storage import files
from nightshelf.storage.scratch import materialize

SLOTS = 8192
# Slots above this multiple of the mean record count are skewed and get ranked by multiple tasks.
CROWDING_FACTOR = 8


class SlotMap(NamedTuple):
    """A version of the slot-to-shard map (`shard_of[slot]`) and the slots it reassigned."""

    version: int
    shards: int
    shard_of: list[int]
    moved: list[int]


class SlotLoads(NamedTuple):
    """Record count and size in bytes for each slot."""

    records: np.ndarray
    sizes: np.ndarray


class ShardLayout:
    """Manages the versioned slot maps in a folder for the given key columns.

    Null is treated as a regular key value. Records with equal keys map to the same slot and shard.
    A hot key larger than a shard is ranked and written by multiple tasks, but balancing the shards
    then requires an additional key column. Choose `slots` with future data growth in mind.
    """

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], slots: int = SLOTS
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._slots = slots

    def virtual_slot(self) -> Column:
        """Return an expression that hashes the key columns to a slot."""
        return F.pmod(F.xxhash64(*map(quoted, self._keys)), F.lit(self._slots)).cast(
            "int"
        )

    def measure(self, df: DataFrame, size_col: Column) -> SlotLoads:
        """Compute the record count and total size per slot. Null sizes count as zero."""
        totals_df = df.groupBy(self.virtual_slot()).agg(
            F.count("*"), F.sum(size_col.cast("long"))
        )
        loads = SlotLoads(*np.zeros((2, self._slots), np.int64))
        for slot, record_count, total_size in totals_df.collect():
            loads.records[slot], loads.sizes[slot] = record_count, total_size or 0
        return loads

    def read(self, version: int | None = None) -> SlotMap | None:
        """Read a stored slot map. By default, return the latest version, or None if none exists."""
        file_names = files.list_names(self._spark, self._folder)
        if version is None and not file_names:
            return None
        path = (
            f"{self._folder}/{file_names[-1]}"
            if version is None
            else self._path(version)
        )
        record = files.read_record(self._spark, path)
        if (record.pop("keys"), len(record["shard_of"])) != (self._keys, self._slots):
            raise ValueError(
                f"{path} was made for other keys or another number of slots"
            )
        return SlotMap(**record)

    def rebalance(
        self, loads: SlotLoads, num_shards: int, tolerance: float = 0.01
    ) -> SlotMap:
        """Balance slots by size across `num_shards` shards and save the map as a new version.

        Slots are reassigned only if their shard was removed, or if the largest and smallest shards
        differ by more than `tolerance` times the mean shard size.
        """
        if not 0 < num_shards <= self._slots:
            raise ValueError(f"the number of shards must be from 1 to {self._slots}")
        old_map = self.read() or SlotMap(0, 0, [], [])
        shard_of = rebalance_slots(
            loads.sizes.tolist(), old_map.shard_of, num_shards, tolerance
        )
        moved = [
            slot
            for slot, shard in enumerate(old_map.shard_of)
            if shard != shard_of[slot]
        ]
        new_map = SlotMap(old_map.version + 1, num_shards, shard_of, moved)
        record = {"keys": self._keys, **new_map._asdict()}
        files.create_record(self._spark, self._path(new_map.version), record)
        return new_map

    def assign(self, df: DataFrame, slot_map: SlotMap) -> DataFrame:
        """Add or replace the `virtual_slot` and `shard` columns without a shuffle."""
        slot = self.virtual_slot()
        shard_of = F.from_json(F.lit(str(slot_map.shard_of)), "array<int>")
        return df.withColumns({"virtual_slot": slot, "shard": shard_of[slot]})

    def number(self, df: DataFrame, slot_map: SlotMap, loads: SlotLoads) -> DataFrame:
        """Apply `assign` and add `position`, a contiguous zero-based index within each shard.

        Records are ordered by slot, then key; ties get consecutive positions in arbitrary order.
        `loads` must be measured from `df`. It provides each slot's start offset, so no task has to
        process a whole shard, and identifies skewed slots that are too large for a single task.
        """
        shard_counts = [0] * slot_map.shards
        starts = []
        for shard, record_count in zip(slot_map.shard_of, loads.records.tolist()):
            starts.append(shard_counts[shard])
            shard_counts[shard] += record_count
        slot = unused_name("slot")
        start = unused_name("start")
        starts_df = self._spark.createDataFrame(
            pa.table({slot: range(self._slots), start: starts})
        )
        assigned_df = self.assign(df, slot_map)
        assigned_df = assigned_df.join(
            F.broadcast(starts_df), F.col("virtual_slot") == F.col(slot)
        )
        skewed_slots = np.flatnonzero(
            loads.records > CROWDING_FACTOR * (loads.records.mean() + 1)
        ).tolist()
        is_skewed = F.col("virtual_slot").isin(skewed_slots)
        ranked_df = self._ranked(assigned_df.filter(~is_skewed))
        if skewed_slots:
            ranked_df = ranked_df.unionByName(
                self._ranked_by_runs(assigned_df.filter(is_skewed))
            )
        return ranked_df.withColumn("position", F.col(start) + F.col("position")).drop(
            slot, start
        )

    def write(self, df: DataFrame, slot_map: SlotMap, folder: str) -> None:
        """Write a new Parquet table partitioned by shard, splitting large shards across tasks."""
        sort_cols = ("shard", "virtual_slot", *map(quoted, self._keys))
        partition_col = unused_name("origin")
        assigned_df = self.assign(df, slot_map).withColumn(
            partition_col, F.spark_partition_id()
        )
        assigned_df = assigned_df.repartitionByRange(*sort_cols, partition_col).drop(
            partition_col
        )
        assigned_df.sortWithinPartitions(*sort_cols).write.partitionBy("shard").parquet(
            folder
        )

    def _ranked(self, df: DataFrame) -> DataFrame:
        """Set `position` to the zero-based row number within each slot."""
        slot_window = Window.partitionBy("virtual_slot").orderBy(
            *map(quoted, self._keys)
        )
        return df.withColumn("position", F.row_number().over(slot_window) - 1)

    def _ranked_by_runs(self, df: DataFrame) -> DataFrame:
        """Rank skewed slots like `_ranked`, using one run of rows per key and input partition."""
        run, partition_col, offset = map(unused_name, ("run", "origin", "before"))
        run_key = F.struct(
            *map(quoted, self._keys), F.spark_partition_id().alias(partition_col)
        )
        keyed_df = materialize(df.withColumn(run, run_key), "crowded-slots")
        cumsum = F.sum("count").over(Window.partitionBy("virtual_slot").orderBy(run))
        runs_df = keyed_df.groupBy("virtual_slot", run).count()
        starts_df = materialize(
            runs_df.select(run, (cumsum - F.col("count")).alias(offset)), "runs"
        )
        position = (
            F.col(offset)
            + F.row_number().over(Window.partitionBy(run).orderBy(offset))
            - 1
        )
        return (
            keyed_df.join(starts_df, run)
            .withColumn("position", position)
            .drop(run, offset)
        )

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"


def rebalance_slots(
    sizes: list[int], old_map: list[int], num_shards: int, tolerance: float
) -> list[int]:
    """Return a balanced slot-to-shard map, starting from `old_map`, which may be empty.

    Unassigned slots are greedily assigned to the smallest shard in descending size order, with ties
    broken by lowest index. The slot that best reduces the imbalance is then repeatedly moved from
    the largest shard to the smallest, until the gap is within tolerance or no move reduces it.
    """
    shard_of = [slot % num_shards for slot in range(len(sizes))]
    slots_by_shard: list[list[tuple[int, int]]] = [[] for _ in range(num_shards)]
    shard_sizes = np.zeros(num_shards, np.int64)

    def assign_slot(slot: int, shard: int) -> None:
        shard_of[slot] = shard
        shard_sizes[shard] += sizes[slot]
        if sizes[slot]:
            insort(slots_by_shard[shard], (sizes[slot], slot))

    retained = {slot: shard for slot, shard in enumerate(old_map) if shard < num_shards}
    for slot, shard in retained.items():
        assign_slot(slot, shard)
    unassigned = (
        slot for slot, size in enumerate(sizes) if size and slot not in retained
    )
    for slot in sorted(unassigned, key=lambda slot: -sizes[slot]):
        assign_slot(slot, int(shard_sizes.argmin()))

    can_offload = np.ones(num_shards, bool)
    while can_offload.any():
        src = int(np.where(can_offload, shard_sizes, -1).argmax())
        dst = int(shard_sizes.argmin())
        gap = int(shard_sizes[src] - shard_sizes[dst])
        if gap <= tolerance * shard_sizes.mean():
            break
        half_gap_idx = bisect_left(slots_by_shard[src], (gap // 2, 0))
        candidates = slots_by_shard[src][max(half_gap_idx - 1, 0) : half_gap_idx + 1]
        size, slot = min(candidates, key=lambda entry: abs(gap - 2 * entry[0]))
        if size >= gap:
            can_offload[src] = False
            continue
        slots_by_shard[src].remove((size, slot))
        shard_sizes[src] -= size
        assign_slot(slot, dst)
    return shard_of


def shard_records(
    df: DataFrame,
    folder: str,
    num_shards: int,
    keys: Sequence[str],
    size_col: Column,
    slots: int = SLOTS,
) -> DataFrame:
    """Rebalance the slot map in `folder` for `df` and add `virtual_slot`, `shard` and `position`.

    Every row gets a unique position in its shard, including duplicates and rows with null keys.
    Empty input still saves a map and returns no rows. Existing columns with these three names are
    replaced. `df` is read twice.
    """
    layout = ShardLayout(df.sparkSession, folder, keys, slots)
    loads = layout.measure(df, size_col)
    return layout.number(df, layout.rebalance(loads, num_shards), loads)
