"""Sync state: the snapshot that the PIM is known to contain."""

from pyspark.sql import DataFrame, SparkSession

from nightshelf.model.schemas import KEY, SNAPSHOT
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.diff import apply_changes, pair_rows
from nightshelf.storage.bucketed import BucketedTable


class SnapshotState(BucketedTable):
    """The persisted snapshot, exposed as one row per product.

    A seeded or imported version is unbucketed. Applying the first change set buckets it. From then
    on, comparisons do not shuffle the state and commits write only the changed rows.
    """

    def products(self, version: int) -> DataFrame:
        """Return the preferred row of each product."""
        df = self.read(version)
        return df if self.layers(version) else preferred_rows(df, self.key)

    def pair_with(self, current: DataFrame, version: int) -> DataFrame:
        """Join each product's current row to its saved row using `pair_rows`."""
        return pair_rows(
            self.clustered_like(current, version), self.products(version), self.key
        )

    def stage_applied(self, changes: DataFrame, version: int) -> list[str]:
        """Stage the result of applying `changes` to `version`, and return the folders to commit."""
        if self.takes_changes(version):
            return self.stage_changes(changes, "change_type = 'delete'", version)
        return self.stage_base(apply_changes(self.products(version), changes, self.key))


def snapshot_state(
    spark: SparkSession, state_dir: str, num_buckets: int | None = None
) -> SnapshotState:
    """Open the state in `state_dir`. Changing `num_buckets` makes the next commit rewrite it."""
    return SnapshotState(spark, state_dir, SNAPSHOT, KEY, num_buckets)
