"""Filters that restrict a sync to a subset of the catalog or of its changes."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from nightshelf.operators import erp, snapshot
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.sources.tables import Sources

# The input of a run: the source tables, or a snapshot previously extracted from them.
Extract = Sources | DataFrame


@dataclass(frozen=True)
class Scope:
    """The products and changes that a sync covers.

    `warehouse_code` and `sellable_only` filter the snapshot, so excluded products count as deletes.
    `active_only` and `product_type` only defer changes, which stay pending until a run without the
    filter.
    """

    warehouse_code: str = erp.MAIN_WAREHOUSE
    sellable_only: bool = False
    active_only: bool = False
    product_type: str | None = None

    @property
    def holds_changes(self) -> bool:
        """Whether this scope can defer changes."""
        return self.active_only or self.product_type is not None

    def snapshot(self, extract: Extract) -> DataFrame:
        """Return the full snapshot, which may contain multiple rows per product."""
        if isinstance(extract, Sources):
            return snapshot.build_snapshot(self._narrowed(extract), self.warehouse_code)
        if self.sellable_only or self.warehouse_code != erp.MAIN_WAREHOUSE:
            raise ValueError(
                "only the source tables tell the warehouse and what is sellable"
            )
        return extract

    def current_rows(self, extract: Extract) -> DataFrame:
        """Return the snapshot deduplicated to the preferred row per product."""
        if isinstance(extract, Sources):
            return snapshot.current_rows(
                self._narrowed(extract), None, self.warehouse_code
            )
        return preferred_rows(self.snapshot(extract))

    def released(self, changes: DataFrame) -> DataFrame:
        """Return the changes that are not deferred."""
        if self.active_only:
            changes = erp.filter_active(changes)
        if self.product_type is not None:
            changes = erp.filter_by_product_type(changes, self.product_type)
        return changes

    def _narrowed(self, sources: Sources) -> Sources:
        if self.sellable_only:
            return replace(
                sources, erp_item=erp.filter_sellable_items(sources.erp_item)
            )
        return sources
