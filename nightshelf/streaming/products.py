"""Streaming jobs that process updates to the source tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightshelf.functions.digests import content_digest
from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.model.schemas import (
    DATE,
    ERP_ITEM,
    KEY,
    LONG,
    SNAPSHOT_DATE,
    SNAPSHOT,
    SNAPSHOT_ARCHIVE,
    TEXT,
    WEB_PRODUCT_INFO,
    schema_of,
)
from nightshelf.operators.columns import aggregate
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.documents import build_documents, payload_json_sql
from nightshelf.operators.erp import build_erp_extract, get_item_codes
from nightshelf.operators.nights import preferred_per_night, diff_successive_rows
from nightshelf.operators.skew import ROWS_PER_SHARE, with_shuffle_join_hint
from nightshelf.operators.snapshot import enrich_items, get_preferred_content
from nightshelf.session import run_concurrently
from nightshelf.sources.tables import Sources
from nightshelf.storage.bucketed import materialize_bucketed, build_key_filter
from nightshelf.storage.published import is_published, locate, publishing
from nightshelf.storage.scratch import WorkingTable, materialize
from nightshelf.streaming.base import StreamJob
from nightshelf.streaming.tables import UpsertTable

OUTBOX = schema_of(
    source_code=TEXT, identifier=TEXT, change_type=TEXT, document=TEXT, batch=LONG
)
FEED = schema_of(
    identifier=TEXT,
    snapshot_date=DATE,
    change_type=TEXT,
    previous_date=DATE,
    changed_columns=TEXT,
    document=TEXT,
)

_DIGEST = content_digest(SNAPSHOT)


class ContentUpsert(StreamJob):
    """Maintains the latest web content for each product, regardless of arrival order.

    Deduplication depends only on row values, so a late or replayed update cannot overwrite a
    newer one.
    """

    input_schema = WEB_PRODUCT_INFO

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = UpsertTable(
            spark, f"{folder}/content", WEB_PRODUCT_INFO, preferred_rows
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._table.upsert(preferred_rows(batch))

    def result(self) -> DataFrame:
        return self._table.read()


class ItemSync(StreamJob):
    """Enriches incoming ERP items and writes documents for new or changed items to an outbox.

    The stream replaces `sources.erp_item`. Each item is compared with `previous` independently, so
    the output does not depend on batch boundaries. Each batch's outbox folder is published
    atomically, and replaying an already published batch is a no-op.

    The other tables are read once at startup. The preferred content is selected for each product,
    its previous row is reduced to a digest, and all lookup tables are bucketed by product code so
    that a small batch reads only the matching buckets.
    """

    input_schema = ERP_ITEM

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sources: Sources,
        previous: DataFrame,
        attribute_map: AttributeMap = DEFAULT_MAP,
    ) -> None:
        super().__init__(spark, folder)
        self._sources = sources
        self._previous = previous
        self._attribute_map = attribute_map
        self._outbox = f"{folder}/outbox"
        self._by_code: list[DataFrame] = []

    def prepare(self, stream: DataFrame) -> DataFrame:
        lookup_dfs = (
            self._sources.erp_item_vendor.withColumn(KEY, F.rtrim(KEY)),
            self._sources.erp_item_warehouse.withColumn(KEY, F.rtrim(KEY)),
            get_preferred_content(self._sources).filter(f"{KEY} IS NOT NULL"),
            preferred_rows(self._previous).selectExpr(KEY, f"{_DIGEST} AS previous"),
        )
        writes = (
            partial(materialize_bucketed, df, KEY, "by-code") for df in lookup_dfs
        )
        self._by_code = run_concurrently(self.spark, *writes)
        return stream.selectExpr("*", f"{KEY} AS source_code")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        folder = f"{self._outbox}/batch={batch_id}"
        if is_published(self.spark, folder):
            return
        changes = self._changes(batch)
        documents = build_documents(
            changes, self._attribute_map, ["source_code", "change_type"]
        )
        outbox_df = documents.selectExpr(
            *OUTBOX.names[:3],
            f"{payload_json_sql()} AS document",
            f"{batch_id}L AS batch",
        )
        with publishing(self.spark, folder) as staging_path:
            outbox_df.write.parquet(staging_path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(OUTBOX).parquet(*locate(self.spark, self._outbox))

    def _changes(self, items: DataFrame) -> DataFrame:
        key_filter = build_key_filter(
            materialize(get_item_codes(items), "arrived-codes"), KEY
        )
        vendors, warehouses, content, digests = map(key_filter, self._by_code)
        erp_df = build_erp_extract(items, vendors, warehouses, carry=["source_code"])
        return (
            enrich_items(preferred_rows(erp_df, "source_code"), content)
            .join(digests, KEY, "left")
            .filter(f"NOT (previous <=> {_DIGEST})")
            .selectExpr("*", "IF(previous IS NULL, 'insert', 'update') AS change_type")
        )


class ChangeFeed(StreamJob):
    """Maintains a product change feed from dated snapshot rows that may arrive out of order.

    A late row can affect the entries for its own snapshot and the next, so each batch recomputes a
    product's entries from its earliest incoming snapshot date onward. Unchanged snapshots are
    stored with a null `change_type`, which acts as a tombstone for any existing entry.

    Snapshot rows and feed entries share the same bucketing by product, so rows are shuffled only
    on ingestion.
    """

    input_schema = SNAPSHOT_ARCHIVE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        attribute_map: AttributeMap = DEFAULT_MAP,
    ) -> None:
        super().__init__(spark, folder)
        self._attribute_map = attribute_map
        self._rows = UpsertTable(
            spark,
            f"{folder}/rows",
            SNAPSHOT_ARCHIVE,
            preferred_per_night,
            bucket_by=KEY,
        )
        self._feed = UpsertTable.last_write_wins(
            spark, f"{folder}/feed", FEED, FEED.names[:2], bucket_by="identifier"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        key_stats = aggregate(
            batch, [KEY], since=f"min({SNAPSHOT_DATE})", arrivals="count(*)"
        )
        batch_keys = WorkingTable(
            key_stats, "arrived-codes", f"arrivals > {ROWS_PER_SHARE}"
        )
        # If any key is skewed, deduplicate before its rows are shuffled into a single bucket.
        is_skewed = batch_keys.row_count > 0
        self._rows.upsert(
            preferred_per_night(batch if is_skewed else self._rows.clustered(batch))
        )
        history_df = self._rows.read(
            build_key_filter(batch_keys.rows.hint("shuffle_hash"), KEY)
        )
        changes = diff_successive_rows(history_df).join(
            with_shuffle_join_hint(batch_keys.rows), KEY
        )
        recomputed_df = changes.filter(f"{SNAPSHOT_DATE} >= since")
        documents = build_documents(
            recomputed_df, self._attribute_map, FEED.names[1:-1]
        )
        document_expr = (
            f"IF(change_type IS NULL, NULL, {payload_json_sql()}) AS document"
        )
        self._feed.upsert(documents.selectExpr(*FEED.names[:-1], document_expr))

    def result(self) -> DataFrame:
        return self._feed.read().filter("change_type IS NOT NULL")
