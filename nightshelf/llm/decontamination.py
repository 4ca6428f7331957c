"""Detect benchmark contamination in training text with a distributed positional inverted index.

The index is partitioned by document into segments of bounded size. Building it needs no shuffle,
and frequent terms cause no skew because their postings are spread across segments. A search reads
only the postings of the benchmark's terms and shuffles them once, by segment. The benchmark is
encoded and broadcast, one block at a time if it exceeds `BLOCK_BYTES`.
"""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.llm.joins import BloomFilterLookup, unused_name
from nightshelf.llm.postings import Passages, Segment, build_inverted_index, split_words
from nightshelf.llm.tasks import ship_library, text_slices, utf8
from nightshelf.operators.columns import aggregate
from nightshelf.storage.scratch import WorkingTable, materialize

WINDOW = 10
SEGMENT_BYTES = 6 << 20
BLOCK_BYTES = 64 << 20


class PositionalIndex:
    """A positional inverted index table. Each segment has one row per document and one per term.

    Document rows hold the `key`, a `checksum` of the text, the position of the `first` word and
    `n_words`. Term rows hold the `term` and its `postings`.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        self.documents = table.filter("first IS NOT NULL").drop("term", "postings")

    @classmethod
    def create(
        cls, df: DataFrame, path: str, key: str = "doc_id", text: str = "text"
    ) -> "PositionalIndex":
        """Build a reusable index of each row's full text and write it to a new directory."""
        build_index_rows(df, key, text).write.parquet(path)
        return cls.open(df.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        """Load an index written by `create`."""
        return cls(spark.read.parquet(path))

    def search(
        self,
        items: DataFrame,
        window: int = WINDOW,
        slack: int | Sequence[int] = 0,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return the document spans that match `items`, which has `item_id` and `text` columns.

        Each n-gram of `window` words in an item, or the whole item if shorter, is matched as an
        exact phrase or, with `slack`, in order with up to that many intervening words. Overlapping
        matches of the same item are merged into one span. The result has the document's `segment`,
        `first`, `key` and `checksum`, the `item_id`, the word offsets `start` and `end`
        (exclusive), and the `slack`. Several slack values can be searched in one pass.
        """
        ship_library(items.sparkSession)
        items = items.select("item_id", utf8("text").alias("text"))
        total_bytes = items.select(F.sum(F.length("text") + 16)).first()[0] or 0
        n_blocks = max(ceil(total_bytes / block_bytes), 1)
        block_id = F.pmod(F.hash("item_id", "text"), n_blocks)
        slacks = [slack] if isinstance(slack, int) else sorted(set(slack))
        spans = (
            self._search_block(items.filter(block_id == i), window, slacks)
            for i in range(n_blocks)
        )
        return reduce(DataFrame.union, spans)

    def _search_block(
        self, items: DataFrame, window: int, slacks: list[int]
    ) -> DataFrame:
        spark = items.sparkSession
        block = items.distinct().toArrow()
        passages = Passages.encode(block["text"])
        broadcast_items = spark.sparkContext.broadcast((block["item_id"], passages))
        terms = spark.createDataFrame(
            pa.table({"term": passages.terms.cast(pa.binary())})
        )
        term_hashes = F.broadcast(terms.select(F.xxhash64("term").alias("code")))
        postings = self._table.filter("term IS NOT NULL")
        matched = postings.join(
            term_hashes, F.xxhash64("term") == F.col("code"), "left_semi"
        )
        documents = self._table.filter("n_words > 0")

        def search(segment: pa.Table) -> pa.Table:
            return _search_segment(segment, *broadcast_items.value, window, slacks)

        schema = (
            f"segment long, key {_get_column_type(documents, 'key')}, checksum long, first long,"
            f" item_id {_get_column_type(items, 'item_id')}, start long, end long, slack long"
        )
        spans = documents.union(matched).groupBy("segment").applyInArrow(search, schema)
        return materialize(spans, "stretches")


def build_index_rows(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build the rows of a `PositionalIndex`.

    Materialize the result before use, because segments depend on the input partitioning.
    """
    ship_library(df.sparkSession)
    texts = df.select(F.col(quoted(key)), F.xxhash64(utf8(text)), utf8(text))
    texts = texts.toDF("key", "checksum", "text")
    schema = (
        f"segment long, key {_get_column_type(texts, 'key')}, checksum long,"
        " first long, n_words long, term binary, postings binary"
    )
    return texts.mapInArrow(
        partial(_index_segments, segment_bytes=segment_bytes), schema
    )


def measure_contamination(
    df: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    slack: int = 0,
    near_slack: int | None = None,
) -> DataFrame:
    """Return each row's key, `n_words`, `n_hit` (words covered by a match) and matching `items`.

    If `near_slack` is set, `n_near` counts the words covered by matches at that slack.

    Null and empty texts have no words, in both documents and items, and long texts are not
    truncated. Rows with duplicate or null keys are evaluated independently. An item is listed once
    however many of its rows match; one with a null ID counts toward hits but is not listed. Other
    columns are ignored. Empty input produces empty output, and an empty benchmark produces no hits.
    """
    table = WorkingTable(build_index_rows(df, key, text), "index")
    index = PositionalIndex(table.rows)
    slacks = {"n_hit": slack} | ({} if near_slack is None else {"n_near": near_slack})
    spans = index.search(items, window, list(slacks.values()))
    documents = materialize(index.documents, "indexed-documents")
    table.drop()

    span_window = Window.partitionBy("segment", "first", "slack").orderBy(
        "start", "end"
    )
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", prev_max_end), F.lit(0)
    )
    hits = aggregate(
        spans.withColumn("fresh", newly_covered),
        ["segment", "first"],
        items=f"sort_array(collect_set(item_id) FILTER (WHERE slack = {slack}))",
        **{
            name: f"sum(fresh) FILTER (WHERE slack = {value})"
            for name, value in slacks.items()
        },
    )
    # An empty document has the same start position as the next one, so mask its join key.
    keyed_documents = documents.withColumn(
        "first", F.expr("IF(n_words > 0, first, -1)")
    )
    return keyed_documents.join(hits, ["segment", "first"], "left").selectExpr(
        f"key AS {quoted(key)}",
        "n_words",
        *(f"coalesce({name}, 0) AS {name}" for name in slacks),
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    df: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window: int = WINDOW,
    slack: int = 0,
) -> DataFrame:
    """Return rows with no `measure_contamination` hits, preserving all columns and duplicates."""
    table = WorkingTable(build_index_rows(df, key, text), "index")
    spans = PositionalIndex(table.rows).search(items, window, slack)
    table.drop()
    contaminated = materialize(
        spans.select("key", "checksum").distinct(), "contaminated"
    )
    match_col = unused_name("hit")
    join_keys = [F.col(quoted(key)), F.xxhash64(utf8(text))]
    joined = BloomFilterLookup(contaminated, contaminated.columns).attach(
        df, join_keys, match_col
    )
    return joined.filter(F.col(match_col).isNull()).drop(match_col)


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _index_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    segment_ids = count(TaskContext.get().partitionId() << 32)
    for batch in batches:
        for row_slice in text_slices(batch["text"], segment_bytes):
            words, bounds = split_words(batch["text"][row_slice].to_pylist())
            terms, postings = (
                column.cast(pa.binary()) for column in build_inverted_index(words)
            )
            documents = {name: batch[name][row_slice] for name in ("key", "checksum")}
            documents |= {"first": bounds[:-1], "n_words": np.diff(bounds)}
            tables = [
                pa.table(documents),
                pa.table({"term": terms, "postings": postings}),
            ]
            segment = pa.concat_tables(tables, promote_options="default")
            segment_id = pa.repeat(next(segment_ids), len(segment))
            yield from segment.add_column(0, "segment", segment_id).to_batches()


def _search_segment(
    segment: pa.Table,
    item_ids: pa.ChunkedArray,
    items: Passages,
    window: int,
    slacks: list[int],
) -> pa.Table:
    documents = segment.filter(segment["first"].is_valid()).sort_by("first")
    terms = segment.filter(segment["first"].is_null())
    doc_starts = documents["first"].to_numpy()
    doc_ends = doc_starts + documents["n_words"].to_numpy()
    index = Segment(
        terms["term"].combine_chunks(), terms["postings"].combine_chunks(), doc_ends
    )

    def find_spans(slack: int) -> pa.Table:
        matches = index.search(items, window, slack)
        doc_indices = np.searchsorted(doc_ends, matches.start, "right")
        return (
            documents.select(["segment", "key", "checksum", "first"])
            .take(doc_indices)
            .append_column("item_id", item_ids.take(matches.item))
            .append_column("start", pa.array(matches.start - doc_starts[doc_indices]))
            .append_column("end", pa.array(matches.end - doc_starts[doc_indices]))
            .append_column("slack", pa.repeat(slack, len(doc_indices)))
        )

    return pa.concat_tables(map(find_spans, slacks))
