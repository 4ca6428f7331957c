"""Read and write web archives in the WARC format (ISO 28500).

Each file is read by many tasks, and a task cannot distinguish a record header from one embedded in
a payload. Each task therefore lists every candidate in its split with the offset of its successor.
Only candidates reachable from the start of the file are real records, and only those are read. They
are found by pointer jumping, using joins across splits and NumPy within a split.

Archives are written with Spark's built-in writer. They are read by byte range through PyArrow, from
a mounted directory, HDFS, S3, GCS or Azure.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightshelf.functions.sql import quoted
from nightshelf.llm.joins import BloomFilterLookup
from nightshelf.llm.tasks import ship_library, utf8
from nightshelf.storage.scratch import WorkingTable, materialize

MIN_REVISIT_BYTES = 100
SPLIT_BYTES = 4 << 20

# Custom header fields added by the writer. Revisits store the length since they omit the payload.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_READ_BYTES = 1 << 13
_BATCH_BYTES = 4 << 20
_SPLITS_PER_TASK = 32
_CANDIDATES = "file string, stop long, candidates array<struct<offset: long, successor: long, exit: long>>"


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per row to a new directory of uncompressed WARC files.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest key becomes
    a `response`, and the others become `revisit` records that reference it and omit the payload.
    Rows tied on that key are all responses. Null keys sort last and are omitted from the header.
    Null payloads and URLs are written as empty, and newlines in header values are percent-encoded.
    Payloads are text or binary, of any length. Other columns are ignored; empty input writes no records.
    """
    df = pages.select(F.col(quoted(key)), F.col(quoted(url)), utf8(payload))
    df = df.toDF("key", "url", "payload").withColumn("digest", F.sha2("payload", 256))
    originals = WorkingTable(
        _find_duplicate_payloads(df, min_revisit_bytes), "originals"
    )
    df = BloomFilterLookup(originals.rows, ["digest"]).attach(
        df, [F.col("digest")], "original"
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    df.select(_format_record(capture_time)).write.text(
        folder, "none", lineSep=_BLANK_LINE.decode()
    )
    originals.drop()


def _find_duplicate_payloads(rows: DataFrame, min_bytes: int) -> DataFrame:
    by_digest = rows.where(F.length("payload") >= min_bytes).groupBy("digest")
    digest_counts = by_digest.agg(
        F.min("key").alias("key"), F.count("*").alias("copies")
    )
    return digest_counts.where("copies > 1 AND key IS NOT NULL").drop("copies")


def _format_record(capture_time: datetime) -> Column:
    """Serialize a record without its trailing blank line. The string cast preserves all bytes."""
    key = F.col("key")
    original_key = F.col("original.key")
    is_revisit = original_key.isNotNull() & ~original_key.eqNullSafe(key)
    http_header = F.format_string(_HTTP_HEAD, F.length("payload"))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(key),
        "WARC-Date": F.lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _escape_newlines(F.coalesce("url", F.lit(""))),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_key)),
        PAGE_ID: _escape_newlines(key),
        REFERS_TO_PAGE_ID: F.when(is_revisit, _escape_newlines(original_key)),
        PAYLOAD_LENGTH: F.when(is_revisit, F.length("payload")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header)
    return F.concat(header, body.cast("string"))


def _record_id(key: Column) -> Column:
    """Build a name-based UUID, so task retries write the same ID and revisits can derive it."""
    name_hash = F.md5(F.concat_ws(":", "digest", key.cast("string")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _escape_newlines(value: Column) -> Column:
    cr_escaped = F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D"))
    return F.replace(cr_escaped, F.lit("\n"), F.lit("%0A"))


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all archives under a path into a DataFrame with `RECORD_SCHEMA`.

    `*.gz` files must hold one gzip member per record. Header names are lowercased, and duplicate
    headers keep the last value. The payload is the content block without any HTTP header. Records
    may span splits. If the record chain breaks, a `DAMAGED` row reports the offset; the rest of
    that file cannot be verified and is skipped. Empty files produce no records.
    """
    ship_library(spark)
    files_df = spark.read.format("binaryFile").load(path).where("length > 0")
    files_df = files_df.select(F.col("path").alias("file"), "length")
    splits_per_file = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = files_df.select(
        F.sum(splits_per_file), F.max(splits_per_file)
    ).first()
    if not total_splits:
        return spark.createDataFrame(RECORD_SCHEMA.empty_table())
    num_partitions = max(
        min(total_splits, spark.sparkContext.defaultParallelism),
        total_splits // _SPLITS_PER_TASK,
    )

    def add_split_end(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"(offset DIV {split_bytes} + 1) * {split_bytes} AS stop"
        )

    def repartition_by_split(df: DataFrame) -> DataFrame:
        return df.repartition(num_partitions, "file", "stop")

    splits = files_df.selectExpr(
        "file", f"explode(sequence(0, length - 1, {split_bytes})) offset"
    )
    scanned_df = repartition_by_split(add_split_end(splits)).mapInArrow(
        _list_candidates, _CANDIDATES
    )
    split_candidates = materialize(scanned_df, "record-candidates")
    candidates = split_candidates.selectExpr("file", "inline(candidates)").drop(
        "successor"
    )
    entry_offsets = _find_split_entry_offsets(
        files_df.selectExpr("file", "0L AS offset"), candidates, max_splits
    )
    reachable_splits = repartition_by_split(
        add_split_end(entry_offsets).join(split_candidates, ["file", "stop"])
    )
    return reachable_splits.mapInArrow(_read_records, from_arrow_schema(RECORD_SCHEMA))


def _find_split_entry_offsets(
    file_starts: DataFrame, candidates: DataFrame, max_splits: int
) -> DataFrame:
    """Find the first reachable offset in each split. Each iteration doubles the jump distance."""
    targets = file_starts.union(candidates.select("file", "exit")).distinct()
    jumps = candidates.where("exit IS NOT NULL").join(
        targets, ["file", "offset"], "left_semi"
    )
    reachable, working_tables = file_starts, []
    for _ in range((max_splits - 1).bit_length()):
        working_tables.append(WorkingTable(jumps, "jumps"))
        jumps = working_tables[-1].rows
        next_offsets = reachable.join(jumps, ["file", "offset"]).select("file", "exit")
        working_tables.append(WorkingTable(reachable.union(next_offsets), "reached"))
        reachable = working_tables[-1].rows
        doubled_jumps = jumps.join(
            jumps.toDF("file", "exit", "onward"), ["file", "exit"]
        )
        jumps = doubled_jumps.selectExpr("file", "offset", "onward AS exit")
    entry_offsets = materialize(reachable, "chain-entries")
    for table in working_tables:
        table.drop()
    return entry_offsets


class _RecordExtent(NamedTuple):
    """Byte offsets of the start and end of a record's content block, and of the next record."""

    block: int
    end: int
    successor: int


class _Split:
    """A buffered byte range of an uncompressed archive. Reads may extend past the range."""

    magic = _VERSION_LINE

    def __init__(self, source: pa.NativeFile, start: int, stop: int) -> None:
        self._source = source
        self.file_size = source.size()
        self.start, self.stop = start, min(stop, self.file_size)
        self._held = source.read_at(self.stop - start + _READ_BYTES, start)

    def read(self, offset: int, size: int) -> bytes:
        size = max(min(size, self.file_size - offset), 0)
        buffer_offset = offset - self.start
        if buffer_offset + size <= len(self._held) or not size:
            return self._held[buffer_offset : buffer_offset + size]
        return self._source.read_at(size, offset)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset and successor offset of each well-formed candidate record."""
        for magic_match in self.magic.finditer(self._held):
            offset = self.start + magic_match.start()
            if offset < self.stop and (successor := self.successor(offset)):
                yield offset, successor

    def successor(self, offset: int) -> int | None:
        extent = self._extent(offset)
        return extent and extent.successor

    def record(self, offset: int) -> tuple[bytes, bytes, int] | None:
        """Return a record's header, content block and successor offset, or None if malformed."""
        extent = self._extent(offset)
        if not extent:
            return None
        block = self.read(extent.block, extent.end - extent.block)
        return self.read(offset, extent.block - offset), block, extent.successor

    def _extent(self, offset: int) -> _RecordExtent | None:
        header = self._header(offset)
        length_match = _CONTENT_LENGTH.search(header)
        if not length_match:
            return None
        end = offset + len(header) + int(length_match[1])
        if self.read(end, len(_BLANK_LINE)) != _BLANK_LINE:
            return None
        return _RecordExtent(offset + len(header), end, end + len(_BLANK_LINE))

    def _header(self, offset: int) -> bytes:
        """Read from a version line to a blank line; empty if another version line comes first."""
        size = 1 << 10
        while _VERSION_LINE.match(buffer := self.read(offset, size)):
            header, blank_line, _ = buffer.partition(_BLANK_LINE)
            if b"\r\nWARC/1." in header:
                break
            if blank_line:
                return header + blank_line
            if len(buffer) < size:
                break
            size *= 4
        return b""


class _GzipSplit(_Split):
    """A byte range of an archive in which every record is a gzip member."""

    magic = _GZIP_MAGIC

    def successor(self, offset: int) -> int | None:
        return self._inflate(offset, keep=None)

    def record(self, offset: int) -> tuple[bytes, bytes, int] | None:
        content = bytearray()
        successor = self._inflate(offset, keep=content)
        record = successor and _Split(pa.BufferReader(content), 0, len(content)).record(
            0
        )
        return (
            (*record[:2], successor) if record and record[2] == len(content) else None
        )

    def _inflate(self, offset: int, keep: bytearray | None) -> int | None:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        while not decompressor.eof and (compressed := self.read(offset, _READ_BYTES)):
            offset += len(compressed)
            try:
                content = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if keep is not None:
                keep += content
        return offset - len(decompressor.unused_data) if decompressor.eof else None


def _open_splits(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, _Split]]:
    """Yield each row with an open split of its `file`, from `offset` to `stop`."""
    for batch in batches:
        for row in batch.to_struct_array():
            file, start, stop = (
                row[name].as_py() for name in ("file", "offset", "stop")
            )
            uri = quote(re.sub("^s3[an]:", "s3:", file), safe=":/@")
            file_system, path = FileSystem.from_uri(uri)
            with file_system.open_input_file(path) as source:
                yield row, (_GzipSplit if file.endswith(".gz") else _Split)(
                    source, start, stop
                )


def _iter_jump_tables(
    starts: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield tables that advance each candidate 1, 2, 4, ... records, capped at its chain's end."""
    next_indices = np.searchsorted(starts, successors).clip(max=len(starts) - 1)
    jump_table = np.where(
        starts[next_indices] == successors, next_indices, np.arange(len(starts))
    )
    for _ in range(len(starts).bit_length() + 1):
        yield jump_table
        jump_table = jump_table[jump_table]


def _list_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's candidates. `exit` is where their chain enters a later split, or null."""
    for row, split in _open_splits(batches):
        starts, successors = (
            np.array(list(split.candidates()), np.int64).reshape(-1, 2).T
        )
        *_, chain_ends = _iter_jump_tables(starts, successors)
        exits = successors[chain_ends]
        exits = pa.array(exits, mask=(exits < split.stop) | (exits >= split.file_size))
        batch = pa.record_batch(
            {"offset": starts, "successor": successors, "exit": exits}
        )
        candidates = pa.ListArray.from_arrays([0, len(batch)], batch.to_struct_array())
        yield pa.record_batch(
            {"file": [row["file"]], "stop": [row["stop"]], "candidates": candidates}
        )


def _verified_records(split: _Split, candidates: pa.StructArray) -> Iterator[tuple]:
    """Yield (offset, type, headers, payload) for each candidate reachable from the split start."""
    starts, successors = (
        candidates.field(name).to_numpy() for name in ("offset", "successor")
    )
    is_reachable = starts == split.start
    for jump_table in _iter_jump_tables(starts, successors):
        is_reachable[jump_table[is_reachable]] = True
    verified_end = split.start
    for offset in starts[is_reachable].tolist():
        if not (record := split.record(offset)):
            break
        header, block, verified_end = record
        headers = _fields(header)
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(_BLANK_LINE)[2]
        yield offset, headers.get("warc-type"), headers, block
    if verified_end < split.stop:
        yield verified_end, DAMAGED, {}, None


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, split in _open_splits(batches):
        file = row["file"].as_py()
        records = []
        buffered_bytes = 0
        for *fields, payload in _verified_records(split, row["candidates"].values):
            records.append((file, *fields, payload))
            buffered_bytes += len(payload or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)
                records, buffered_bytes = [], 0
        if records:
            yield pa.record_batch(list(zip(*records)), schema=RECORD_SCHEMA)


def _fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:-2])
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def records_to_pages(records: DataFrame, key_type: str = "long") -> DataFrame:
    """Convert records written by `write_archives` back into pages.

    The columns are `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`, `url`
    and `payload`. A response's size and SHA-256 are computed from the bytes read. A revisit takes
    them from its header and has a null payload; `refers_to` identifies the page that holds it.
    """

    def get_header(name: str) -> Column:
        return F.col("headers")[name.lower()]

    is_revisit = F.col("record_type") == "revisit"
    size = F.when(is_revisit, get_header(PAYLOAD_LENGTH).cast("long")).otherwise(
        F.length("payload")
    )
    header_digest = F.substring_index(get_header("WARC-Payload-Digest"), ":", -1)
    return records.select(
        get_header(PAGE_ID).cast(key_type).alias("page_id"),
        size.alias("payload_bytes"),
        F.when(is_revisit, header_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        get_header(REFERS_TO_PAGE_ID).cast(key_type).alias("refers_to"),
        get_header("WARC-Target-URI").alias("url"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
