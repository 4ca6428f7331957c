"""Executor-side parsing of CSV input splits, processing lines in read order.

Input batches have the `SPLIT` columns and `line`. Every record keeps its trailing line feed.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import wraps
from itertools import chain, groupby, pairwise
from operator import attrgetter
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT = ("file", "split", "size")
SURVEY = """file string, split long, size long, starts_inside boolean, ends_inside boolean,
            fits boolean, records long, head binary, tail binary"""
# A quote that is still unclosed after this many bytes is treated as malformed.
MAX_RECORD_BYTES = 8 << 20
# Task output is buffered in memory up to this size, then spills to a temporary file.
MAX_WAITING_BYTES = 32 << 20

_QUOTE, _LINE_FEED, _RETURN = b'"\n\r'
_BESIDE_A_QUOTE = list(b'",\n')
# `from_csv` treats this character as the end of its input.
_END_MARK = "\uffff".encode()

_Task = Callable[..., Iterator[pa.RecordBatch]]


class _LineBatch:
    """Consecutive lines from one `split`, with the byte offsets of their quotes and line ends."""

    def __init__(self, rows: pa.RecordBatch) -> None:
        self.split = tuple(rows[column][0].as_py() for column in SPLIT)
        line_list = pa.ListArray.from_arrays([0, len(rows)], rows["line"])
        joined = pc.binary_join(line_list, pa.scalar(b"\n", rows["line"].type))
        self.content = joined[0].as_py() + b"\n"
        self._bytes = np.frombuffer(self.content, np.uint8)
        self._quotes = np.flatnonzero(self._bytes == _QUOTE)
        self._ends = np.flatnonzero(self._bytes == _LINE_FEED) + 1
        self.flips = len(self._quotes) % 2 == 1

    def record_ends(self, starts_in_quotes: bool) -> np.ndarray:
        return self._ends[
            np.searchsorted(self._quotes, self._ends) % 2 == starts_in_quotes
        ]

    def fit(self, starts_in_quotes: bool) -> bool:
        """Check that, from this start state, each quote delimits a value or is doubled in one."""
        prev_bytes = self._bytes[self._quotes[starts_in_quotes::2] - 1]
        next_offsets = self._quotes[1 - starts_in_quotes :: 2] + 1
        next_bytes, lookahead = (
            self._bytes.take(next_offsets + i, mode="clip") for i in (0, 1)
        )
        valid_close = np.isin(next_bytes, _BESIDE_A_QUOTE) | (next_bytes == _RETURN) & (
            lookahead == _LINE_FEED
        )
        valid_open = np.isin(prev_bytes, _BESIDE_A_QUOTE)
        return (
            bool(valid_open.all() and valid_close.all())
            and _END_MARK not in self.content
        )


@dataclass
class _SplitScan:
    """Scan state for a split under an assumed initial quote state (`starts_inside`).

    `records` counts the record ends in it. `head` runs up to the first; `tail` follows the last.
    """

    starts_inside: bool
    ends_inside: bool
    fits: bool = True
    records: int = 0
    head: bytes = b""
    tail: bytes = b""

    def add(self, lines: _LineBatch) -> None:
        self.fits = self.fits and lines.fit(self.ends_inside)
        if self.fits:
            self._pass(lines.content, lines.record_ends(self.ends_inside))
        if not self.fits or len(self.tail) > MAX_RECORD_BYTES:
            self.fits, self.head, self.tail = False, b"", b""
        self.ends_inside ^= lines.flips

    def _pass(self, content: bytes, end_offsets: np.ndarray) -> None:
        if len(end_offsets) and not self.records:
            self.head = self.tail + content[: end_offsets[0]]
        self.tail = (
            content[end_offsets[-1] :] if len(end_offsets) else self.tail + content
        )
        self.records += len(end_offsets)


def _consume_input_first(task: _Task) -> _Task:
    """Buffer a task's output until it has consumed all of its input.

    Spark sends input and receives output over one socket, and keeps sending while the task is
    blocked on a write. If the socket fills up in both directions, the task can deadlock.
    """

    @wraps(task)
    def wrapper(*args: object) -> Iterator[pa.RecordBatch]:
        results = task(*args)
        if (first_batch := next(results, None)) is None:
            return
        with SpooledTemporaryFile(MAX_WAITING_BYTES) as buffer:
            with pa.ipc.new_stream(buffer, first_batch.schema) as writer:
                for batch in chain([first_batch], results):
                    writer.write_batch(batch)
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)

    return wrapper


@_consume_input_first
def survey_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield two `SURVEY` rows per split, since a task cannot know the initial quote state."""
    for split, line_batches in groupby(
        _group_lines_by_split(batches), attrgetter("split")
    ):
        scans = [_SplitScan(in_quotes, in_quotes) for in_quotes in (False, True)]
        for lines in line_batches:
            for scan in scans:
                scan.add(lines)
        yield pa.RecordBatch.from_pylist(
            [dict(zip(SPLIT, split)) | asdict(s) for s in scans]
        )


@_consume_input_first
def inner_records(
    known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each `record` between a split's head and tail, with its file's `has_crlf` flag.

    `known` maps each split to its initial quote state and `has_crlf` flag.
    """
    for split, line_batches in groupby(
        _group_lines_by_split(batches), attrgetter("split")
    ):
        in_quotes, has_crlf = known.value[split]
        remainder, skip_count = b"", 1
        for lines in line_batches:
            content = remainder + lines.content
            offsets = np.append(
                0, len(remainder) + lines.record_ends(in_quotes)
            ).astype(np.int32)
            remainder = content[offsets[-1] :]
            in_quotes = in_quotes ^ lines.flips
            if len(offsets) > 1:
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
                records = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)[
                    skip_count:
                ]
                crlf_flags = pa.repeat(has_crlf, len(records))
                yield pa.record_batch({"record": records, "has_crlf": crlf_flags})
                skip_count = 0


def _group_lines_by_split(batches: Iterator[pa.RecordBatch]) -> Iterator[_LineBatch]:
    for batch in batches:
        run_ends = {
            end.as_py()
            for key in SPLIT
            for end in pc.run_end_encode(batch[key]).run_ends
        }
        for start, stop in pairwise([0, *sorted(run_ends)]):
            yield _LineBatch(batch[start:stop])
