"""Utilities for running NumPy code over text columns in size-bounded chunks."""

import ctypes
import io
import platform
import uuid
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from nightshelf.functions.sql import quoted
from nightshelf.storage import files
from nightshelf.storage.scratch import new_folder

# Intermediate arrays are tens of times larger than the input text and are fastest when kept small.
SLICE_BYTES = 1 << 20

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors as a zip archive in the shared folder."""
    if spark.sparkContext in _contexts_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _sources(resources.files("nightshelf"), "nightshelf"):
            archive.writestr(name, source)
    path = f"{new_folder(spark, 'library')}/nightshelf-{uuid.uuid4().hex}.zip"
    file_system, hadoop_path = files.locate(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))
    _contexts_with_library.add(spark.sparkContext)


def _sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def release_memory() -> None:
    """Return freed memory to the OS, since allocators retain it in long-lived processes."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def utf8(text_col: str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return F.coalesce(F.col(quoted(text_col)).cast("binary"), F.lit(b""))


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text_col: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, producing one value per text.

    `func` receives chunks of about `slice_bytes` bytes. Individual texts are never split.
    """
    ship_library(spark)

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts, slice_bytes):
                yield func(texts[chunk].to_pylist())

    return process_batches(utf8(text_col))


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Chunk `texts` by byte length using `slices`. The array must not contain nulls."""
    return slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most `max_size`. A larger entry gets its own slice."""
    bounds = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    bounds = offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment of `values` given the offsets in `bounds`. Empty segments sum to zero."""
    is_nonempty = bounds[1:] > bounds[:-1]
    sums = np.zeros(len(is_nonempty), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, bounds[:-1][is_nonempty])
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_binary_array(content: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap `content` in a zero-copy Arrow large binary array, using `bounds` as its offsets."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def from_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of a large binary array. Inverse of `to_binary_array`."""
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = array.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )
