"""Atomic publishing of folder contents, including on object stores.

    <folder>/_drafts/<random name>/    files written by Spark, which are never moved
    <folder>/_published/00000002.json  the commit marker that publishes one draft as version 2

Object stores rename a folder by copying it file by file, so a rename is not atomic. Creating one
small marker is. Readers call `locate` to resolve the currently published drafts. Earlier versions
stay in place, so a later write does not affect a read in progress.
"""

import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from itertools import chain

from pyspark.sql import SparkSession

from nightshelf.storage import files

_MAX_CONCURRENT_REQUESTS = 16


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a draft path to write to, and publish it as the folder's content if the block succeeds.

    With two concurrent writers, the second to finish fails with `FileExistsError`.
    """
    version = len(_list_markers(spark, folder)) + 1
    draft = _generate_draft_path()
    yield f"{folder}/{draft}"
    _write_marker(spark, folder, version, draft, levels_up=0)


@contextmanager
def publishing_parts(spark: SparkSession, table: str, depth: int = 1) -> Iterator[str]:
    """Like `publishing`, for each partition written `depth` levels down. Others are unchanged.

    Each partition is published atomically, but an interruption can leave some unpublished.
    """
    draft = _generate_draft_path()
    yield f"{table}/{draft}"
    root, partitions = f"{table}/{draft}", [""]
    for _ in range(depth):
        partitions = [
            f"{p}/{name}"
            for p in partitions
            for name in files.list_names(spark, root + p)
        ]

    def publish_partition(partition: str) -> None:
        version = len(_list_markers(spark, table + partition)) + 1
        _write_marker(
            spark, table + partition, version, draft + partition, levels_up=depth
        )

    _parallel_map(publish_partition, partitions)


def locate(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths to read for a published folder, or for all published partitions under it.

    Files written directly to a folder are included until a published version supersedes them.
    """
    if markers := _list_markers(spark, folder):
        return [_resolve_draft_path(spark, folder, markers[-1])]
    names = files.list_names(spark, folder)
    partitions = [f"{folder}/{name}" for name in names if "=" in name]
    unpartitioned_paths = [f"{folder}/{name}" for name in names if "=" not in name]
    return [
        *unpartitioned_paths,
        *chain(*_parallel_map(partial(locate, spark), partitions)),
    ]


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether any write to the folder has completed."""
    return bool(locate(spark, folder))


def list_published_versions(spark: SparkSession, folder: str) -> list[str]:
    """Return the paths of all published versions of a folder, oldest first."""
    return [
        _resolve_draft_path(spark, folder, marker)
        for marker in _list_markers(spark, folder)
    ]


def list_unreferenced_drafts(spark: SparkSession, table: str) -> list[str]:
    """Return a table's abandoned and superseded drafts, which `locate` does not resolve to.

    They are safe to delete once no writer, and no reader of an earlier version, is active.
    """

    def iter_drafts(folder: str) -> Iterator[str]:
        drafts_folder = f"{folder}/_drafts"
        yield from (
            f"{drafts_folder}/{name}" for name in files.list_names(spark, drafts_folder)
        )
        for name in files.list_names(spark, folder):
            if "=" in name:
                yield from iter_drafts(f"{folder}/{name}")

    referenced = {
        path.rpartition("/_drafts/")[2].partition("/")[0]
        for path in locate(spark, table)
    }
    return [
        draft
        for draft in iter_drafts(table)
        if posixpath.basename(draft) not in referenced
    ]


def _generate_draft_path() -> str:
    return f"_drafts/{uuid.uuid4().hex}"


def _list_markers(spark: SparkSession, folder: str) -> list[str]:
    return files.list_names(spark, f"{folder}/_published")


def _write_marker(
    spark: SparkSession, folder: str, version: int, draft: str, levels_up: int
) -> None:
    """Write a commit marker. It stores a relative path, so the output can be copied elsewhere."""
    marker = {"levels_up": levels_up, "draft": draft}
    files.create_record(spark, f"{folder}/_published/{version:08d}.json", marker)


def _resolve_draft_path(spark: SparkSession, folder: str, marker_name: str) -> str:
    marker = files.read_record(spark, f"{folder}/_published/{marker_name}")
    for _ in range(marker["levels_up"]):
        folder = posixpath.dirname(folder)
    return f"{folder}/{marker['draft']}"


def _parallel_map[Result](
    func: Callable[[str], Result], paths: Iterable[str]
) -> list[Result]:
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        return list(pool.map(func, paths))
