"""File system operations that Spark's readers and writers do not provide.

None of them deletes previously written data. Names that begin with a dot are hidden from
Spark's readers.
"""

import json
import uuid
from collections.abc import Sequence
from contextlib import closing
from typing import Any
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# URI schemes of stores where file creation is atomic and rename is implemented as a copy.
OBJECT_STORES = frozenset({"s3", "s3a", "s3n", "gs", "oss", "cosn", "obs"})

# Hadoop's conditional write option: the store rejects a second writer, if the connector supports it.
_ONLY_IF_ABSENT = "fs.option.create.conditional.overwrite"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def get_existing_paths(spark: SparkSession, path: str) -> list[str]:
    """Return `[path]` if it exists, else `[]`, so a table that was never written reads as empty."""
    return [path] if exists(spark, path) else []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, usable from any working directory."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries; empty if the folder is missing."""
    file_system, hadoop_path = locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith((".", "_")))


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Return the sorted input files that Spark would read for the given files or folders."""
    return sorted(
        map(unquote, spark.read.format("binaryFile").load(list(paths)).inputFiles())
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    file_system, source_path = locate(spark, source)
    _, target_path = locate(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON file, such as one written by `create_record`."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def create_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically create a small JSON file. It must not already exist."""
    content = json.dumps(record).encode()
    if qualify_path(spark, path).partition(":")[0] in OBJECT_STORES:
        _create_if_absent(spark, path, content)
    else:
        parent, _, name = path.rpartition("/")
        _create_if_absent(
            spark, temp_path := f"{parent}/.{name}.draft-{uuid.uuid4().hex}", content
        )
        move(spark, temp_path, path)


def _create_if_absent(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = locate(spark, path)
    builder = file_system.createFile(hadoop_path).recursive().overwrite(False)
    try:
        with closing(builder.opt(_ONLY_IF_ABSENT, "true").build()) as stream:
            stream.write(content)
    except Py4JJavaError as error:
        if file_system.exists(hadoop_path):
            raise FileExistsError(path) from error
        raise
