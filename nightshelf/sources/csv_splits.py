"""Read large CSV files in parallel, even when quoted values contain line breaks.

A line break ends a record if it is preceded by an even number of quotes. The first pass summarizes
each split, and a running count over the summaries determines which splits start inside a quoted
value. The second pass extracts each split's records locally. Only a split's first record and its
trailing partial record are shuffled or stored.

This requires every quote to open a value, close one or be escaped by doubling. All quotes are
validated, and a file that violates this rule falls back to a sequential reader.
"""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from nightshelf.functions.sql import is_one_of
from nightshelf.functions.text import matches
from nightshelf.operators.columns import aggregate
from nightshelf.sources.csv_records import SPLIT, SURVEY, inner_records, survey_splits
from nightshelf.storage.scratch import materialize


class SplitReadResult(NamedTuple):
    """The raw text of each `record` in the regular files, and the paths of the irregular files."""

    records: DataFrame
    irregular: list[str]


def partition_files_by_size(
    spark: SparkSession, path: str
) -> tuple[list[str], list[str]]:
    """The files at a path that fit into `spark.sql.files.maxPartitionBytes`, and the others."""
    file_sizes = (
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    )
    small_files, large_files = [], []
    max_bytes = spark._jconf.filesMaxPartitionBytes()
    for file, length in file_sizes:
        (large_files if length > max_bytes else small_files).append(_escape_glob(file))
    return small_files, large_files


def read_split_records(
    spark: SparkSession, paths: Sequence[str], header: Sequence[str]
) -> SplitReadResult:
    """Read the records of UTF-8 CSV files, excluding headers.

    Empty lines are skipped. If a file's header ends in CRLF, every CRLF is normalized to LF. A file
    is irregular if it has a different header or invalid quoting, or ends inside a quoted value.

    Two flags per split are collected and broadcast, which is less data than Spark's own split list.
    """
    lines = _read_lines_with_splits(spark, paths)
    splits = materialize(_resolve_split_states(lines, header), "csv-splits")
    flags = splits.select(*SPLIT, "starts_inside", "has_crlf", "is_regular").collect()
    irregular_files = sorted({row.file for row in flags if not row.is_regular})
    split_states = {
        row[: len(SPLIT)]: (row.starts_inside, row.has_crlf) for row in flags
    }
    inner_df = lines.filter(f"NOT {is_one_of('file', irregular_files)}").mapInArrow(
        partial(inner_records, spark.sparkContext.broadcast(split_states)),
        "record binary, has_crlf boolean",
    )
    normalize_sql = (
        r"IF(has_crlf, binary(replace(string(record), '\r\n', '\n')), record) AS record"
    )
    records = (
        inner_df.union(_assemble_boundary_records(splits.filter("is_regular")))
        .selectExpr(normalize_sql)
        .filter("length(record) > 1")
        .selectExpr("string(substr(record, 1, length(record) - 1)) AS record")
    )
    return SplitReadResult(
        records, [_escape_glob(unquote(file)) for file in irregular_files]
    )


def _read_lines_with_splits(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its split metadata, using deterministic split boundaries.

    Spark normally sizes splits from the current settings and available cores, so the scan uses a
    separate session with a copy of the settings that pins the split size. The union rebinds the
    result to the caller's session.
    """
    scan_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - scan_session.conf.getAll.items():
        scan_session.conf.set(name, value)
    scan_session.conf.set("spark.sql.files.minPartitionNum", "1")
    lines = scan_session.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "_metadata.file_block_length AS size",
        "binary(value) AS line",
    )
    return spark.createDataFrame([], lines.schema).limit(0).union(lines)


def _resolve_split_states(lines: DataFrame, header: Sequence[str]) -> DataFrame:
    """Select the scan matching each split's quote state; add `records_before` and file flags."""
    file_window = "PARTITION BY file"
    running_window = "PARTITION BY file ORDER BY split"
    preceding_window = (
        f"{running_window} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in map(re.escape, header))
    is_header = matches("string(head)", rf"(?i)\A{header_pattern}\r?\n\z")
    return (
        lines.mapInArrow(survey_splits, SURVEY)
        .selectExpr(
            "*",
            f"count_if(ends_inside AND NOT starts_inside) OVER ({preceding_window}) AS flips",
        )
        .filter("starts_inside = (flips % 2 = 1)")
        .selectExpr(
            "*",
            f"sum(records) OVER ({running_window}) - records AS records_before",
            f"any(split = 0 AND endswith(head, X'0D0A')) OVER ({file_window}) AS has_crlf",
            f"""every(fits AND (split > 0 OR {is_header})) OVER ({file_window})
                AND NOT max_by(ends_inside, split) OVER ({file_window}) AS is_regular""",
        )
    )


def _assemble_boundary_records(splits: DataFrame) -> DataFrame:
    """Concatenate each split's head with its preceding tails, skipping each file's header."""
    unpivot_sql = "stack(2, records_before, head, records_before + records, tail) AS (number, piece)"
    fragments = splits.selectExpr("file", "has_crlf", "split", unpivot_sql).filter(
        "number > 0"
    )
    sorted_fragments_sql = (
        "array_sort(collect_list(struct(split, string(piece) AS piece))).piece"
    )
    record_sql = f"binary(array_join({sorted_fragments_sql}, ''))"
    records = aggregate(fragments, ["file", "has_crlf", "number"], record=record_sql)
    return records.select("record", "has_crlf")


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
