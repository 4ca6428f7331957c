"""Export files for PIM bulk import and split validated documents into ready and quarantined.

Each export has a fixed name within the given folder, and re-exporting overwrites it. Each
function reads back and returns its output; use `published.locate` to find the files later.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from nightshelf.model.attributes import DEFAULT_MAP, AttributeMap
from nightshelf.operators.documents import flatten_measures, payload_json_sql
from nightshelf.operators.validation import (
    DEFAULT_RULES,
    ValidationRule,
    check_documents,
)
from nightshelf.sources.delimited import csv_reader, csv_writer
from nightshelf.storage.published import publishing


def export_json_lines(documents: DataFrame, folder: str) -> DataFrame:
    """Write one document per line to `documents.jsonl`; return each line's identifier and text."""
    with publishing(documents.sparkSession, f"{folder}/documents.jsonl") as path:
        documents.selectExpr(payload_json_sql()).write.text(path)
    return documents.sparkSession.read.text(path).selectExpr(
        "get_json_object(value, '$.identifier') AS identifier", "value AS document"
    )


def export_measures(
    df: DataFrame, folder: str, attribute_map: AttributeMap = DEFAULT_MAP
) -> DataFrame:
    """Write each product's measures and their units to `measures.csv`."""
    measures = flatten_measures(df, attribute_map)
    with publishing(df.sparkSession, f"{folder}/measures.csv") as path:
        csv_writer(measures).save(path)
    return csv_reader(df.sparkSession, measures.schema).load(path)


class ValidationSplit(NamedTuple):
    """Identifiers and JSON documents, split into valid rows and invalid rows with `violations`."""

    ready: DataFrame
    quarantined: DataFrame


def quarantine_invalid_documents(
    documents: DataFrame,
    folder: str,
    rules: Sequence[ValidationRule] = DEFAULT_RULES,
    attribute_map: AttributeMap = DEFAULT_MAP,
) -> ValidationSplit:
    """Partition documents into `screened/verdict={ready,quarantined}` in a single pass."""
    validated = check_documents(documents, rules, attribute_map).selectExpr(
        "identifier",
        f"{payload_json_sql()} AS document",
        "violations",
        "IF(size(violations) = 0, 'ready', 'quarantined') AS verdict",
    )
    with publishing(documents.sparkSession, f"{folder}/screened") as path:
        validated.write.partitionBy("verdict").parquet(path)
    stored = documents.sparkSession.read.schema(validated.schema).parquet(path)
    return ValidationSplit(
        ready=stored.filter("verdict = 'ready'").select("identifier", "document"),
        quarantined=stored.filter("verdict = 'quarantined'").drop("verdict"),
    )
