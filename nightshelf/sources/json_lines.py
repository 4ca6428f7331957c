"""JSON Lines I/O for table exports and raw PIM responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from nightshelf.functions.json_text import is_single_json_container, parse_json_strict
from nightshelf.model.schemas import PIM_RESPONSE, TEXT
from nightshelf.operators.columns import aggregate
from nightshelf.session import run_concurrently
from nightshelf.sources.loads import LoadResult
from nightshelf.storage.scratch import WorkingTable

# Spark's default format would truncate timestamps to milliseconds.
WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

_CORRUPT_RECORD_COLUMN = "_unreadable"


def write_export(df: DataFrame, path: str) -> None:
    """Export a table to a new folder of UTF-8 files. Escaped line breaks keep them splittable."""
    df.write.options(**WRITE_OPTIONS).json(path)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export. A malformed line fails the job, as a dropped row would look like a change."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse `value` into the columns of `schema`, keeping malformed lines in `broken_line`."""
    schema_ddl = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_COLUMN, TEXT)]
    ).simpleString()
    parse_expr = parse_json_strict(
        "value", schema_ddl, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    is_valid = f"parsed.{_CORRUPT_RECORD_COLUMN} IS NULL AND {is_single_json_container('value', '{}')}"
    return (
        lines_df.selectExpr("value", f"{parse_expr} AS parsed")
        .selectExpr("value", f"IF({is_valid}, parsed, NULL) AS record")
        .selectExpr("record.*", "IF(record IS NULL, value, NULL) AS broken_line")
        .drop(_CORRUPT_RECORD_COLUMN)
    )


def load_responses(lines_df: DataFrame, folder: str) -> LoadResult:
    """Load raw response lines into a new folder.

    Deduplicated responses are written to `responses`, each with its `deliveries` count. Malformed
    lines are written unchanged to `quarantine`.
    """
    spark = lines_df.sparkSession
    responses_path = f"{folder}/responses"
    quarantine_path = f"{folder}/quarantine"
    parsed_table = WorkingTable(parse_lines(lines_df, PIM_RESPONSE), "parsed-responses")
    valid_df = parsed_table.rows.filter("broken_line IS NULL")
    responses_df = aggregate(valid_df, PIM_RESPONSE.names, deliveries="count(*)")
    malformed_df = parsed_table.rows.filter("broken_line IS NOT NULL").select(
        "broken_line"
    )
    run_concurrently(
        spark,
        lambda: responses_df.write.parquet(responses_path),
        lambda: malformed_df.write.text(quarantine_path),
    )
    parsed_table.drop()
    loaded_df = spark.read.schema(responses_df.schema).parquet(responses_path)
    return LoadResult(loaded_df, spark.read.text(quarantine_path))


def summarize_response_load(load_result: LoadResult) -> DataFrame:
    """Count lines and responses per run, phase and status, plus a row for any quarantined lines."""
    loaded_counts_df = aggregate(
        load_result.loaded.selectExpr("'loaded' AS load_status", "*"),
        ["load_status", "run_id", "phase", "status_code"],
        line_count="sum(deliveries)",
        response_count="count(*)",
        last_received_at="max(received_at)",
    )
    quarantined_df = load_result.quarantined.selectExpr("'quarantined' AS load_status")
    quarantined_counts_df = aggregate(
        quarantined_df, ["load_status"], line_count="count(*)"
    )
    return loaded_counts_df.unionByName(quarantined_counts_df, allowMissingColumns=True)
