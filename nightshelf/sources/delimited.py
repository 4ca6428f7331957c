"""Lossless CSV reading and writing, and CSV export loading with a quarantine for bad records."""

import uuid

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from nightshelf.functions.casts import exact_cast, is_misfit
from nightshelf.functions.sql import literal, quoted, string_map, struct_of
from nightshelf.model.schemas import TEXT, schema_of
from nightshelf.operators.columns import strip_trailing_spaces
from nightshelf.sources.csv_splits import partition_files_by_size, read_split_records
from nightshelf.sources.loads import LoadResult
from nightshelf.storage.scratch import working_tables

# RFC 4180 quoting. Null is an empty field and '' is a quoted empty field; nothing is trimmed.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

CORRUPT_RECORD_COLUMN = "_misshapen_record"
# Spark reads both '' and null as null, unless `nullValue` is a string that never occurs.
_NULL_MARKER = uuid.uuid4().hex


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for CSV files with a header."""
    return df.write.format("csv").options(**CSV_OPTIONS, header=True)


def csv_reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    """Return a reader for `csv_writer` output that fails if a header does not match the schema.

    Values may contain line breaks, so each file is read by one task. `parse_csv` splits large files.
    """
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(
            **CSV_OPTIONS,
            header=True,
            enforceSchema=False,
            multiLine=True,
            nullValue=_NULL_MARKER,
        )
    )


def parse_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse CSV files into the types of `schema` and flag invalid records.

    `record` holds the text of an invalid record and is null otherwise. `bad_column` names the first
    column that cannot be cast exactly; it may be null for a record with the wrong field count.
    Files larger than `spark.sql.files.maxPartitionBytes` are split across tasks.
    """
    raw_df = read_csv_as_strings(spark, path, schema.names)
    cast_exprs = {f.name: exact_cast(quoted(f.name), TEXT, f.dataType) for f in schema}
    bad_column_exprs = [
        f"IF({is_misfit(quoted(f.name), TEXT, f.dataType)}, {literal(f.name)}, NULL)"
        for f in schema
        if f.dataType != TEXT
    ]
    first_bad_column = f"coalesce({', '.join([*bad_column_exprs, literal(None)])})"
    validated_df = raw_df.selectExpr("*", f"{first_bad_column} AS bad_column")
    csv_expr = f"to_csv({struct_of(schema.names)}, {string_map(CSV_OPTIONS)})"
    return validated_df.selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in cast_exprs.items()),
        "bad_column",
        f"coalesce({CORRUPT_RECORD_COLUMN}, IF(bad_column IS NULL, NULL, {csv_expr})) AS record",
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of the first CSV file at `path`."""
    return (
        spark.read.options(**CSV_OPTIONS, header=True, multiLine=True).csv(path).columns
    )


def read_csv_as_strings(
    spark: SparkSession, path: str, columns: list[str]
) -> DataFrame:
    """Read CSV as strings. `CORRUPT_RECORD_COLUMN` holds the raw text if the field count is wrong."""
    schema = schema_of(**dict.fromkeys([*columns, CORRUPT_RECORD_COLUMN], TEXT))
    reader = csv_reader(spark, schema).option(
        "columnNameOfCorruptRecord", CORRUPT_RECORD_COLUMN
    )
    small_files, large_files = partition_files_by_size(spark, path)
    if not large_files:
        return reader.load(path)
    records_df, irregular_files = read_split_records(spark, large_files, columns)
    options = CSV_OPTIONS | {
        "nullValue": _NULL_MARKER,
        "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
    }
    # The parser strips a leading U+FEFF (BOM), so prepend a dummy field to each record.
    schema_ddl = literal(
        ", ".join(f"{quoted(name)} STRING" for name in ["_lead", *schema.names])
    )
    parse_expr = (
        f"inline(array(from_csv('-,' || record, {schema_ddl}, {string_map(options)})))"
    )
    parsed_df = records_df.selectExpr(parse_expr).selectExpr(
        *map(quoted, columns),
        f"substr({CORRUPT_RECORD_COLUMN}, 3) AS {CORRUPT_RECORD_COLUMN}",
    )
    return parsed_df.union(reader.load(small_files + irregular_files))


def load_erp_export(
    spark: SparkSession, path: str, schema: StructType, folder: str
) -> LoadResult:
    """Load a CSV export of an ERP table into a new folder, stripping trailing spaces.

    A single pass writes valid records to `load_status=loaded` and invalid ones, with `bad_column`
    and their text in `record`, to `load_status=quarantined`.
    """
    with working_tables():
        parsed_df = strip_trailing_spaces(
            parse_csv(spark, path, schema), keep=["record"]
        )
        records_df = parsed_df.selectExpr(
            "*", "IF(record IS NULL, 'loaded', 'quarantined') load_status"
        )
        records_df.write.partitionBy("load_status").parquet(folder)
    stored_df = spark.read.schema(records_df.schema).parquet(folder)
    return LoadResult(
        loaded=stored_df.filter("load_status = 'loaded'").drop(
            "bad_column", "record", "load_status"
        ),
        quarantined=stored_df.filter("load_status = 'quarantined'").drop("load_status"),
    )
