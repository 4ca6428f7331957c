"""Plans that convert products to the PIM's formats: attributes, documents and import files."""

import re

from pyspark.sql import DataFrame, SparkSession

from nightshelf.model.attributes import DEFAULT_MAP, AttributeKind
from nightshelf.operators import documents
from nightshelf.operators.snapshot import current_rows
from nightshelf.plans.inputs import RUN_ID, create_outputs, read_upserts
from nightshelf.sinks import exports
from nightshelf.sources.tables import read_sources
from nightshelf.storage.scratch import materialize, new_folder


def map_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per attribute value of each product."""
    return documents.attribute_values(current_rows(read_sources(spark, tables_dir)))


def build_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the JSON document for each new or changed product."""
    nested_df = documents.build_documents(
        read_upserts(spark, tables_dir), carry=["change_type"]
    )
    return nested_df.selectExpr(
        "identifier",
        "change_type",
        "enabled",
        f"{documents.payload_json_sql()} AS document",
    )


def payload_audit_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write today's documents for auditing, read them back and return each phase's payload."""
    outputs = create_outputs(spark)
    outputs.write_documents(
        materialize(read_upserts(spark, tables_dir), "upserts"), RUN_ID
    )
    return documents.split_payload_phases(outputs.documents(RUN_ID))


def payload_jsonl_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the full catalog as JSON Lines and return the exported lines."""
    catalog_df = documents.build_documents(
        current_rows(read_sources(spark, tables_dir))
    )
    return exports.export_json_lines(catalog_df, new_folder(spark, "export"))


def measure_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export weights, dimensions and units as CSV and return them with snake_case column names."""
    columns = [measure.column for measure in DEFAULT_MAP.of_kind(AttributeKind.MEASURE)]
    products_df = current_rows(read_sources(spark, tables_dir), columns)
    csv_df = exports.export_measures(products_df, new_folder(spark, "export"))
    return csv_df.toDF(
        *(re.sub("-|(?<=[a-z])(?=[A-Z])", "_", c).lower() for c in csv_df.columns)
    )


def validate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine today's documents that the PIM would reject and return their rule violations."""
    changed_df = documents.build_documents(read_upserts(spark, tables_dir))
    validation = exports.quarantine_invalid_documents(
        changed_df, new_folder(spark, "validation")
    )
    return validation.quarantined.selectExpr("identifier", "inline(violations)")
