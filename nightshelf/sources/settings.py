"""Read sources using the table and column name mappings in a settings file.

The file is JSON, with one entry each for `erp` and `content`:

    {"erp": {"jdbc": "ERP", "connections": 4,
             "tables": {"erp_item": "Article"},
             "columns": {"erp_item": {"item_code": "Article No"}}},
     "content": {"folder": "/exports/shop"}}

A source is either a `folder` of Parquet tables (CSV exports if `format` is "csv") or a database.
For a database, `jdbc` is the prefix of the environment variables that hold its URL and credentials.
Unmapped tables and columns default to their names in `model.schemas`.
"""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from nightshelf.model.attributes import (
    DEFAULT_MAP,
    Attribute,
    AttributeMap,
    AttributeKind,
)
from nightshelf.model.schemas import SNAPSHOT, TABLES
from nightshelf.sources.csv_folder import CsvFolder
from nightshelf.sources.jdbc import Database
from nightshelf.sources.tables import (
    Sources,
    ParquetFolder,
    read_erp_and_content_sources,
)
from nightshelf.storage import files

_CONFIG_KEYS = {"folder", "format", "jdbc", "connections", "tables", "columns"}
_SOURCE_CLASS_BY_FORMAT = {"parquet": ParquetFolder, "csv": CsvFolder}


def read_configured_sources(spark: SparkSession, settings_path: str) -> Sources:
    """Read the seven source tables. A missing table or column raises an error that names it."""
    settings = files.read_record(spark, settings_path)
    erp, content = (
        _source(name, settings.get(name, {})) for name in ("erp", "content")
    )
    return read_erp_and_content_sources(spark, erp, content)


def _source(name: str, config: Mapping[str, Any]) -> Database | ParquetFolder:
    tables = config.get("tables", {})
    columns = config.get("columns", {})
    unknown = (config.keys() - _CONFIG_KEYS) | ({*tables, *columns} - TABLES.keys())
    for table in columns.keys() & TABLES.keys():
        unknown |= {
            f"{table}.{column}"
            for column in columns[table].keys() - TABLES[table].names
        }
    if unknown:
        raise ValueError(
            f"the settings of {name} have unknown names: {', '.join(sorted(unknown))}"
        )
    if ("folder" in config) == ("jdbc" in config):
        raise ValueError(
            f"the settings of {name} need either a folder or a jdbc prefix"
        )
    if "folder" in config:
        if not (
            source_class := _SOURCE_CLASS_BY_FORMAT.get(config.get("format", "parquet"))
        ):
            raise ValueError(
                f"the format of {name} must be {' or '.join(_SOURCE_CLASS_BY_FORMAT)}"
            )
        return source_class(config["folder"], tables, columns)
    connections = config.get("connections", Database.connections)
    return Database.from_environment(
        config["jdbc"],
        connections=connections,
        table_names=tables,
        column_names=columns,
    )


def read_attribute_map(spark: SparkSession, path: str) -> AttributeMap:
    """Return the default map with overrides from a JSON file of `AttributeMap.revised` arguments:

    {"without": ["OnJet"],
     "attributes": [{"code": "OnEbay", "column": "udf_isebay", "kind": "flag"}]}
    """
    overrides = files.read_record(spark, path)
    try:
        specs = overrides.pop("attributes", [])
        attributes = [
            Attribute(**a | {"kind": AttributeKind(a.get("kind", AttributeKind.PLAIN))})
            for a in specs
        ]
        attribute_map = DEFAULT_MAP.revised(attributes, **overrides)
    except TypeError as error:
        raise ValueError(f"{path} is no attribute map: {error}") from None
    attribute_map.check_columns(SNAPSHOT.names)
    return attribute_map
