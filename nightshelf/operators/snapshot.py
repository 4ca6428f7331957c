"""The product snapshot: ERP items enriched with their web content."""

from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightshelf.model.schemas import CONTENT, KEY, TABLES
from nightshelf.operators.columns import select_columns
from nightshelf.operators.dedupe import preferred_rows
from nightshelf.operators.erp import MAIN_WAREHOUSE, build_erp_extract
from nightshelf.operators.skew import (
    ROWS_PER_SHARE,
    SALT_COLUMN,
    SkewedKeySalter,
    get_salted_join_keys,
    with_shuffle_join_hint,
)
from nightshelf.sources.tables import SOURCE_TABLES, Sources

GENERAL_KEY = "general_item_code"


def build_content_extract(
    general: DataFrame,
    info: DataFrame,
    google: DataFrame,
    product_lines: DataFrame,
    rows_per_share: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Left join the general table to the other three web tables.

    `general_item_code` is always populated, while `item_code` is null for a product without an info
    row. Duplicate keys fan out; a key that produces more than `rows_per_share` rows is salted.
    """
    salter = _build_content_salter(general, info, google, rows_per_share)
    return _join_salted_content(salter, product_lines).drop(SALT_COLUMN)


def enrich_items(
    erp: DataFrame, content: DataFrame, require_info: bool = True
) -> DataFrame:
    """Left join ERP rows to a content extract, keeping items without content.

    With `require_info`, all content columns are null for a product without an info row.
    """
    if require_info:
        content = content.filter(f"{KEY} IS NOT NULL")
    content_by_code = content.drop(KEY).withColumnRenamed(GENERAL_KEY, KEY)
    return erp.join(content_by_code, get_salted_join_keys(erp, KEY), "left")


def erp_rows(sources: Sources, warehouse_code: str = MAIN_WAREHOUSE) -> DataFrame:
    """Build the ERP extract for the snapshot."""
    vendors = with_shuffle_join_hint(sources.erp_item_vendor)
    warehouses = with_shuffle_join_hint(sources.erp_item_warehouse)
    return build_erp_extract(sources.erp_item, vendors, warehouses, warehouse_code)


def build_snapshot(
    sources: Sources,
    warehouse_code: str = MAIN_WAREHOUSE,
    require_info: bool = True,
    rows_per_share: int = ROWS_PER_SHARE,
) -> DataFrame:
    """Build the full snapshot, with one row for every combination of a product's source rows."""
    salter = _build_content_salter(
        sources.web_general,
        sources.web_product_info,
        sources.web_google,
        rows_per_share,
    )
    required_tables = ["general", "info"] if require_info else ["general"]
    erp = salter.copy_to_shares(
        erp_rows(sources, warehouse_code), if_in=required_tables
    )
    content = _join_salted_content(salter, sources.web_product_line)
    return enrich_items(erp, content, require_info).drop(SALT_COLUMN)


def current_rows(
    sources: Sources,
    columns: Collection[str] | None = None,
    warehouse_code: str = MAIN_WAREHOUSE,
    require_info: bool = True,
) -> DataFrame:
    """Return the preferred snapshot row for each product, optionally limited to `columns`.

    A product's snapshot rows are the Cartesian product of its source rows, so the preferred one
    combines each table's preferred row. Deduplicating before the joins keeps every join one-to-one,
    which avoids fan-out and task skew when a key is duplicated in several tables.
    """
    erp = preferred_rows(erp_rows(sources, warehouse_code), columns=columns)
    return enrich_items(erp, get_preferred_content(sources, columns), require_info)


def get_preferred_content(
    sources: Sources, columns: Collection[str] | None = None
) -> DataFrame:
    """Return the preferred content extract row for each product."""
    brand_styles = preferred_rows(sources.web_product_line, "product_line", columns)
    general = _with_brand_style(sources.web_general, brand_styles)
    tables = (general, sources.web_product_info, sources.web_google)
    return _join_content(*(preferred_rows(table, columns=columns) for table in tables))


def filter_sources_by_codes(sources: Sources, codes: DataFrame) -> Sources:
    """Filter the source tables to the products in the `item_code` column of `codes`.

    When `codes` is small enough to broadcast, each table is filtered as it is scanned and only
    matching rows are shuffled.
    """
    filter_codes = codes.selectExpr(f"{KEY} AS wanted_code")

    def filter_table(name: str) -> DataFrame:
        table = getattr(sources, name)
        key_expr = f"rtrim({KEY})" if name.startswith("erp_") else KEY
        return table.join(
            filter_codes, F.expr(f"{key_expr} = wanted_code"), "left_semi"
        )

    keyed_table_names = (name for name in SOURCE_TABLES if KEY in TABLES[name].names)
    return replace(sources, **{name: filter_table(name) for name in keyed_table_names})


def _with_brand_style(general: DataFrame, product_lines: DataFrame) -> DataFrame:
    return general.join(product_lines, "product_line", "left").drop("product_line")


def _build_content_salter(
    general: DataFrame, info: DataFrame, google: DataFrame, rows_per_share: int
) -> SkewedKeySalter:
    return SkewedKeySalter(
        {"general": general, "info": info, "google": google}, KEY, rows_per_share
    )


def _join_salted_content(
    salter: SkewedKeySalter, product_lines: DataFrame
) -> DataFrame:
    general = _with_brand_style(salter.spread("general"), product_lines)
    return _join_content(general, salter.spread("info"), salter.spread("google"))


def _join_content(general: DataFrame, info: DataFrame, google: DataFrame) -> DataFrame:
    keyed_info = info.selectExpr(f"{KEY} AS {GENERAL_KEY}", "*")
    joined_df = (
        general.join(google, get_salted_join_keys(general, KEY), "left")
        .withColumnRenamed(KEY, GENERAL_KEY)
        .join(keyed_info, get_salted_join_keys(general, GENERAL_KEY), "left")
    )
    available_columns = set(joined_df.columns)
    return select_columns(
        joined_df,
        [
            c
            for c in (GENERAL_KEY, KEY, SALT_COLUMN, *CONTENT.names)
            if c in available_columns
        ],
    )
