"""Extracts of the ERP tables. Inputs are the raw tables; results have no trailing spaces."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from nightshelf.functions.product import enabled_flag, yes_no_to_boolean
from nightshelf.functions.sql import literal
from nightshelf.model.schemas import ERP_EXTRACT, KEY
from nightshelf.operators.columns import select_columns, strip_trailing_spaces

MAIN_WAREHOUSE = "000"

# Maps each boolean output column to the ERP's Y/N column for shipping, status or a sales channel.
FLAG_COLUMNS = {
    "freeship_excluded": "udf_shipping_exclusion",
    "clearance": "udf_on_clearance",
    "drop_ship_only": "udf_drp_shp_only",
    "review_req": "udf_review_required",
    "special_order": "udf_specialorder",
    "on_amazon_seller": "udf_isamaz002",
    "on_amazon_vendor": "udf_isamaz009",
    "on_ebay": "udf_isebay",
    "on_newegg": "udf_isnewegg",
    "on_global": "udf_isglobal",
    "on_jet": "udf_isjet",
    "on_walmart": "udf_iswalmart",
}


def get_item_codes(items: DataFrame) -> DataFrame:
    """Return the distinct item codes in the ERP."""
    return items.selectExpr(f"rtrim({KEY}) AS {KEY}").distinct()


def get_warehouse_rows(
    warehouses: DataFrame, warehouse_code: str = MAIN_WAREHOUSE
) -> DataFrame:
    """Return the item order quantities for one warehouse."""
    code_literal = literal(warehouse_code)
    # The prefix filter can be pushed down to the source, unlike a filter on the trimmed value.
    candidates_df = warehouses.filter(f"startswith(warehouse_code, {code_literal})")
    matched_df = strip_trailing_spaces(candidates_df).filter(
        f"warehouse_code = {code_literal}"
    )
    return matched_df.drop("warehouse_code")


def build_erp_extract(
    items: DataFrame,
    vendors: DataFrame,
    warehouses: DataFrame,
    warehouse_code: str = MAIN_WAREHOUSE,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join each item to its warehouse row and, if it has a primary vendor, that vendor's row.

    Items missing a required match are dropped. Items with and without a primary vendor are
    handled in a single pass. Item columns listed in `carry` are passed through unchanged.
    """
    offers_df = vendors.selectExpr(
        f"rtrim({KEY}) AS {KEY}",
        "rtrim(vendor_no) AS primary_vendor_no",
        "rtrim(vendor_alias_item_no) AS vendor_alias_item_no",
        "true AS vendor_listed",
    )
    extract_df = (
        strip_trailing_spaces(items, keep=carry)
        .join(offers_df, [KEY, "primary_vendor_no"], "left")
        .filter("vendor_listed OR primary_vendor_no IS NULL")
        .join(get_warehouse_rows(warehouses, warehouse_code), KEY)
    )
    return select_columns(extract_df, [*ERP_EXTRACT.names, *carry])


def split_by_primary_vendor(extract_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into rows with and without a primary vendor; the latter omit the vendor alias."""
    return (
        extract_df.filter("primary_vendor_no IS NOT NULL"),
        extract_df.filter("primary_vendor_no IS NULL").drop("vendor_alias_item_no"),
    )


def filter_sellable_items(items: DataFrame) -> DataFrame:
    """Keep active new items and non-discontinued used items, excluding those with a null status."""
    return strip_trailing_spaces(items).filter(
        "category2 = 'NEW' AND inactive_item <> 'Y' OR category2 = 'USED' AND product_type <> 'D'"
    )


def get_sellable_offers(
    items: DataFrame,
    vendors: DataFrame,
    warehouses: DataFrame,
    product_lines: DataFrame,
    warehouse_code: str = MAIN_WAREHOUSE,
) -> DataFrame:
    """Return vendor offers for the warehouse's sellable items of known brands.

    Each item is joined to its primary vendor, or to all of its vendors if no primary is set.
    """
    return (
        filter_sellable_items(items)
        .join(strip_trailing_spaces(product_lines), "product_line")
        .join(get_warehouse_rows(warehouses, warehouse_code), KEY)
        .join(strip_trailing_spaces(vendors), KEY)
        .filter("primary_vendor_no IS NULL OR primary_vendor_no = vendor_no")
    )


def parse_item_flags(
    items: DataFrame, flags: Mapping[str, str] = FLAG_COLUMNS
) -> DataFrame:
    """Return each item's code, its `enabled` flag and its Y/N columns as booleans."""
    return strip_trailing_spaces(items).selectExpr(
        KEY,
        f"{enabled_flag('inactive_item')} AS enabled",
        *(f"{yes_no_to_boolean(column)} AS {name}" for name, column in flags.items()),
    )


def filter_active(df: DataFrame) -> DataFrame:
    """Keep rows that are not marked inactive."""
    return df.filter(enabled_flag("inactive_item"))


def filter_by_product_type(df: DataFrame, product_type: str) -> DataFrame:
    """Keep rows that exactly match the given product type."""
    return df.filter(f"product_type = {literal(product_type)}")
