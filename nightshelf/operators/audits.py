"""Data quality audits for source records that never reach the PIM or reach it with bad values."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from nightshelf.functions.product import check_digit
from nightshelf.functions.sql import array_of, literal, named_struct, quoted
from nightshelf.functions.text import (
    blank_to_null,
    encoding_checks,
    is_digits,
    normalize_code,
)
from nightshelf.model.schemas import KEY
from nightshelf.operators.columns import (
    aggregate,
    melt,
    strip_trailing_spaces,
    get_string_columns,
)
from nightshelf.operators.erp import (
    MAIN_WAREHOUSE,
    get_item_codes,
    filter_active,
    get_warehouse_rows,
)
from nightshelf.operators.snapshot import erp_rows
from nightshelf.sources.tables import Sources
from nightshelf.storage.scratch import materialize

# Expected number of digits for each ERP barcode column.
BARCODE_DIGITS = {"udf_upc": 12, "udf_gtin14": 14}

# Conflict name -> (ERP price column, floor column). A price should not be below its floor.
PRICE_FLOORS = {
    "price_below_cost": ("standard_unit_price", "standard_unit_cost"),
    "price_below_advertised_minimum": ("standard_unit_price", "udf_map_price"),
    "list_price_below_price": ("suggested_retail_price", "standard_unit_price"),
    "vendor_price_below_cost": ("udf_amazon_vendor_price", "standard_unit_cost"),
}


def find_excluded_items(
    items: DataFrame,
    vendors: DataFrame,
    warehouses: DataFrame,
    warehouse_code: str = MAIN_WAREHOUSE,
) -> DataFrame:
    """Find items dropped from the ERP extract due to a missing warehouse or primary vendor row."""
    item_vendors = strip_trailing_spaces(vendors).selectExpr(
        KEY, "vendor_no AS primary_vendor_no"
    )
    vendor_keys = item_vendors.distinct()
    warehouse_keys = (
        get_warehouse_rows(warehouses, warehouse_code).select(KEY).distinct()
    )
    return (
        strip_trailing_spaces(items.select(KEY, "product_line", "primary_vendor_no"))
        .join(
            vendor_keys.selectExpr("*", "true AS listed"),
            [KEY, "primary_vendor_no"],
            "left",
        )
        .join(warehouse_keys.selectExpr("*", "true AS stocked"), KEY, "left")
        .join(aggregate(vendor_keys, [KEY], vendors="count(*)"), KEY, "left")
        .selectExpr(
            KEY,
            "product_line",
            "primary_vendor_no",
            "stocked IS NULL AS no_main_warehouse",
            "primary_vendor_no IS NOT NULL AND listed IS NULL AS no_vendor_row",
            "coalesce(vendors, 0) AS vendor_count",
        )
        .filter("no_main_warehouse OR no_vendor_row")
    )


def _union_item_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged = (
        df.selectExpr(f"{literal(name)} AS table_name", KEY)
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged)


def find_content_gaps(
    items: DataFrame, general: DataFrame, info: DataFrame, google: DataFrame
) -> DataFrame:
    """Find ERP items with no web content and report which web rows are missing.

    `fixable` is true if the required rows would match after normalizing the item codes.
    """
    erp = strip_trailing_spaces(items.select(KEY))
    tables = {"erp": erp, "general": general, "info": info, "google": google}
    codes = _union_item_codes(tables)
    presence_aggs = {f"in_{name}": f"bool_or(table_name = '{name}')" for name in tables}
    gaps = aggregate(codes, [KEY], **presence_aggs).filter(
        "in_erp AND NOT (in_general AND in_info)"
    )
    normalized_matches = aggregate(
        codes.selectExpr("table_name", f"{normalize_code(KEY)} AS loose"),
        ["loose"],
        fixable=f"{presence_aggs['in_general']} AND {presence_aggs['in_info']}",
    )
    return (
        gaps.selectExpr("*", f"{normalize_code(KEY)} AS loose")
        .join(normalized_matches, "loose")
        .selectExpr(
            KEY,
            """CASE WHEN in_info THEN 'no_general'
                    WHEN in_general THEN 'no_info' ELSE 'neither' END AS reason""",
            "in_google AS feed_lost",
            "fixable",
        )
    )


def find_orphan_rows(items: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find each table's codes that are not in the ERP, suggesting a match by normalized code."""
    erp_codes = get_item_codes(items)
    normalized_lookup = aggregate(
        erp_codes.selectExpr(KEY, f"{normalize_code(KEY)} AS loose"),
        ["loose"],
        likely_item_code=f"min({KEY})",
    )
    return (
        aggregate(_union_item_codes(tables), ["table_name", KEY], row_count="count(*)")
        .join(erp_codes, KEY, "left_anti")
        .selectExpr("*", f"{normalize_code(KEY)} AS loose")
        .join(normalized_lookup, "loose", "left")
        .select("table_name", KEY, "row_count", "likely_item_code")
    )


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Find duplicate keys and the columns in which their rows conflict.

    Duplicates are detected from the key column alone and materialized first, so that Spark has
    size statistics for the small key set and can select their rows without shuffling the table.
    """
    value_columns = sorted(column for column in rows.columns if column != key)
    counts = aggregate(rows, [key], copies="count(*)")
    duplicate_keys = materialize(
        counts.filter("copies > 1").select(key), "repeated-keys"
    )
    variants = aggregate(
        rows.join(duplicate_keys, key, "left_semi"), rows.columns, _copies="count(*)"
    )

    def name_if_conflicting(column: str) -> str:
        value = quoted(column)
        has_conflict = (
            f"min({value}) <> max({value}) OR count({value}) NOT IN (0, count(*))"
        )
        return f"IF({has_conflict}, {literal(column)}, NULL)"

    return aggregate(
        variants,
        [key],
        row_count="sum(_copies)",
        distinct_rows="count(*)",
        conflicting_columns=f"array_join({array_of(map(name_if_conflicting, value_columns))}, ',')",
    ).withColumnRenamed(key, "key_value")


def encoding_problems(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Return the key, `column_name` and `problem` for each encoding issue in a string column."""
    columns = get_string_columns(rows)
    # Nearly all rows are clean, so prefilter on the concatenated row before unpivoting.
    row_text_sql = f"concat_ws(' ', {', '.join(map(quoted, columns))})"
    candidates = rows.filter(" OR ".join(encoding_checks(row_text_sql).values()))
    cells = melt(
        candidates, [key], {c: quoted(c) for c in columns}, "column_name", "cell"
    )
    check_results = melt(
        cells, [key, "column_name"], encoding_checks("cell"), "problem", "found"
    )
    return check_results.filter("found").drop("found")


def find_snapshot_encoding_issues(sources: Sources) -> DataFrame:
    """Find the distinct encoding issues in the snapshot.

    Web tables are checked during the scan and only the issues are joined, so that their long
    text columns are never shuffled.
    """
    erp = erp_rows(sources)
    web_tables = (
        sources.web_general.drop("product_line"),
        sources.web_product_info,
        sources.web_google,
    )
    web_issues = reduce(
        DataFrame.unionByName, map(encoding_problems, web_tables)
    ).distinct()
    for required_table in (sources.web_general, sources.web_product_info, erp):
        web_issues = web_issues.join(
            required_table.select(KEY).distinct(), KEY, "left_semi"
        )
    return encoding_problems(erp).unionByName(web_issues).distinct()


def find_invalid_barcodes(items: DataFrame) -> DataFrame:
    """Find invalid barcodes: 'malformed', 'placeholder' (all zeros) or 'wrong_check_digit'."""

    def barcode_check_sql(column: str, digits: int) -> str:
        barcode = blank_to_null(column)
        problem_sql = f"""
            CASE WHEN NOT {is_digits(barcode, digits)} THEN 'malformed'
                 WHEN {column} = repeat('0', {digits}) THEN 'placeholder'
                 WHEN right({column}, 1) <> string({check_digit(column, digits)})
                     THEN 'wrong_check_digit' END"""
        return named_struct({"barcode": column, "problem": problem_sql})

    checks = {
        column: barcode_check_sql(column, digits)
        for column, digits in BARCODE_DIGITS.items()
    }
    check_results = melt(
        strip_trailing_spaces(items), [KEY], checks, "column_name", "finding"
    )
    return check_results.selectExpr(KEY, "column_name", "finding.*").filter(
        "problem IS NOT NULL"
    )


def find_price_conflicts(
    items: DataFrame, floors: Mapping[str, tuple[str, str]] = PRICE_FLOORS
) -> DataFrame:
    """Find prices of active items that are below their price floor."""
    checks = {
        name: f"IF({amount} < {floor}, {named_struct({'amount': amount, 'floor': floor})}, NULL)"
        for name, (amount, floor) in floors.items()
    }
    active_items = filter_active(strip_trailing_spaces(items))
    return melt(
        active_items, [KEY, "product_line"], checks, "conflict", "prices"
    ).selectExpr(
        KEY,
        "product_line",
        "conflict",
        "prices.amount",
        "prices.floor AS floor_amount",
        "prices.floor - prices.amount AS shortfall",
    )
