"""DuckDB reference queries for the `audits` plans."""

from nightshelf.model.attributes import DEFAULT_MAP, AttributeKind
from nightshelf.model.schemas import SNAPSHOT, TABLES, TEXT
from nightshelf.operators.audits import PRICE_FLOORS
from nightshelf.plans.shared_sql import (
    WITH_PRODUCTS,
    attributes_sql,
    loose,
    text,
    union_all,
)

ITEMS_LEFT_OUT_SQL = f"""{WITH_PRODUCTS}
SELECT item_code, product_line, primary_vendor_no,
       item_code NOT IN (SELECT item_code FROM main_stock) AS no_main_warehouse,
       primary_vendor_no IS NOT NULL AND NOT EXISTS (
           FROM vendors v WHERE v.item_code = i.item_code AND v.vendor_no = i.primary_vendor_no)
           AS no_vendor_row,
       (SELECT count(DISTINCT vendor_no) FROM vendors v WHERE v.item_code = i.item_code)
           AS vendor_count
FROM items i ANTI JOIN erp_rows USING (erp_item_key)"""

CONTENT_GAPS_SQL = f"""{WITH_PRODUCTS},
codes AS (
    SELECT DISTINCT item_code, {loose("item_code")} AS loose,
           item_code IN (SELECT item_code FROM web_general) AS in_general,
           item_code IN (SELECT item_code FROM web_product_info) AS in_info
    FROM items)
SELECT item_code,
       CASE WHEN in_general THEN 'no_info' WHEN in_info THEN 'no_general' ELSE 'neither' END
           AS reason,
       item_code IN (SELECT item_code FROM web_google) AS feed_lost,
       loose IN (SELECT {loose("item_code")} FROM web_general)
           AND loose IN (SELECT {loose("item_code")} FROM web_product_info) AS fixable
FROM codes WHERE NOT (in_general AND in_info)"""

ORPHAN_ROWS_SQL = f"""{WITH_PRODUCTS},
codes AS (
    SELECT 'erp_item_vendor' AS table_name, item_code FROM vendors
    UNION ALL SELECT 'erp_item_warehouse', rtrim(item_code, ' ') FROM erp_item_warehouse
    UNION ALL SELECT 'web_general', item_code FROM web_general
    UNION ALL SELECT 'web_product_info', item_code FROM web_product_info
    UNION ALL SELECT 'web_google', item_code FROM web_google)
SELECT table_name, item_code, count(*) AS row_count,
       (SELECT min(i.item_code) FROM items i WHERE {loose("i.item_code")} = {loose("c.item_code")})
           AS likely_item_code
FROM codes c ANTI JOIN items USING (item_code) GROUP BY table_name, item_code"""


def _duplicate_keys_sql(table: str) -> str:
    key, *value_columns = TABLES[table].names
    conflict_exprs = (
        f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END"
        for c in sorted(value_columns)
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT t) AS distinct_rows,
           concat_ws(',', {", ".join(conflict_exprs)}) AS conflicting_columns
    FROM {table} t GROUP BY {key} HAVING count(*) > 1"""


REPEATED_KEY_AUDIT_SQL = union_all(
    _duplicate_keys_sql(table)
    for table in TABLES
    if table.startswith("web_") or table == "last_snapshot"
)

_TEXT_CELLS = union_all(
    f"SELECT item_code, '{field.name}' AS column_name, {field.name} AS cell FROM today"
    for field in SNAPSHOT
    if field.dataType == TEXT
)

# DuckDB cannot store invalid UTF-8, so this only checks for replacement and control characters.
UTF8_AUDIT_SQL = rf"""{WITH_PRODUCTS}, cells AS ({_TEXT_CELLS})
SELECT item_code, column_name, 'replacement_char' AS problem FROM cells
WHERE contains(cell, chr(65533))
UNION SELECT item_code, column_name, 'control_char' FROM cells
WHERE regexp_matches(translate(cell, chr(9) || chr(10) || chr(13), '   '), '[\x00-\x1F]')"""

BARCODE_AUDIT_SQL = f"""{WITH_PRODUCTS},
barcodes AS (
    SELECT item_code, 'udf_upc' AS column_name, udf_upc AS barcode, 12 AS digits FROM items
    UNION ALL SELECT item_code, 'udf_gtin14', udf_gtin14, 14 FROM items)
SELECT item_code, column_name, barcode,
       CASE WHEN length(barcode) <> digits OR regexp_matches(barcode, '[^0-9]') THEN 'malformed'
            WHEN barcode::BIGINT = 0 THEN 'placeholder'
            WHEN list_sum([(ascii(barcode[-i]) - 48) * (3 - 2 * (i % 2))
                           FOR i IN range(1, digits + 1)]) % 10 <> 0 THEN 'wrong_check_digit'
       END AS problem
FROM barcodes WHERE barcode NOT IN ('', 'nan') AND problem IS NOT NULL"""

PRICE_CONFLICTS_SQL = WITH_PRODUCTS + union_all(
    f"""
    SELECT item_code, product_line, '{name}' AS conflict, {amount} AS amount,
           {floor} AS floor_amount, {floor} - {amount} AS shortfall
    FROM items WHERE inactive_item IS DISTINCT FROM 'Y' AND {amount} < {floor}"""
    for name, (amount, floor) in PRICE_FLOORS.items()
)

ATTRIBUTE_COMPLETENESS_SQL = f"""{WITH_PRODUCTS},
enabled_rows AS (FROM current_rows WHERE inactive_item IS DISTINCT FROM 'Y'),
cells AS (FROM ({attributes_sql("enabled_rows")}) JOIN enabled_rows ON identifier = item_code)
SELECT *, filled / products AS share FROM (
    SELECT 'line' AS scope, product_line, attribute, count(*) AS products, count(data) AS filled
    FROM cells GROUP BY product_line, attribute
    UNION ALL SELECT 'all', NULL, attribute, count(*), count(data) FROM cells GROUP BY attribute)"""

CATEGORY_ROOTS_SQL = """
SELECT *, count(DISTINCT item_code) OVER (PARTITION BY category_root) AS root_products
FROM (SELECT DISTINCT item_code, google_product_category,
             string_split(google_product_category, ' >')[1] AS category_root FROM web_google)"""

# The exact statistics that `approx_snapshot_profile` estimates.
EXACT_SNAPSHOT_PROFILE_SQL = union_all(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,"
    f" count(*) FILTER ({text(c)} IN ('', 'nan')) AS blank_count,"
    f" count(DISTINCT {c}) AS distinct_values FROM last_snapshot"
    for c in SNAPSHOT.names
)

# The sorted prices from which `approx_price_quantiles` selects its quantiles.
SORTED_PRICES_SQL = union_all(
    f"SELECT rtrim(product_line, ' ') AS product_line, '{price.code}' AS attribute,"
    f" list({price.column} ORDER BY {price.column}) AS amounts"
    f" FROM erp_item WHERE {price.column} IS NOT NULL GROUP BY 1"
    for price in DEFAULT_MAP.of_kind(AttributeKind.PRICE)
)
