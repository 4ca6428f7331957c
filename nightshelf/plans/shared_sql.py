"""Shared CTEs and SQL builders for the DuckDB reference queries.

They implement the definitions directly, without optimizing for performance, to provide an
independent check on the Spark plans.
"""

from collections.abc import Iterable

from nightshelf.model.attributes import (
    ASSOCIATIONS,
    ATTRIBUTES,
    Attribute,
    AttributeKind,
)
from nightshelf.model.schemas import CONTENT, ERP_EXTRACT, SNAPSHOT, TABLES, TEXT, TIME

ALL_COLUMNS = ", ".join(SNAPSHOT.names)
CONTENT_COLUMNS = SNAPSHOT.names[1:]


def union_all(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL ".join(selects)


def text(column: str, table: str = "") -> str:
    """Build an expression that formats a snapshot column as a string."""
    column_ref = f"{table}.{column}" if table else column
    if SNAPSHOT[column].dataType == TIME:
        return f"strftime({column_ref}, '%Y-%m-%d %H:%M:%S.%f')"
    return f"CAST({column_ref} AS VARCHAR)"


def json_object_sql(columns: Iterable[str]) -> str:
    """Build an expression that serializes snapshot columns as a JSON object of strings."""
    return f"CAST(json_object({', '.join(f'{c!r}, {text(c)}' for c in columns)}) AS VARCHAR)"


def tokens(expr: str) -> str:
    """Build an expression that splits a pipe- or comma-delimited string into tokens."""
    split_expr = f"string_split_regex({expr}, '[|,]')"
    return f"CASE WHEN {expr} NOT IN ('', 'nan') THEN {split_expr} ELSE [] END"


def loose(code: str) -> str:
    """Build an expression that normalizes a code: trim spaces and uppercase ASCII letters."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({code}, ' '), '{letters}', '{letters.upper()}')"


def dedup_order_sql(columns: Iterable[str]) -> str:
    """Build the deduplication sort order: latest update first, with `columns` as tie-breakers."""
    return ", ".join(
        ["date_updated DESC NULLS LAST", *(f"{c} NULLS FIRST" for c in columns)]
    )


def same_content_sql(left: str, right: str) -> str:
    """Build a null-safe equality predicate over all non-key snapshot columns."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in CONTENT_COLUMNS
    )


def change_set_sql(current: str, previous: str) -> str:
    """Build a query for the change set between two tables with one row per item code."""
    return f"""
    SELECT 'insert' AS change_type, c.* FROM {current} c ANTI JOIN {previous} USING (item_code)
    UNION ALL SELECT 'delete', p.* FROM {previous} p ANTI JOIN {current} USING (item_code)
    UNION ALL SELECT 'update', c.* FROM {current} c JOIN {previous} p ON c.item_code = p.item_code
              WHERE NOT ({same_content_sql("c", "p")})"""


def links_in(table: str) -> str:
    """Build a query for a table's distinct product associations, excluding empty targets."""
    associations_sql = union_all(
        f"SELECT item_code, '{a.name}' AS association, unnest({tokens(a.column)}) AS target"
        f" FROM {table}"
        for a in ASSOCIATIONS
    )
    return f"SELECT DISTINCT * FROM ({associations_sql}) WHERE target <> ''"


def attribute_text(attribute: Attribute) -> str:
    """Build an expression for an attribute's string value, or NULL if it is missing."""
    if attribute.kind is AttributeKind.FLAG:
        return f"CASE {attribute.column} WHEN 'Y' THEN 'true' WHEN 'N' THEN 'false' END"
    if attribute.is_link:
        return """CASE WHEN product_url LIKE '%pricelist%' AND is_new_style
                       THEN 'http://www.shop.example/products.htm?item=' || item_code
                       ELSE 'http://' || nullif(product_url, '') END || '?ref=gbase'"""
    return f"nullif(nullif({text(attribute.column)}, ''), 'nan')"


def attributes_sql(table: str, attributes: Iterable[Attribute] = ATTRIBUTES) -> str:
    """Build a query that unpivots to one row per product and attribute (NULL `data` if missing)."""
    return union_all(
        f"SELECT item_code AS identifier, '{a.code}' AS attribute, '{a.kind}' AS kind,"
        f" {attribute_text(a)} AS data, nullif('{a.unit or ''}', '') AS unit FROM {table}"
        for a in attributes
    )


def _json_member_sql(attribute: Attribute) -> str:
    value = attribute_text(attribute)
    encoded = (
        f"CASE WHEN ({value}) IS NOT NULL THEN CAST(to_json({value}) AS VARCHAR) END"
    )
    data = {
        AttributeKind.PLAIN: encoded,
        AttributeKind.FLAG: value,
        AttributeKind.PRICE: f"""'[{{"amount":' || {encoded} || ',"currency":"{attribute.unit}"}}]'""",
        AttributeKind.MEASURE: f"""'{{"amount":' || {encoded} || ',"unit":"{attribute.unit}"}}'""",
    }[attribute.kind]
    return f"""'"{attribute.code}":[{{"data":' || {data} || ',"locale":null,"scope":null}}]'"""


def documents_sql(table: str) -> str:
    """Build a query that adds each row's JSON document and the stub PIM's status codes."""
    members = ", ".join(map(_json_member_sql, ATTRIBUTES))
    associations = ", ".join(
        f"'{a.name}': {{'products': {tokens(a.column)}}}" for a in ASSOCIATIONS
    )
    has_empty_token = " OR ".join(
        f"list_contains({tokens(a.column)}, '')" for a in ASSOCIATIONS
    )
    return f"""
    SELECT *, item_code AS identifier, inactive_item IS DISTINCT FROM 'Y' AS enabled,
           list_count([{", ".join(map(attribute_text, ATTRIBUTES))}])::INTEGER AS attribute_count,
           '{{"identifier":' || to_json(item_code) AS opening,
           ',"enabled":' || enabled || ',"values":{{' || concat_ws(',', {members}) || '}}'
               AS values_part,
           ',"associations":' || to_json({{{associations}}}) AS associations_part,
           opening || values_part || associations_part || '}}' AS document,
           CASE WHEN udf_upc NOT IN ('', 'nan') AND NOT regexp_full_match(udf_upc, '[0-9]{{12}}')
                THEN 422 ELSE 204 END AS values_status,
           CASE WHEN {has_empty_token} THEN 422 ELSE 204 END AS associations_status,
           values_status = 204 AND associations_status = 204 AS is_accepted
    FROM {table}"""


def _trimmed_table_sql(table: str) -> str:
    columns = (
        f"rtrim({f.name}, ' ') AS {f.name}" if f.dataType == TEXT else f.name
        for f in TABLES[table]
    )
    key_column = TABLES[table].names[0]
    return f"SELECT {', '.join(columns)}, t.{key_column} AS {table}_key FROM {table} t"


def _deduplicate_by_key_sql(table: str, key: str = "item_code") -> str:
    order_by = dedup_order_sql(SNAPSHOT.names)
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


def product_ctes_sql(item_condition: str, warehouse: str = "000") -> str:
    """Build the snapshot and change set CTEs for the ERP items matching `item_condition`."""
    return f"""
WITH RECURSIVE
items AS (FROM ({_trimmed_table_sql("erp_item")}) WHERE {item_condition}),
vendors AS ({_trimmed_table_sql("erp_item_vendor")}),
brands AS ({_trimmed_table_sql("erp_product_line")}),
main_stock AS (FROM ({_trimmed_table_sql("erp_item_warehouse")}) WHERE warehouse_code = '{warehouse}'),
erp_rows AS (
    SELECT {", ".join(ERP_EXTRACT.names)}, erp_item_key FROM (
        FROM items JOIN main_stock USING (item_code) JOIN vendors USING (item_code)
        WHERE vendor_no = primary_vendor_no
        UNION ALL BY NAME
        FROM items JOIN main_stock USING (item_code) WHERE primary_vendor_no IS NULL)),
content_rows AS (
    SELECT g.item_code AS general_item_code, i.item_code, {", ".join(CONTENT.names)}
    FROM web_general g
    LEFT JOIN web_product_line l ON l.product_line = g.product_line
    LEFT JOIN web_google o ON o.item_code = g.item_code
    LEFT JOIN web_product_info i ON i.item_code = g.item_code),
enriched AS (FROM erp_rows LEFT JOIN content_rows USING (item_code)),
today AS (SELECT {ALL_COLUMNS} FROM enriched),
current_rows AS ({_deduplicate_by_key_sql("today")}),
previous_rows AS ({_deduplicate_by_key_sql("last_snapshot")}),
changes AS ({change_set_sql("current_rows", "previous_rows")}),
upserts AS (FROM changes WHERE change_type <> 'delete'),
sent AS ({documents_sql("upserts")}),
content_changes AS (
    FROM (FROM (SELECT 'current' AS taken_from, * FROM today
                UNION ALL SELECT 'previous', * FROM last_snapshot)
          QUALIFY count(*) OVER (PARTITION BY {", ".join(CONTENT_COLUMNS)}) = 1)
    QUALIFY row_number() OVER (
        PARTITION BY item_code ORDER BY taken_from, {dedup_order_sql(SNAPSHOT.names)}) = 1)"""


WITH_PRODUCTS = product_ctes_sql("true")

WITH_NIGHTS = f"""
WITH RECURSIVE
nights AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS night_no
    FROM (SELECT DISTINCT snapshot_date FROM snapshot_archive)),
night_rows AS (
    SELECT *, [{", ".join(map(text, CONTENT_COLUMNS))}] AS cells
    FROM ({_deduplicate_by_key_sql("snapshot_archive", "item_code, snapshot_date")})
    JOIN nights USING (snapshot_date))"""
