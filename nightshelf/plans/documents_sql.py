"""DuckDB SQL equivalents of the plans in `documents`."""

from nightshelf.model.attributes import ASSOCIATIONS
from nightshelf.plans.shared_sql import (
    WITH_PRODUCTS,
    attributes_sql,
    documents_sql,
    tokens,
    union_all,
)

MAP_ATTRIBUTES_SQL = f"""{WITH_PRODUCTS}
FROM ({attributes_sql("current_rows")}) WHERE data IS NOT NULL"""

BUILD_DOCUMENTS_SQL = (
    f"{WITH_PRODUCTS} SELECT identifier, change_type, enabled, document FROM sent"
)

PAYLOAD_AUDIT_WRITE_SQL = f"""{WITH_PRODUCTS}
SELECT identifier, 'values' AS phase, opening || values_part || '}}' AS payload FROM sent
UNION ALL SELECT identifier, 'associations', opening || associations_part || '}}' FROM sent"""

PAYLOAD_JSONL_WRITE_SQL = f"""{WITH_PRODUCTS}
SELECT identifier, document FROM ({documents_sql("current_rows")})"""

_MEASURES = ", ".join(
    f"{column} AS {name}, CASE WHEN {column} IS NOT NULL THEN '{unit}' END AS {name}_unit"
    for name, column, unit in (
        ("product_weight", "ship_weight", "POUND"),
        *(
            (f"product_{dim}", f"item_{dim}", "INCH")
            for dim in ("length", "width", "height")
        ),
        *(
            (f"shipping_{dim}", f"ship_{dim}", "INCH")
            for dim in ("length", "width", "height")
        ),
    )
)

MEASURE_CSV_EXPORT_SQL = f"""{WITH_PRODUCTS}
SELECT item_code AS identifier, {_MEASURES} FROM current_rows"""

_EMPTY_TOKENS = union_all(
    f"SELECT item_code, '{a.name}', 'empty_token', NULL FROM upserts"
    f" WHERE list_contains({tokens(a.column)}, '')"
    for a in ASSOCIATIONS
)

VALIDATE_DOCUMENTS_SQL = f"""{WITH_PRODUCTS},
checked AS (
    SELECT identifier, attribute AS field,
           CASE WHEN attribute = 'UPC' AND NOT regexp_full_match(data, '[0-9]{{12}}')
                  OR attribute = 'GTIN' AND NOT regexp_full_match(data, '[0-9]{{14}}')
                    THEN 'bad_barcode'
                WHEN attribute LIKE 'Title%' AND length(data) > TRY_CAST(attribute[6:] AS INTEGER)
                    THEN 'too_long'
                WHEN kind IN ('price', 'measure') AND data LIKE '-%' THEN 'negative_amount'
           END AS rule, data
    FROM ({attributes_sql("upserts")}))
FROM checked WHERE rule IS NOT NULL UNION ALL {_EMPTY_TOKENS}"""
