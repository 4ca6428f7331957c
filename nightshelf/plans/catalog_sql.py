"""DuckDB reference queries for the `catalog` plans."""

from nightshelf.model.attributes import ASSOCIATIONS
from nightshelf.plans.shared_sql import WITH_PRODUCTS, attributes_sql, tokens, union_all

_WITH_CATALOG_VALUES = f"""{WITH_PRODUCTS},
held AS (
    SELECT identifier, entry.code AS attribute, entry.data AS data, entry.unit AS unit
    FROM (SELECT identifier, unnest(attribute_values) AS entry,
                 generate_subscripts(attribute_values, 1) AS place FROM pim_product)
    WHERE entry.code IS NOT NULL AND entry.data IS NOT NULL
    QUALIFY place = min(place) OVER (PARTITION BY identifier, entry.code))"""

_LISTS = union_all(
    f"SELECT identifier, 'associations', '{a.name}',"
    f" coalesce(array_to_string({entries}, ','), ''), NULL, '{origin}' FROM {table}"
    for a in ASSOCIATIONS
    for origin, table, entries in (
        ("sent", "merged", tokens(a.column)),
        ("kept", "pim_product", f"associations.{a.catalog_field}"),
    )
)


def _merged_fields_sql(condition: str) -> str:
    return f"""{_WITH_CATALOG_VALUES},
merged AS (FROM sent WHERE {condition}),
offered AS (
    SELECT identifier, 'values' AS section, attribute AS field, data, unit, 'sent' AS origin
    FROM ({attributes_sql("merged")}) WHERE data IS NOT NULL
    UNION ALL SELECT identifier, 'values', attribute, data, unit, 'kept' FROM held
    UNION ALL {_LISTS}),
products AS (
    SELECT identifier, coalesce(s.enabled, p.enabled) AS enabled,
           CASE WHEN p.enabled IS NULL THEN 'inserted' WHEN s.enabled IS NULL THEN 'untouched'
                ELSE 'updated' END AS action
    FROM pim_product p FULL JOIN merged s USING (identifier))
FROM offered JOIN products USING (identifier)
QUALIFY origin = max(origin) OVER (PARTITION BY identifier, section, field)"""


MERGE_INTO_CATALOG_SQL = _merged_fields_sql("true")

MERGE_BRAND_INTO_CATALOG_SQL = _merged_fields_sql("product_line = 'VORQ'")

# Source amounts have two decimal places, so a PIM amount can only match if any extra digits are 0.
CATALOG_DRIFT_SQL = rf"""{_WITH_CATALOG_VALUES},
findings AS (
    SELECT coalesce(identifier, item_code) AS identifier,
           CASE WHEN p.identifier IS NULL THEN 'not_in_pim'
                WHEN item_code IS NULL THEN 'only_in_pim'
                WHEN enabled <> (inactive_item IS DISTINCT FROM 'Y') THEN 'enabled_differs'
           END AS problem,
           NULL::VARCHAR AS attribute, NULL::VARCHAR AS source_data, NULL::VARCHAR AS pim_data,
           NULL::VARCHAR AS pim_unit
    FROM current_rows FULL JOIN pim_product p ON identifier = item_code
    UNION ALL
    SELECT identifier,
           CASE WHEN s.data IS NULL AND h.data IS NULL THEN NULL
                WHEN h.data IS NULL THEN 'value_missing' WHEN s.data IS NULL THEN 'value_stale'
                WHEN s.unit IS DISTINCT FROM h.unit THEN 'value_differs'
                WHEN kind IN ('price', 'measure')
                     AND regexp_full_match(h.data, '-?[0-9]+(\.[0-9][0-9]?0*)?')
                     AND TRY_CAST(h.data AS DECIMAL(38, 2)) = TRY_CAST(s.data AS DECIMAL(38, 2))
                    THEN NULL
                WHEN s.data <> h.data THEN 'value_differs' END,
           attribute, s.data, h.data, h.unit
    FROM ({attributes_sql("current_rows")}) s SEMI JOIN pim_product USING (identifier)
    LEFT JOIN held h USING (identifier, attribute))
FROM findings WHERE problem IS NOT NULL"""

_ENTRIES = union_all(
    f"SELECT identifier, '{field}' AS field, unnest(associations.{field}) AS target,"
    f" generate_subscripts(associations.{field}, 1) AS place FROM pim_product"
    for field in (a.catalog_field for a in ASSOCIATIONS)
)

_REMAINING = ", ".join(
    f"coalesce(string_agg(target, ',' ORDER BY place) FILTER (field = '{field}' AND NOT lost), '')"
    f" AS {field}"
    for field in (a.catalog_field for a in ASSOCIATIONS)
)

DISABLE_REMOVED_PRODUCTS_SQL = f"""{WITH_PRODUCTS},
products AS (
    SELECT identifier, identifier NOT IN (SELECT item_code FROM items) AS removed,
           enabled AS was_enabled
    FROM pim_product),
entries AS (
    SELECT *, target IN (SELECT identifier FROM products WHERE removed) AS lost FROM ({_ENTRIES}))
SELECT identifier, removed, was_enabled, was_enabled AND NOT removed AS enabled,
       (count(*) FILTER (lost))::INTEGER AS links_dropped, {_REMAINING}
FROM products LEFT JOIN entries USING (identifier)
GROUP BY 1, 2, 3 HAVING removed AND was_enabled OR links_dropped > 0"""
