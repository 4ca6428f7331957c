"""DuckDB SQL equivalents of the plans in `corrections`."""

from nightshelf.model.attributes import ASSOCIATIONS, ATTRIBUTES
from nightshelf.plans.catalog_sql import CATALOG_DRIFT_SQL
from nightshelf.plans.corrections import REVISED_MAP
from nightshelf.plans.shared_sql import (
    ALL_COLUMNS,
    WITH_NIGHTS,
    WITH_PRODUCTS,
    attributes_sql,
    change_set_sql,
    documents_sql,
    tokens,
)

_CODES = list(dict.fromkeys(a.code for a in ATTRIBUTES + REVISED_MAP.attributes))


def _patches_sql(relation: str) -> str:
    """Build SQL aggregating `attributes_sql` rows into JSON `members` and a status per product."""
    return f"""
    SELECT identifier,
           string_agg('"' || attribute || '":[{{"data":' ||
               CASE WHEN data IS NULL THEN 'null' WHEN kind = 'flag' THEN data
                    WHEN kind = 'plain' THEN to_json(data)::VARCHAR
                    WHEN kind = 'price'
                        THEN to_json([{{'amount': data, 'currency': unit}}])::VARCHAR
                    ELSE to_json({{'amount': data, 'unit': unit}})::VARCHAR END
               || ',"locale":null,"scope":null}}]', ','
               ORDER BY list_position({_CODES}, attribute)) AS members,
           max(if(attribute = 'UPC' AND NOT regexp_full_match(data, '[0-9]{{12}}'), 422, 204))
               AS patch_status
    FROM {relation} GROUP BY identifier"""


def _as_set_sql(list_expr: str) -> str:
    return f"list_sort(list_distinct(coalesce({list_expr}, [])))"


_LISTS_DIFFER = " OR ".join(
    f"{_as_set_sql(tokens(a.column))} <> {_as_set_sql(f'held.{a.catalog_field}')}"
    for a in ASSOCIATIONS
)
_VALUES_PATCH = (
    """',"enabled":' || enabled || ',"values":{' || coalesce(members, '') || '}'"""
)

REPAIR_CATALOG_SQL = f"""{WITH_PRODUCTS},
drift AS ({CATALOG_DRIFT_SQL}),
cells AS (FROM ({attributes_sql("current_rows")}) SEMI JOIN drift USING (identifier, attribute)),
products AS (
    SELECT *, if(is_held, coalesce(patch_status, 204), values_status) AS first_status
    FROM ({documents_sql("current_rows")})
    LEFT JOIN (SELECT identifier, associations AS held, true AS is_held FROM pim_product)
        USING (identifier)
    LEFT JOIN ({_patches_sql("cells")}) USING (identifier))
SELECT identifier, 'values' AS phase,
       opening || if(is_held, {_VALUES_PATCH}, values_part) || '}}' AS payload,
       first_status AS status_code, first_status = 204 AS repaired
FROM products SEMI JOIN drift USING (identifier)
UNION ALL
SELECT identifier, 'associations', opening || associations_part || '}}', associations_status,
       associations_status = 204 AND (is_held IS NOT NULL OR first_status = 204)
FROM products WHERE is_held IS NULL OR {_LISTS_DIFFER}"""

ROLLBACK_CATALOG_SQL = f"""{WITH_PRODUCTS},
target_rows AS (
    {WITH_NIGHTS} SELECT {ALL_COLUMNS} FROM night_rows
    WHERE night_no = (SELECT max(night_no) FROM nights WHERE snapshot_date <= '2025-03-02')),
undoing AS ({change_set_sql("target_rows", "previous_rows")}),
cells AS (
    SELECT wanted.* FROM ({attributes_sql("target_rows")}) wanted
    LEFT JOIN ({attributes_sql("previous_rows")}) undone USING (identifier, attribute)
    WHERE wanted.data IS NOT NULL OR undone.data IS NOT NULL)
SELECT identifier, if(change_type = 'insert', 'restore', 'revert') AS action,
       opening || {_VALUES_PATCH} || associations_part || '}}' AS document,
       values_status, associations_status, is_accepted OR change_type = 'update' AS in_state,
       if(is_accepted, u.standard_unit_price, p.standard_unit_price) AS state_price
FROM ({documents_sql("undoing")}) u LEFT JOIN ({_patches_sql("cells")}) USING (identifier)
LEFT JOIN previous_rows p USING (item_code)
WHERE change_type <> 'delete'
UNION ALL
SELECT item_code, 'disable', to_json({{'identifier': item_code, 'enabled': false}})::VARCHAR,
       204, NULL, false, NULL
FROM undoing WHERE change_type = 'delete' AND EXISTS (FROM target_rows)"""

BACKFILL_ATTRIBUTES_SQL = f"""{WITH_PRODUCTS},
cells AS (
    SELECT identifier, attribute, later.kind, later.data, later.unit, earlier.data AS old_data
    FROM ({attributes_sql("previous_rows")}) earlier
    FULL JOIN ({attributes_sql("previous_rows", REVISED_MAP.attributes)}) later
        USING (identifier, attribute)
    WHERE earlier.data IS DISTINCT FROM later.data)
SELECT identifier, (count(*) - count(old_data))::INTEGER AS added,
       count(old_data || data)::INTEGER AS changed, (count(*) - count(data))::INTEGER AS cleared,
       '{{"identifier":' || to_json(identifier) || ',"values":{{' || members || '}}}}' AS payload,
       patch_status AS status_code
FROM cells JOIN ({_patches_sql("cells")}) USING (identifier)
GROUP BY identifier, members, patch_status"""
