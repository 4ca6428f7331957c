"""DuckDB SQL equivalents of the plans in `changes`."""

from nightshelf.model.attributes import ATTRIBUTES, DEFAULT_MAP, AttributeKind
from nightshelf.plans.extracts_sql import LISTED_COLUMNS
from nightshelf.plans.shared_sql import (
    CONTENT_COLUMNS,
    WITH_PRODUCTS,
    attributes_sql,
    documents_sql,
    json_object_sql,
    links_in,
    text,
    union_all,
)

DIFF_BY_KEY_SQL = f"{WITH_PRODUCTS} SELECT change_type, {LISTED_COLUMNS} FROM changes"

DIFF_BY_CONTENT_SQL = (
    f"{WITH_PRODUCTS} SELECT taken_from, {LISTED_COLUMNS} FROM content_changes"
)

DIFF_DISAGREEMENTS_SQL = f"""{WITH_PRODUCTS}
FROM (
    SELECT item_code,
           CASE WHEN change_type IN ('insert', 'update') AND taken_from IS NULL THEN 'missed'
                WHEN change_type = 'update' AND taken_from = 'previous' THEN 'stale'
                WHEN change_type = 'delete' AND taken_from IS NOT NULL THEN 'removed_resent'
                WHEN change_type IS NULL THEN 'extra' END AS problem,
           change_type, taken_from
    FROM changes FULL JOIN content_changes USING (item_code))
WHERE problem IS NOT NULL"""

FILTERED_CHANGES_SQL = f"""{WITH_PRODUCTS}
SELECT item_code, change_type, inactive_item, udf_replacement_item, standard_unit_price
FROM upserts WHERE inactive_item IS DISTINCT FROM 'Y' AND product_type = 'D'"""

_EXPORTED = {
    "inactive_item",
    "is_new_style",
    *(attribute.column for attribute in ATTRIBUTES),
}

_CELLS = ", ".join(
    f"{{'column_name': '{c}', 'old_value': {text(c, 'p')}, 'new_value': {text(c, 'c')},"
    f" 'exported': {c in _EXPORTED}}}"
    for c in CONTENT_COLUMNS
)

_WITH_CELLS = f"""{WITH_PRODUCTS},
cells AS (
    SELECT item_code, unnest([{_CELLS}], recursive := true)
    FROM current_rows c JOIN previous_rows p USING (item_code)),
changed_cells AS (FROM cells WHERE old_value IS DISTINCT FROM new_value)"""

CHANGE_SUMMARY_SQL = f"""{_WITH_CELLS}
SELECT column_name, count(old_value) AS filled_before,
       count(new_value) FILTER (old_value IS NULL) AS newly_set,
       count(*) FILTER (old_value <> new_value) AS changed,
       count(old_value) FILTER (new_value IS NULL) AS cleared,
       cleared / nullif(filled_before, 0) AS cleared_share,
       cleared >= 10 AND 5 * cleared > filled_before AS stop
FROM cells GROUP BY 1
UNION ALL
SELECT 'item_code', saved, came, 0, gone, gone / nullif(saved, 0), 5 * gone > saved
FROM (SELECT count(*) AS saved FROM previous_rows),
     (SELECT count(*) AS came FROM changes WHERE change_type = 'insert'),
     (SELECT count(*) AS gone FROM changes WHERE change_type = 'delete')"""

COLUMN_CHANGES_SQL = f"{_WITH_CELLS} FROM changed_cells"

NEEDLESS_RESENDS_SQL = f"""{_WITH_CELLS},
before AS ({documents_sql("previous_rows")}),
cell_counts AS (
    SELECT item_code, count(*)::INTEGER AS changed_columns FROM changed_cells GROUP BY 1)
SELECT item_code AS identifier, changed_columns,
       sent.values_part <> before.values_part AS values_changed,
       sent.associations_part <> before.associations_part AS associations_changed,
       sent.document = before.document AS needless
FROM sent JOIN before USING (item_code) JOIN cell_counts USING (item_code)"""

PATCH_VALUES_SQL = f"""{WITH_PRODUCTS}
SELECT identifier, attribute,
       CASE WHEN p.data IS NULL THEN 'set' WHEN c.data IS NULL THEN 'cleared'
            ELSE 'changed' END AS action,
       p.data AS old_data, c.data AS new_data
FROM ({attributes_sql("previous_rows")}) p
JOIN ({attributes_sql("current_rows")}) c USING (identifier, attribute)
WHERE p.data IS DISTINCT FROM c.data"""

RENAMED_ITEMS_SQL = f"""{WITH_PRODUCTS},
contents AS (
    SELECT item_code, change_type, {json_object_sql(CONTENT_COLUMNS)} AS content,
           count(*) OVER (PARTITION BY change_type, content) AS alike
    FROM changes)
SELECT d.item_code AS old_item_code, min(i.item_code) AS new_item_code, count(*) AS candidates,
       count(*) = 1 AND d.alike = 1 AS certain
FROM contents d JOIN contents i USING (content)
WHERE d.change_type = 'delete' AND i.change_type = 'insert'
GROUP BY d.item_code, d.alike"""

ASSOCIATION_CHANGES_SQL = f"""{WITH_PRODUCTS},
new_links AS ({links_in("current_rows")}),
old_links AS ({links_in("previous_rows")})
SELECT item_code, association, target, action, change_type
FROM (SELECT *, 'added' AS action FROM (FROM new_links EXCEPT FROM old_links)
      UNION ALL SELECT *, 'removed' FROM (FROM old_links EXCEPT FROM new_links))
JOIN changes USING (item_code)"""

_PRICE_PAIRS = union_all(
    f"SELECT c.product_line, '{a.code}' AS attribute, p.{a.column} AS was, c.{a.column} AS is_now"
    " FROM current_rows c JOIN previous_rows p USING (item_code)"
    for a in DEFAULT_MAP.of_kind(AttributeKind.PRICE)
)

PRICE_CHANGES_BY_LINE_SQL = f"""{WITH_PRODUCTS}
SELECT product_line, attribute,
       count(*) FILTER (is_now > was) AS raised, count(*) FILTER (is_now < was) AS lowered,
       count(*) FILTER (was IS NULL) AS newly_set, count(*) FILTER (is_now IS NULL) AS cleared,
       coalesce(sum(is_now - was), 0)::DECIMAL(22, 2) AS net_change,
       median(is_now::DOUBLE / was::DOUBLE) FILTER (was > 0) AS median_ratio
FROM ({_PRICE_PAIRS}) WHERE was IS DISTINCT FROM is_now GROUP BY 1, 2"""
