"""DuckDB SQL equivalents of the plans in `links`."""

from nightshelf.model.attributes import ASSOCIATIONS
from nightshelf.plans.shared_sql import (
    WITH_PRODUCTS,
    links_in,
    loose,
    tokens,
    union_all,
)

_WITH_LINKS = f"""{WITH_PRODUCTS},
products AS (SELECT DISTINCT item_code FROM web_product_info),
ties AS (
    FROM ({links_in("web_product_info")}) WHERE target <> item_code AND target IN (FROM products)),
current_links AS ({links_in("current_rows")})"""

_LISTS = union_all(
    f"SELECT item_code, '{a.name}' AS association, {tokens(a.column)} AS entries"
    " FROM web_product_info"
    for a in ASSOCIATIONS
)

ASSOCIATION_LISTS_SQL = f"""WITH lists AS ({_LISTS})
SELECT item_code, association, generate_subscripts(entries, 1)::INTEGER AS position,
       unnest(entries) AS target, len(entries)::INTEGER AS list_size
FROM lists
UNION ALL SELECT item_code, association, NULL, NULL, 0 FROM lists WHERE len(entries) = 0"""

ONE_WAY_ASSOCIATIONS_SQL = f"""{_WITH_LINKS},
expected AS (
    SELECT *, CASE association WHEN 'accessory' THEN 'mainUnit' WHEN 'mainUnit' THEN 'accessory'
                   ELSE 'related' END AS missing_association
    FROM ties)
SELECT e.* FROM expected e ANTI JOIN ties t
ON t.item_code = e.target AND t.target = e.item_code AND t.association = e.missing_association"""

DANGLING_ASSOCIATIONS_SQL = f"""{_WITH_LINKS}
SELECT association, target, count(*) AS referrers, min(item_code) AS first_referrer,
       CASE WHEN target IN (SELECT item_code FROM items) THEN 'left_out'
            WHEN target IN (SELECT item_code FROM last_snapshot) THEN 'removed'
            WHEN {loose("target")} IN (SELECT {loose("item_code")} FROM current_rows)
                THEN 'mistyped'
            ELSE 'unknown' END AS reason
FROM current_links WHERE target NOT IN (SELECT item_code FROM current_rows) GROUP BY 1, 2"""

PUBLISH_CLOSURE_SQL = f"""{_WITH_LINKS},
needs AS MATERIALIZED (
    FROM current_links WHERE target IN (SELECT item_code FROM current_rows)
                         AND target NOT IN (SELECT identifier FROM pim_product)),
reached (identifier, depth, needed_by) USING KEY (identifier) AS (
    SELECT item_code, 0, NULL::VARCHAR FROM upserts
    UNION ALL
    SELECT target, min(depth) + 1, min(item_code) FROM reached JOIN needs ON item_code = identifier
    WHERE target NOT IN (SELECT identifier FROM recurring.reached) GROUP BY target)
SELECT *, identifier IN (SELECT identifier FROM pim_product) AS in_pim FROM reached"""

ACCESSORY_MAIN_UNITS_SQL = f"""{_WITH_LINKS},
upward AS MATERIALIZED (FROM ties WHERE association = 'mainUnit'),
reached (item_code, top_unit, hops) USING KEY (item_code) AS (
    SELECT item_code, item_code, 0 FROM products ANTI JOIN upward USING (item_code)
    UNION ALL
    SELECT u.item_code, min(top_unit), min(hops) + 1
    FROM reached r JOIN upward u ON u.target = r.item_code
    WHERE u.item_code NOT IN (SELECT item_code FROM recurring.reached) GROUP BY u.item_code)
FROM products LEFT JOIN reached USING (item_code)"""

# Label propagation: propagate the minimum item code along `neighbours` until convergence.
_CONNECTED_COMPONENTS_CTE = """
labels (item_code, group_id) USING KEY (item_code) AS (
    SELECT item_code, item_code FROM members
    UNION ALL
    SELECT n.other, min(l.group_id) FROM labels l JOIN neighbours n ON n.one = l.item_code
    JOIN recurring.labels known ON known.item_code = n.other
    WHERE l.group_id < known.group_id GROUP BY n.other),
grouped AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM labels)"""

ASSOCIATION_GROUPS_SQL = f"""{_WITH_LINKS},
members AS (FROM products),
neighbours AS MATERIALIZED (
    SELECT item_code AS one, target AS other FROM ties UNION SELECT target, item_code FROM ties),
{_CONNECTED_COMPONENTS_CTE}
FROM grouped"""

DUPLICATE_ITEM_GROUPS_SQL = f"""{WITH_PRODUCTS},
barcodes AS (
    FROM (SELECT item_code, udf_gtin14 AS barcode FROM items
          UNION SELECT item_code, '00' || udf_upc FROM items)
    WHERE regexp_full_match(barcode, '[0-9]{{14}}') AND regexp_matches(barcode, '[1-9]')),
members AS (SELECT DISTINCT item_code FROM barcodes),
neighbours AS MATERIALIZED (
    SELECT a.item_code AS one, b.item_code AS other
    FROM barcodes a JOIN barcodes b USING (barcode)),
{_CONNECTED_COMPONENTS_CTE}
FROM grouped WHERE group_size > 1"""

_ITERATIONS = ",".join(
    f"""
scores_{step + 1} AS MATERIALIZED (
    SELECT s.* REPLACE (0.15::DOUBLE / s.n + 0.85::DOUBLE * (coalesce(inflow, 0) + coalesce(
        (SELECT sum(score) FROM scores_{step} WHERE links_out = 0), 0) / s.n) AS score)
    FROM scores_{step} s LEFT JOIN (
        SELECT target, sum(score / links_out) AS inflow
        FROM edges JOIN scores_{step} USING (item_code) GROUP BY 1) ON target = s.item_code)"""
    for step in range(20)
)

ASSOCIATION_RANK_SQL = f"""{_WITH_LINKS},
edges AS MATERIALIZED (SELECT DISTINCT item_code, target FROM ties),
scores_0 AS MATERIALIZED (
    SELECT item_code, (SELECT count(*) FROM edges e WHERE e.target = p.item_code) AS links_in,
           (SELECT count(*) FROM edges e WHERE e.item_code = p.item_code) AS links_out,
           1 / count(*) OVER () AS score, count(*) OVER () AS n
    FROM products p),{_ITERATIONS}
SELECT * EXCLUDE (n) FROM scores_20"""

REPLACEMENT_CHAINS_SQL = f"""{WITH_PRODUCTS},
successors AS MATERIALIZED (
    SELECT item_code, min(udf_replacement_item) AS successor FROM items
    WHERE udf_replacement_item NOT IN ('', 'nan') GROUP BY 1),
walks AS (
    SELECT item_code, successor AS reached, [item_code] AS passed FROM successors
    UNION ALL
    SELECT w.item_code, s.successor, list_append(passed, reached)
    FROM walks w JOIN successors s ON s.item_code = reached
    WHERE NOT list_contains(passed, reached))
SELECT item_code, successor,
       CASE WHEN reached IS NULL THEN 'loop'
            WHEN reached IN (SELECT item_code FROM items) THEN 'resolved' ELSE 'dead_end' END
           AS status,
       reached AS final_code, len(passed)::INTEGER AS hops
FROM successors
LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT item_code FROM successors)) USING (item_code)"""
