"""DuckDB SQL reference queries for the plans in `sync`."""

from nightshelf.plans.extracts_sql import IS_SELLABLE
from nightshelf.plans.publishing_sql import UPSERT_PER_ITEM_SQL
from nightshelf.plans.shared_sql import (
    ALL_COLUMNS,
    CONTENT_COLUMNS,
    WITH_NIGHTS,
    WITH_PRODUCTS,
    change_set_sql,
    documents_sql,
    product_ctes_sql,
)

_WITH_OUTCOMES = f"""{WITH_PRODUCTS},
outcomes AS (
    SELECT s.identifier, s.change_type, s.values_status, s.associations_status,
           CASE WHEN s.is_accepted THEN 'accepted' ELSE 'failed' END AS outcome,
           s.is_accepted OR s.change_type = 'update' AS in_state,
           CASE WHEN s.is_accepted THEN s.standard_unit_price ELSE p.standard_unit_price END
               AS state_price
    FROM sent s LEFT JOIN previous_rows p USING (item_code))"""

RUN_SYNC_SQL = f"""{_WITH_OUTCOMES}
FROM outcomes UNION ALL
SELECT item_code, change_type, NULL, NULL, 'not_sent', false, NULL
FROM changes WHERE change_type = 'delete'"""

RUN_SYNC_BY_CONTENT_SQL = f"""{WITH_PRODUCTS}
SELECT identifier, taken_from, enabled, attribute_count, values_status, associations_status,
       NOT is_accepted AS reported, (SELECT count(*) FROM today) AS state_rows
FROM ({documents_sql("content_changes")})"""

RUN_SYNC_FIRST_LOAD_SQL = f"""{WITH_PRODUCTS}
SELECT product_line, count(*) AS sent, count(*) FILTER (values_status = 422) AS values_rejected,
       count(*) FILTER (associations_status = 422) AS associations_rejected,
       count(*) FILTER (is_accepted) AS accepted, accepted AS state_rows
FROM ({documents_sql("current_rows")}) GROUP BY 1"""

RUN_SYNC_RETRY_SQL = f"""{_WITH_OUTCOMES},
catalog_size AS (SELECT count(*) FROM current_rows)
SELECT 1 AS run_no, count(*) FILTER (change_type = 'insert') AS inserts,
       count(*) FILTER (change_type = 'update') AS updates,
       (SELECT count(*) FROM changes WHERE change_type = 'delete') AS deletes,
       count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome = 'failed') AS failed,
       (FROM catalog_size) - count(*) FILTER (NOT in_state) AS state_rows
FROM outcomes
UNION ALL
SELECT 2, count(*) FILTER (change_type = 'insert'), count(*) FILTER (change_type = 'update'),
       0, count(*), 0, (FROM catalog_size)
FROM outcomes WHERE outcome = 'failed'
UNION ALL SELECT 3, 0, 0, 0, 0, 0, (FROM catalog_size)"""

RUN_SYNC_RESTART_SQL = f"""{_WITH_OUTCOMES}
SELECT identifier, 'values' AS phase, values_status AS status_code, 1 AS attempt, in_state,
       state_price
FROM outcomes
UNION ALL
SELECT identifier, 'associations', associations_status, 2, in_state, state_price FROM outcomes"""

RUN_SYNC_OUTAGE_SQL = f"""{WITH_PRODUCTS}
SELECT identifier, change_type, NULL::INTEGER AS values_status, 'connection lost' AS logged_error,
       associations_status, associations_status = 422 AS reported,
       change_type = 'update' AS in_state, p.standard_unit_price AS state_price
FROM sent LEFT JOIN previous_rows p USING (item_code)"""

RUN_SYNC_NARROWED_SQL = f"""{product_ctes_sql(IS_SELLABLE)},
first_run AS (SELECT *, enabled AND product_type IS NOT DISTINCT FROM 'D' AS goes FROM sent),
both_runs AS (
    SELECT 1 AS run_no, * FROM first_run
    UNION ALL SELECT 2, * REPLACE (true AS goes) FROM first_run WHERE NOT (goes AND is_accepted))
SELECT run_no, identifier, change_type, CASE WHEN goes THEN r.values_status END AS values_status,
       CASE WHEN goes THEN r.associations_status END AS associations_status,
       CASE WHEN NOT goes THEN 'held' WHEN is_accepted THEN 'accepted' ELSE 'failed' END AS outcome,
       outcome = 'accepted' OR change_type = 'update' AS in_state,
       if(outcome = 'accepted', r.standard_unit_price, p.standard_unit_price) AS state_price
FROM both_runs r LEFT JOIN previous_rows p USING (item_code)
UNION ALL
SELECT 1, item_code, change_type, NULL, NULL, 'not_sent', false, NULL
FROM changes WHERE change_type = 'delete'"""

RUN_SYNC_PER_ITEM_SQL = f"""{WITH_PRODUCTS}
SELECT item_code AS identifier, change_type,
       CASE delivered WHEN true THEN 'accepted' WHEN false THEN 'failed' ELSE 'not_sent' END
           AS outcome,
       error, outcome = 'accepted' OR change_type = 'update' AS in_state,
       CASE delivered WHEN true THEN c.standard_unit_price WHEN false THEN p.standard_unit_price END
           AS state_price,
       CASE WHEN NOT delivered
            THEN 'PIM Sync Product Data Failure (' || fail_count || ') - 25/03/07'
       END AS alert_title,
       CASE WHEN NOT delivered THEN 'Data Requests' END AS alert_folder
FROM changes c LEFT JOIN previous_rows p USING (item_code)
LEFT JOIN ({UPSERT_PER_ITEM_SQL}) t ON t.identifier = c.item_code"""

RUN_SYNC_GUARDED_SQL = f"""{WITH_NIGHTS},
extracts AS (
    SELECT night_no, item_code, {{'cells': cells, 'price': standard_unit_price}} AS product,
           values_status, associations_status, is_accepted
    FROM ({documents_sql("night_rows")})),
runs(night_no, item_code, saved, change_type, stopped_by) AS (
    SELECT night_no, item_code, product, NULL::VARCHAR, NULL::VARCHAR
    FROM extracts WHERE night_no = 1
    UNION ALL (
        WITH paired AS (
            FROM (SELECT item_code, saved FROM runs) FULL JOIN (
                SELECT item_code, product, is_accepted FROM extracts
                WHERE night_no = (SELECT max(night_no) + 1 FROM runs)) USING (item_code)),
        compared AS (
            SELECT unnest({CONTENT_COLUMNS}) AS name, unnest(saved.cells) AS before,
                   unnest(product.cells) AS after
            FROM paired WHERE product IS NOT NULL),
        broken AS (
            SELECT name FROM compared WHERE before IS NOT NULL GROUP BY name
            HAVING count(*) - count(after) >= 10 AND 5 * (count(*) - count(after)) > count(*))
        SELECT night_no, item_code,
               if(faulty IS NULL AND is_accepted IS NOT false, product, saved),
               CASE WHEN product IS NOT DISTINCT FROM saved THEN NULL
                    WHEN saved IS NULL THEN 'insert'
                    WHEN product IS NULL THEN 'delete' ELSE 'update' END,
               faulty
        FROM paired, (SELECT string_agg(name, ',' ORDER BY name) AS faulty FROM broken), nights
        WHERE night_no = (SELECT max(night_no) + 1 FROM runs)))
SELECT snapshot_date AS run_date, item_code AS identifier, change_type,
       CASE WHEN stopped_by IS NULL THEN e.values_status END AS values_status,
       CASE WHEN stopped_by IS NULL THEN e.associations_status END AS associations_status,
       CASE WHEN stopped_by IS NOT NULL THEN 'stopped' WHEN change_type = 'delete' THEN 'not_sent'
            WHEN is_accepted THEN 'accepted' ELSE 'failed' END AS outcome,
       saved IS NOT NULL AS in_state, saved.price AS state_price, stopped_by
FROM runs JOIN nights USING (night_no) LEFT JOIN extracts e USING (night_no, item_code)
WHERE change_type IS NOT NULL"""


def _deletion_limit_run_sql(run_no: int, current_table: str, state_table: str) -> str:
    """Build outcome and state CTEs for a run that aborts if over 20% of products are deleted."""
    return f"""
changes_{run_no} AS ({change_set_sql(current_table, state_table)}),
outcomes_{run_no} AS (
    SELECT *, CASE WHEN 5 * count(*) FILTER (change_type = 'delete') OVER ()
                        > (SELECT count(*) FROM {state_table}) THEN 'stopped'
                   WHEN change_type = 'delete' THEN 'not_sent'
                   WHEN is_accepted THEN 'accepted' ELSE 'failed' END AS outcome
    FROM ({documents_sql(f"changes_{run_no}")})),
state_{run_no} AS (
    SELECT {ALL_COLUMNS} FROM outcomes_{run_no} WHERE outcome = 'accepted'
    UNION ALL FROM {state_table}
    ANTI JOIN (FROM outcomes_{run_no} WHERE outcome IN ('accepted', 'not_sent')) USING (item_code)),
run_{run_no} AS (
    SELECT {run_no} AS run_no, change_type, outcome, count(*) AS products,
           (SELECT count(*) FROM state_{run_no}) AS state_products
    FROM outcomes_{run_no} GROUP BY change_type, outcome)"""


RUN_SYNC_DELETION_LIMIT_SQL = f"""{WITH_PRODUCTS},
mistaken_rows AS ({product_ctes_sql("true", warehouse="0")} FROM current_rows),
{_deletion_limit_run_sql(1, "mistaken_rows", "previous_rows")},
{_deletion_limit_run_sql(2, "current_rows", "state_1")}
FROM run_1 UNION ALL FROM run_2"""

RUN_SYNC_HISTORY_SQL = f"""{WITH_PRODUCTS},
taken AS (
    SELECT c.*, if(is_accepted IS false, DATE '2025-03-08', DATE '2025-03-07') AS taken_on
    FROM changes c LEFT JOIN sent USING (item_code))
SELECT item_code, DATE '2025-03-06' AS valid_from, taken_on AS valid_to, change_type AS closed_by,
       p.udf_upc, p.standard_unit_price, p.title150
FROM previous_rows p LEFT JOIN taken USING (item_code)
UNION ALL
SELECT item_code, taken_on, NULL, NULL, udf_upc, standard_unit_price, title150
FROM taken WHERE change_type <> 'delete'"""
