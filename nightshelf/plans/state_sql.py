"""DuckDB SQL reference queries for the plans in `state`."""

from nightshelf.plans.extracts_sql import LISTED_COLUMNS
from nightshelf.plans.shared_sql import WITH_NIGHTS, WITH_PRODUCTS

SNAPSHOT_SEED_SQL = f"""{WITH_PRODUCTS}
SELECT product_line, count(*) AS state_rows, count(DISTINCT item_code) AS products,
       count(title150) AS titled_rows, sum(standard_unit_price)::DECIMAL(22, 2) AS price_total,
       0::BIGINT AS pending_changes
FROM today GROUP BY 1"""

SNAPSHOT_COMMIT_SQL = f"""{WITH_PRODUCTS}
SELECT version, item_code, version = 2 AS is_latest, standard_unit_price, udf_gsa_temp_price,
       title150, date_updated
FROM (SELECT 1 AS version, * FROM previous_rows UNION ALL SELECT 2, * FROM current_rows)"""

SNAPSHOT_VERSIONS_SQL = f"""{WITH_NIGHTS}
SELECT night_no::INTEGER AS version, item_code, night_no = max(night_no) OVER () AS is_latest,
       standard_unit_price, udf_gsa_temp_price, title150, date_updated
FROM night_rows"""

SNAPSHOT_HISTORY_SQL = f"""{WITH_PRODUCTS}
SELECT item_code, DATE '2025-03-06' AS valid_from,
       CASE WHEN change_type IS NOT NULL THEN DATE '2025-03-07' END AS valid_to,
       change_type AS closed_by, p.inactive_item, p.standard_unit_price, p.title150
FROM previous_rows p LEFT JOIN changes USING (item_code)
UNION ALL
SELECT item_code, DATE '2025-03-07', NULL, NULL, inactive_item, standard_unit_price, title150
FROM upserts"""

SNAPSHOT_AS_OF_SQL = f"""{WITH_NIGHTS},
marked AS (
    SELECT *, (night_no - 1, cells) IS DISTINCT FROM lag((night_no, cells)) OVER by_night AS opens
    FROM night_rows WINDOW by_night AS (PARTITION BY item_code ORDER BY night_no)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY item_code ORDER BY night_no) AS version_no
    FROM marked),
versions AS (
    SELECT *, max(night_no) OVER (PARTITION BY item_code, version_no) + 1 AS ending_no
    FROM numbered QUALIFY opens)
SELECT as_of, item_code, version_no, v.snapshot_date AS valid_from, n.snapshot_date AS valid_to,
       {LISTED_COLUMNS.removeprefix("item_code, ")}
FROM versions v LEFT JOIN nights n ON n.night_no = ending_no,
     unnest(['2025-02-26', '2025-03-02', '2025-03-04', '2025-03-07']::DATE[]) days(as_of)
WHERE valid_from <= as_of AND (valid_to IS NULL OR valid_to > as_of)"""
