"""DuckDB SQL equivalents of the plans in `publishing`."""

from nightshelf.plans.documents_sql import PAYLOAD_AUDIT_WRITE_SQL
from nightshelf.plans.responses_sql import RESPONSE_CTES
from nightshelf.plans.shared_sql import WITH_PRODUCTS, documents_sql

PUBLISH_DOCUMENTS_SQL = f"""{WITH_PRODUCTS}
SELECT identifier, 'values' AS phase, values_status AS status_code,
       CASE values_status WHEN 422 THEN 'bad UPC' END AS message FROM sent
UNION ALL
SELECT identifier, 'associations', associations_status,
       CASE associations_status WHEN 422 THEN 'empty product code' END FROM sent"""

PUBLISH_SIZE_LIMITED_SQL = f"""
SELECT identifier, phase, if(strlen(payload) > 8000, 413, status_code) AS status_code,
       if(strlen(payload) > 8000, 'payload too large', message) AS message
FROM ({PUBLISH_DOCUMENTS_SQL}) JOIN ({PAYLOAD_AUDIT_WRITE_SQL}) USING (identifier, phase)"""

UPSERT_PER_ITEM_SQL = f"""{WITH_PRODUCTS},
tried AS (
    SELECT identifier, CASE WHEN length(description) > 4000 THEN 'payload too large'
                            WHEN values_status = 422 THEN 'bad UPC' END AS error
    FROM sent)
SELECT identifier, error IS NULL AS delivered, error, count(error) OVER () AS fail_count
FROM tried"""

RESEND_OPEN_FAILURES_SQL = f"""{WITH_PRODUCTS}, {RESPONSE_CTES}
SELECT identifier,
       CASE is_accepted WHEN true THEN 'accepted' WHEN false THEN 'failed' ELSE 'gone' END
           AS outcome,
       values_status, associations_status
FROM (SELECT DISTINCT identifier FROM last_of_all WHERE NOT is_ok)
LEFT JOIN ({documents_sql("current_rows")}) USING (identifier)"""
