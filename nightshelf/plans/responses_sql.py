"""DuckDB SQL reference queries for the plans in `responses`."""

from nightshelf.model.attributes import ATTRIBUTES
from nightshelf.plans.shared_sql import WITH_NIGHTS, attribute_text

RESPONSE_CTES = """
answers AS (
    SELECT *, coalesce(status_code BETWEEN 200 AND 299, false) AS is_ok,
           coalesce(status_code NOT BETWEEN 200 AND 299, false) AS is_refused,
           row_number() OVER (ORDER BY received_at, response_id) AS turn
    FROM (SELECT DISTINCT * FROM pim_response)),
last_in_run AS (
    FROM answers QUALIFY turn = max(turn) OVER (PARTITION BY run_id, phase, identifier)
                      OR identifier IS NULL),
last_of_all AS (
    FROM answers WHERE identifier IS NOT NULL
    QUALIFY turn = max(turn) OVER (PARTITION BY phase, identifier)),
report AS (
    SELECT run_id, identifier,
           v.status_code AS status_code_data_sync_error, v.message AS message_data_sync_error,
           a.status_code AS status_code_associations_sync_error,
           a.message AS message_associations_sync_error
    FROM (FROM last_in_run WHERE is_refused AND phase = 'values') v
    FULL JOIN (FROM last_in_run WHERE is_refused AND phase = 'associations') a
    USING (run_id, identifier)),
failures AS (
    SELECT run_id, phase || '_transport' AS kind, count(DISTINCT identifier) AS item_count
    FROM answers WHERE status_code IS NULL AND phase IN ('values', 'associations') GROUP BY 1, 2
    UNION ALL SELECT run_id, 'validation', count(*) FROM report GROUP BY 1),
receipts AS (
    SELECT DISTINCT receipt_id, run_id, kind, received_at,
           CASE WHEN json_type(parsed, '$.data[0].id') = 'VARCHAR'
                THEN json_extract_string(parsed, '$.data[0].id') END AS ticket_id
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM ticket_receipt))"""

ERROR_REPORT_SQL = f"WITH {RESPONSE_CTES} FROM report"

TRANSPORT_ERROR_LOG_SQL = f"""WITH {RESPONSE_CTES},
lost AS (FROM answers WHERE status_code IS NULL)
SELECT run_id, phase, request_id, min(received_at) AS failed_at,
       nullif(first(message ORDER BY turn), '') AS message,
       count(DISTINCT identifier) AS item_count,
       (SELECT count(DISTINCT identifier) FROM lost o
        WHERE o.run_id = l.run_id AND o.phase = l.phase) AS phase_fail_count
FROM lost l GROUP BY run_id, phase, request_id"""

# Alert columns that do not depend on routing or folder configuration.
ALERT_TITLES_SQL = f"""WITH {RESPONSE_CTES},
days AS (SELECT run_id, strftime(min(received_at), '%y/%m/%d') AS run_day FROM answers GROUP BY 1)
SELECT run_id, kind,
       CASE kind WHEN 'values_transport' THEN 'PIM Sync Product Data Failure - ' || run_day
            WHEN 'associations_transport' THEN 'PIM Sync Product Associations Failure - ' || run_day
            ELSE 'PIM Sync Product Data/Associations Validations errors - ' || run_day
                 || '(' || item_count || ')' END AS title,
       'Active' AS status,
       CASE kind WHEN 'validation' THEN 'Web Requests' ELSE 'Data Requests' END AS folder,
       item_count
FROM failures JOIN days USING (run_id)"""

TICKET_RECEIPT_IDS_SQL = f"""WITH {RESPONSE_CTES}
SELECT receipt_id, run_id, kind, ticket_id FROM receipts"""

ALERT_TICKETS_SQL = f"""WITH {RESPONSE_CTES}
SELECT run_id, kind,
       CASE WHEN item_count IS NULL THEN 'no_alert'
            ELSE ['no_ticket', 'ticketed', 'duplicated'][least(count(DISTINCT ticket_id), 2) + 1]
       END AS state,
       item_count, count(receipt_id) AS calls, count(DISTINCT ticket_id) AS tickets,
       first(ticket_id ORDER BY received_at, receipt_id) FILTER (ticket_id IS NOT NULL) AS ticket_id
FROM failures FULL JOIN receipts USING (run_id, kind) GROUP BY run_id, kind, item_count"""

RUN_SUMMARY_SQL = f"""WITH {RESPONSE_CTES},
marked AS (
    SELECT *, identifier IS NOT NULL AND turn = max(turn) OVER product AS decides,
           count(*) OVER product AS tries
    FROM answers WINDOW product AS (PARTITION BY run_id, phase, identifier))
SELECT run_id, phase, count(*) AS responses, count(DISTINCT request_id) AS requests,
       count(*) FILTER (identifier IS NULL) AS keyless, count(DISTINCT identifier) AS products,
       count(*) FILTER (decides AND is_ok) AS accepted,
       count(*) FILTER (decides AND is_refused) AS rejected,
       count(*) FILTER (decides AND status_code IS NULL) AS unanswered,
       count(*) FILTER (decides AND tries > 1) AS resent,
       min(received_at) AS started_at, max(received_at) AS ended_at
FROM marked GROUP BY 1, 2"""

_REJECTION_CAUSE_CTES = f"""{RESPONSE_CTES},
parsed AS (
    SELECT *, CASE WHEN json_valid(errors_json) THEN errors_json END AS valid_json,
           json_extract(valid_json, '$[*]') AS listed,
           coalesce(list_distinct([json_type(e) FOR e IN listed]) = ['OBJECT'], false) AS usable
    FROM answers WHERE is_refused),
causes AS (
    SELECT phase, e ->> 'property' AS property, e ->> 'attribute' AS attribute,
           e ->> 'message' AS message, response_id, identifier, run_id, received_at
    FROM (SELECT *, unnest(listed) AS e FROM parsed WHERE usable)
    UNION ALL
    SELECT phase, NULL, NULL, message, response_id, identifier, run_id, received_at
    FROM parsed WHERE NOT usable)"""

REJECTION_CAUSES_SQL = f"""WITH {_REJECTION_CAUSE_CTES}
SELECT phase, property, attribute, message, count(*) AS errors,
       count(DISTINCT response_id) AS responses, count(DISTINCT identifier) AS products,
       count(DISTINCT run_id) AS runs, max(received_at) AS last_seen_at
FROM causes GROUP BY 1, 2, 3, 4"""

_ATTRIBUTE_TEXTS = ", ".join(f"'{a.code}': {attribute_text(a)}" for a in ATTRIBUTES)

REJECTED_VALUES_SQL = f"""{WITH_NIGHTS}, {_REJECTION_CAUSE_CTES},
run_nights AS (
    SELECT run_id, max(snapshot_date) AS snapshot_date
    FROM (SELECT run_id, min(received_at)::DATE AS run_date FROM answers GROUP BY 1)
    JOIN nights ON snapshot_date <= run_date GROUP BY 1),
refused AS (
    SELECT run_id, identifier, attribute, min(message) AS message
    FROM causes SEMI JOIN last_in_run USING (response_id)
    WHERE phase = 'values' AND identifier IS NOT NULL AND attribute IS NOT NULL GROUP BY 1, 2, 3),
texts AS (
    SELECT item_code, snapshot_date AS night, MAP {{{_ATTRIBUTE_TEXTS}}} AS data FROM night_rows)
SELECT run_id, identifier, attribute, message, snapshot_date, s.data[attribute] AS sent_data,
       l.data[attribute] AS latest_data,
       CASE WHEN s.item_code IS NULL THEN 'unknown' WHEN l.item_code IS NULL THEN 'gone'
            WHEN sent_data IS NOT DISTINCT FROM latest_data THEN 'unchanged'
            ELSE 'edited' END AS state
FROM refused JOIN run_nights USING (run_id)
LEFT JOIN texts s ON s.item_code = identifier AND s.night = snapshot_date
LEFT JOIN (FROM texts QUALIFY night = max(night) OVER ()) l ON l.item_code = identifier"""

REJECTIONS_BY_VENDOR_SQL = f"""WITH {RESPONSE_CTES},
vendors AS (
    SELECT rtrim(item_code, ' ') AS identifier,
           min(rtrim(primary_vendor_no, ' ')) AS primary_vendor_no
    FROM erp_item GROUP BY 1),
traced AS (
    SELECT *, count(*) FILTER (is_refused) OVER (PARTITION BY identifier) AS refusals
    FROM answers JOIN vendors USING (identifier) WHERE status_code IS NOT NULL)
SELECT primary_vendor_no, count(*) AS responses, count(*) FILTER (is_refused) AS rejections,
       rejections / responses AS rejection_rate, count(DISTINCT identifier) AS products,
       count(DISTINCT identifier) FILTER (is_refused) AS rejected_products,
       first(identifier ORDER BY refusals DESC, identifier) FILTER (is_refused) AS worst_identifier
FROM traced GROUP BY 1"""

PHASE_ORDER_AUDIT_SQL = f"""WITH {RESPONSE_CTES},
seen AS (
    SELECT run_id, identifier, count(*) FILTER (phase = 'values') AS values_responses,
           count(*) FILTER (phase = 'associations') AS associations_responses,
           max(received_at) FILTER (phase = 'values') AS last_values_at,
           min(received_at) FILTER (phase = 'associations') AS first_associations_at
    FROM answers WHERE identifier IS NOT NULL AND phase IN ('values', 'associations') GROUP BY 1, 2)
SELECT run_id, identifier,
       CASE WHEN last_values_at IS NULL THEN 'no_values'
            WHEN first_associations_at IS NULL THEN 'no_associations'
            ELSE 'out_of_order' END AS problem,
       * EXCLUDE (run_id, identifier)
FROM seen WHERE coalesce(first_associations_at < last_values_at, true)"""

OPEN_FAILURES_SQL = f"""WITH {RESPONSE_CTES},
marked AS (
    SELECT *, max(turn) FILTER (is_ok) OVER track AS accepted_turn,
           max(received_at) FILTER (is_ok) OVER track AS accepted_at
    FROM answers WHERE identifier IS NOT NULL WINDOW track AS (PARTITION BY identifier, phase))
SELECT identifier, phase, last(run_id ORDER BY turn) AS run_id,
       last(status_code ORDER BY turn) AS status_code, last(message ORDER BY turn) AS message,
       count(*) AS failures, count(DISTINCT run_id) AS failed_runs,
       min(received_at) AS failing_since, max(accepted_at) AS last_accepted_at
FROM marked WHERE turn > coalesce(accepted_turn, 0) GROUP BY 1, 2"""

REJECTION_EPISODES_SQL = f"""WITH {RESPONSE_CTES},
stretches AS (
    SELECT *, count(*) FILTER (is_ok) OVER (PARTITION BY identifier, phase ORDER BY turn DESC)
                  AS accepted_later
    FROM answers WHERE identifier IS NOT NULL AND status_code IS NOT NULL)
SELECT identifier, phase,
       row_number() OVER (PARTITION BY identifier, phase ORDER BY min(turn)) AS episode_no,
       min(received_at) AS started_at, count(*) FILTER (is_refused) AS rejections,
       count(DISTINCT run_id) FILTER (is_refused) AS runs,
       max(received_at) FILTER (is_ok) AS fixed_at,
       (epoch_us(fixed_at) - epoch_us(started_at)) // 1000000 AS seconds_to_fix
FROM stretches GROUP BY identifier, phase, accepted_later HAVING bool_or(is_refused)"""

# Exact counts for the metrics that `approx_weekly_products` estimates.
EXACT_WEEKLY_PRODUCTS_SQL = f"""WITH {RESPONSE_CTES},
days AS (SELECT DISTINCT phase, received_at::DATE AS received_date FROM answers)
SELECT phase, received_date, count(*) AS responses, count(DISTINCT identifier) AS products,
       count(DISTINCT identifier) FILTER (is_refused) AS rejected
FROM days JOIN answers USING (phase)
WHERE received_at::DATE BETWEEN received_date - 6 AND received_date GROUP BY 1, 2"""

CHANGE_DELIVERY_SQL = f"""{WITH_NIGHTS}, {RESPONSE_CTES},
runs AS (
    SELECT run_id, min(received_at)::DATE AS run_date,
           row_number() OVER (ORDER BY min(received_at), run_id) AS run_no
    FROM answers GROUP BY run_id),
tries AS (
    SELECT identifier AS item_code, run_id, run_date, run_no, count(*) FILTER (is_ok) = 2 AS arrived
    FROM last_in_run JOIN runs USING (run_id)
    WHERE phase IN ('values', 'associations') GROUP BY ALL),
edits AS (
    SELECT c.item_code AS identifier, c.snapshot_date,
           if(p.item_code IS NULL, 'insert', 'update') AS change_type
    FROM night_rows c
    LEFT JOIN night_rows p ON p.item_code = c.item_code AND p.night_no = c.night_no - 1
    WHERE c.night_no > 1 AND c.cells IS DISTINCT FROM p.cells),
paired AS (
    SELECT *, min(run_no) FILTER (arrived) OVER (PARTITION BY identifier, snapshot_date) AS first_no
    FROM edits LEFT JOIN tries ON item_code = identifier AND run_date >= snapshot_date)
SELECT identifier, snapshot_date, change_type,
       CASE WHEN bool_or(arrived) THEN 'delivered' WHEN count(run_id) > 0 THEN 'failing'
            ELSE 'never_sent' END AS state,
       count(run_id) AS attempts, max(run_id) FILTER (arrived) AS delivered_run,
       (max(run_date) FILTER (arrived) - snapshot_date)::INTEGER AS delay_days
FROM paired WHERE first_no IS NULL OR run_no <= first_no GROUP BY 1, 2, 3"""

ARCHIVE_OLD_RESPONSES_SQL = f"""WITH {RESPONSE_CTES},
judged AS (
    SELECT *,
           coalesce(max(turn) FILTER (is_ok) OVER (PARTITION BY identifier, phase), 0) AS last_ok,
           CASE WHEN max(received_at) OVER (PARTITION BY run_id) >= '2025-02-05' THEN 'recent'
                WHEN identifier IS NOT NULL AND turn = last_ok THEN 'last_accepted'
                WHEN identifier IS NOT NULL AND turn > last_ok THEN 'open_failure'
           END AS kept_because
    FROM answers)
SELECT response_id, if(kept_because IS NULL, 'archive', 'live') AS store, kept_because, run_id,
       phase, identifier, status_code, received_at
FROM judged"""
