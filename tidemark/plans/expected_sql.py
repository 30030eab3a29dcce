"""Expected results of the jobs, stated in SQL (DuckDB dialect).

Each constant computes one job's result over the input tables registered as
views under their own names. They are written independently of the Spark
code, and the test suite compares every job with its statement.
"""

# Ticket fields typed from raw_tickets.ticket_data.
_TYPED = r"""
SELECT json_extract_string(ticket_data, '$.ticket_id') AS ticket_id,
       json_extract_string(ticket_data, '$.event_id') AS event_id,
       json_extract_string(ticket_data, '$.event_name') AS event_name,
       json_extract_string(ticket_data, '$.venue') AS venue,
       json_extract_string(ticket_data, '$.category') AS category,
       CAST(json_extract_string(ticket_data, '$.price') AS DECIMAL(10,2)) AS price,
       json_extract_string(ticket_data, '$.currency') AS currency,
       json_extract_string(ticket_data, '$.status') AS ticket_status,
       CAST(NULLIF(regexp_extract(json_extract_string(ticket_data, '$.purchase_timestamp'),
            '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?$', 1), '')
            AS TIMESTAMP) AS purchase_timestamp,
       json_extract_string(ticket_data, '$.attendee_email_hash') AS attendee_email_hash,
       batch_id, loaded_at, source_file, record_pos
FROM {source}
"""


def _silver(source: str = "raw_tickets") -> str:
    return f"""
SELECT ticket_id, event_id, event_name, venue, category, price, currency, ticket_status,
       purchase_timestamp, attendee_email_hash, batch_id, loaded_at
FROM ({_TYPED.replace("{source}", source)}) typed
WHERE ticket_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticket_id
        ORDER BY loaded_at DESC, source_file DESC NULLS LAST, record_pos DESC, batch_id DESC NULLS LAST) = 1
"""


# Mean of prices rounded half-up to 6 places, then to 2 (non-negative sums).
_ROUNDED_MEAN = """CASE WHEN count(price) > 0 THEN CAST(
    ((2 * CAST(sum(price) * 1000000 AS HUGEINT) + count(price)) // (2 * count(price)) + 5000) // 10000
    AS DECIMAL(18,0)) / 100 END"""


def _revenue(silver: str) -> str:
    return f"""
SELECT CAST(purchase_timestamp AS DATE) AS revenue_date, event_id, event_name, category,
       count(*) AS total_tickets, CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
       {_ROUNDED_MEAN} AS avg_ticket_price
FROM ({silver}) s
WHERE ticket_status IS NOT NULL AND ticket_status NOT IN ('cancelled', 'refunded')
GROUP BY ALL
"""


SILVER_FACT_TICKETS_SQL = _silver()

GOLD_FACT_REVENUE_SQL = _revenue(SILVER_FACT_TICKETS_SQL)

GOLD_DIM_EVENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_id NULLS FIRST, event_name NULLS FIRST, venue NULLS FIRST) AS event_key,
       event_id, event_name, venue, TIMESTAMP '2025-11-01 00:00:00' AS created_at
FROM (SELECT DISTINCT event_id, event_name, venue FROM ({SILVER_FACT_TICKETS_SQL}) s WHERE event_id IS NOT NULL) d
"""

SILVER_FACT_TICKETS_INCREMENTAL_SQL = SILVER_FACT_TICKETS_SQL

# The seat and promotion code come from the same record as the ticket's other columns.
_NEW_FIELDS = r"""
SELECT json_extract_string(ticket_data, '$.ticket_id') AS ticket_id, json_extract_string(ticket_data, '$.seat') AS seat,
       json_extract_string(ticket_data, '$.promo_code') AS promo_code
FROM raw_tickets WHERE json_extract_string(ticket_data, '$.ticket_id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY json_extract_string(ticket_data, '$.ticket_id')
        ORDER BY loaded_at DESC, source_file DESC NULLS LAST, record_pos DESC, batch_id DESC NULLS LAST) = 1
"""
ADD_SILVER_COLUMNS_SQL = f"SELECT s.*, n.seat, n.promo_code FROM ({SILVER_FACT_TICKETS_SQL}) s JOIN ({_NEW_FIELDS}) n USING (ticket_id)"

DAILY_STATUS_COUNTS_SQL = f"""
SELECT CAST(purchase_timestamp AS DATE) AS purchase_date, ticket_status, count(*) AS tickets,
       CAST(sum(price) AS DECIMAL(20,2)) AS value
FROM ({SILVER_FACT_TICKETS_SQL}) s GROUP BY ALL
"""

NOT_NULL_VIOLATIONS_SQL = f"""
SELECT ticket_id, batch_id, loaded_at FROM ({SILVER_FACT_TICKETS_SQL}) s WHERE event_id IS NULL
"""

UNIQUE_VIOLATIONS_SQL = f"""
SELECT event_id, count(*) AS occurrences FROM ({GOLD_DIM_EVENTS_SQL}) d
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
"""

ACCEPTED_VALUE_VIOLATIONS_SQL = f"""
SELECT ticket_id, category FROM ({SILVER_FACT_TICKETS_SQL}) s
WHERE category IS NOT NULL AND category NOT IN ('VIP', 'Premium', 'Standard', 'General Admission')
"""


def _not_null(model: str, relation: str, column: str) -> str:
    return f"SELECT '{model}' AS model, '{column}' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE {column} IS NULL) AS failures FROM ({relation}) t"


def _unique(model: str, relation: str, column: str) -> str:
    return (f"SELECT '{model}', '{column}', 'unique', count(*) FROM (SELECT {column} FROM ({relation}) t "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1) u")


def _accepted(model: str, relation: str, column: str, values: list[str]) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return (f"SELECT '{model}', '{column}', 'accepted_values', count(*) FILTER (WHERE {column} IS NOT NULL "
            f"AND {column} NOT IN ({listed})) FROM ({relation}) t")


def _report(parts: list[str]) -> str:
    body = "\nUNION ALL\n".join(parts)
    return f"SELECT model, column_name, rule, failures, failures = 0 AS passed FROM ({body}) r"


DATA_CONTRACT_REPORT_SQL = _report([
    _not_null("fact_tickets", SILVER_FACT_TICKETS_SQL, "ticket_id"),
    _not_null("fact_tickets", SILVER_FACT_TICKETS_SQL, "event_id"),
    _unique("fact_tickets", SILVER_FACT_TICKETS_SQL, "ticket_id"),
    _accepted("fact_tickets", SILVER_FACT_TICKETS_SQL, "category", ["VIP", "Premium", "Standard", "General Admission"]),
    _accepted("fact_tickets", SILVER_FACT_TICKETS_SQL, "ticket_status", ["confirmed", "pending", "cancelled", "refunded"]),
    _accepted("fact_tickets", SILVER_FACT_TICKETS_SQL, "currency", ["USD"]),
    _not_null("dim_events", GOLD_DIM_EVENTS_SQL, "event_key"),
    _not_null("dim_events", GOLD_DIM_EVENTS_SQL, "event_id"),
    _not_null("dim_events", GOLD_DIM_EVENTS_SQL, "event_name"),
    _unique("dim_events", GOLD_DIM_EVENTS_SQL, "event_key"),
    _unique("dim_events", GOLD_DIM_EVENTS_SQL, "event_id"),
    _not_null("fact_revenue", GOLD_FACT_REVENUE_SQL, "revenue_date"),
    _not_null("fact_revenue", GOLD_FACT_REVENUE_SQL, "event_id"),
    _not_null("fact_revenue", GOLD_FACT_REVENUE_SQL, "total_tickets"),
    _not_null("fact_revenue", GOLD_FACT_REVENUE_SQL, "total_revenue"),
])

MATERIALIZE_TABLE_SQL = GOLD_FACT_REVENUE_SQL

TICKET_KEY_CHECK_SQL = f"""
WITH k AS (
  SELECT ticket_id, CAST(purchase_timestamp AS DATE) AS purchase_date, purchase_timestamp,
         CASE WHEN regexp_matches(ticket_id, '^TKT-\\d{{8}}-\\d{{6,}}$')
              THEN try_strptime(substr(ticket_id, 5, 8), '%Y%m%d')::DATE END AS key_day
  FROM ({SILVER_FACT_TICKETS_SQL}) s)
SELECT ticket_id, purchase_date,
       CASE WHEN key_day IS NULL THEN 'format'
            WHEN purchase_timestamp IS NULL THEN 'no_timestamp'
            WHEN key_day <> purchase_date THEN 'date_mismatch' END AS problem
FROM k WHERE key_day IS NULL OR purchase_timestamp IS NULL OR key_day <> purchase_date
"""

PAGINATE_TICKETS_SQL = f"""
WITH m AS (
  SELECT ticket_id, purchase_timestamp FROM ({SILVER_FACT_TICKETS_SQL}) s
  WHERE purchase_timestamp > TIMESTAMP '2025-10-01 00:00:00' AND purchase_timestamp <= TIMESTAMP '2025-10-02 00:00:00'),
n AS (SELECT *, row_number() OVER (ORDER BY purchase_timestamp, ticket_id) AS rn, count(*) OVER () AS total FROM m)
SELECT ticket_id, purchase_timestamp, CAST(rn - 100 AS INTEGER) AS page_pos, total,
       CAST(greatest(1, ceil(total / 50)) AS INTEGER) AS total_pages, 150 < total AS has_more
FROM n WHERE rn > 100 AND rn <= 150
"""

LATE_ARRIVALS_BY_DAY_SQL = f"""
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS tickets,
       count(*) FILTER (WHERE purchase_timestamp IS NOT NULL
                        AND CAST(purchase_timestamp AS DATE) < CAST(loaded_at AS DATE)) AS late_tickets,
       max(CAST(trunc(epoch_us(loaded_at - purchase_timestamp) / 1000000) AS BIGINT)) AS max_delay_seconds
FROM ({SILVER_FACT_TICKETS_SQL}) s GROUP BY 1
"""

EVENT_RENAME_REPORT_SQL = f"""
SELECT event_id, count(DISTINCT (event_name, venue)) AS variants,
       list_sort(list_distinct(list(event_name) FILTER (WHERE event_name IS NOT NULL))) AS names,
       count(*) AS tickets
FROM ({SILVER_FACT_TICKETS_SQL}) s WHERE event_id IS NOT NULL
GROUP BY event_id HAVING count(DISTINCT (event_name, venue)) > 1
"""

REVENUE_BY_EVENT_TOTAL_SQL = f"""
SELECT event_id, sum(total_tickets) AS tickets, CAST(sum(total_revenue) AS DECIMAL(30,2)) AS revenue,
       count(DISTINCT revenue_date) AS active_days, min(revenue_date) AS first_day, max(revenue_date) AS last_day
FROM ({GOLD_FACT_REVENUE_SQL}) r GROUP BY event_id
"""

CATEGORY_MIX_BY_EVENT_SQL = f"""
WITH g AS (
  SELECT event_id, category, count(*) AS tickets, CAST(sum(price) AS DECIMAL(20,2)) AS revenue
  FROM ({SILVER_FACT_TICKETS_SQL}) s
  WHERE ticket_status IS NOT NULL AND ticket_status NOT IN ('cancelled', 'refunded')
  GROUP BY ALL)
SELECT event_id, category, tickets,
       tickets / sum(tickets) OVER (PARTITION BY event_id) AS share, revenue
FROM g
"""

REVENUE_RESTATEMENT_SQL = f"""
WITH o AS ({_revenue(_silver("(SELECT * FROM raw_tickets WHERE loaded_at <= TIMESTAMP '2025-10-10 00:00:00')"))}),
     n AS ({_revenue(_silver("(SELECT * FROM raw_tickets WHERE loaded_at <= TIMESTAMP '2025-10-11 00:00:00')"))})
SELECT coalesce(o.revenue_date, n.revenue_date) AS revenue_date, coalesce(o.event_id, n.event_id) AS event_id,
       coalesce(o.event_name, n.event_name) AS event_name, coalesce(o.category, n.category) AS category,
       o.total_tickets AS old_tickets, n.total_tickets AS new_tickets,
       o.total_revenue AS old_revenue, n.total_revenue AS new_revenue
FROM o FULL OUTER JOIN n
  ON o.revenue_date IS NOT DISTINCT FROM n.revenue_date AND o.event_id IS NOT DISTINCT FROM n.event_id
 AND o.event_name IS NOT DISTINCT FROM n.event_name AND o.category IS NOT DISTINCT FROM n.category
WHERE o.total_tickets IS DISTINCT FROM n.total_tickets OR o.total_revenue IS DISTINCT FROM n.total_revenue
"""


# ---------------------------------------------------------------- landed records

_KEY = "json_extract_string(ticket_data, '$.ticket_id')"

INCREMENTAL_EXTRACT_SQL = """
SELECT 'a' AS run, batch_id, source_file, record_pos, loaded_at, TIMESTAMP '2025-10-15 00:00:00' AS next_cursor
FROM raw_tickets WHERE loaded_at > TIMESTAMP '2025-10-01 00:00:00' AND loaded_at <= TIMESTAMP '2025-10-15 00:00:00'
UNION ALL
SELECT 'b', batch_id, source_file, record_pos, loaded_at, TIMESTAMP '2025-09-05 00:00:00'
FROM raw_tickets WHERE loaded_at > TIMESTAMP '2025-08-29 00:00:00' AND loaded_at <= TIMESTAMP '2025-09-05 00:00:00'
"""

BATCH_ROW_COUNTS_SQL = """
SELECT a.batch_id, coalesce(c.n, 0) AS rows_loaded
FROM (SELECT DISTINCT batch_id FROM batch_audit) a
LEFT JOIN (SELECT batch_id, count(*) AS n FROM raw_tickets GROUP BY batch_id) c ON a.batch_id = c.batch_id
"""

KEYLESS_REPLAYS_SQL = f"""
SELECT source_file, record_pos, count(*) AS landings, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM raw_tickets WHERE {_KEY} IS NULL
GROUP BY source_file, record_pos HAVING count(*) > 1
"""

DUPLICATE_DELIVERY_REPORT_SQL = f"""
SELECT {_KEY} AS ticket_id, count(*) AS deliveries, count(DISTINCT batch_id) AS batches,
       count(DISTINCT ticket_data) AS payload_versions, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM raw_tickets WHERE {_KEY} IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""

_VERSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY loaded_at NULLS FIRST, source_file NULLS FIRST,
                             record_pos NULLS FIRST, batch_id NULLS FIRST) AS version
FROM ({_TYPED.replace("{source}", "raw_tickets")}) t WHERE ticket_id IS NOT NULL
"""

TICKET_VERSION_HISTORY_SQL = f"""
SELECT ticket_id, CAST(version AS INTEGER) AS version, loaded_at, ticket_status, price,
       CASE WHEN version = 1 THEN false
            ELSE (ticket_status IS DISTINCT FROM lag(ticket_status) OVER w OR price IS DISTINCT FROM lag(price) OVER w)
       END AS changed
FROM ({_VERSIONS}) v
WINDOW w AS (PARTITION BY ticket_id ORDER BY version)
"""

FIRST_VS_LATEST_DIFF_SQL = f"""
WITH v AS ({_VERSIONS}),
e AS (SELECT ticket_id,
             arg_min(ticket_status, version) AS first_status, arg_max(ticket_status, version) AS latest_status,
             arg_min(price, version) AS first_price, arg_max(price, version) AS latest_price,
             min(version) AS lo, max(version) AS hi
      FROM v GROUP BY ticket_id)
SELECT v1.ticket_id, v1.ticket_status AS first_status, v2.ticket_status AS latest_status,
       v1.price AS first_price, v2.price AS latest_price
FROM e JOIN v v1 ON v1.ticket_id = e.ticket_id AND v1.version = e.lo
       JOIN v v2 ON v2.ticket_id = e.ticket_id AND v2.version = e.hi
WHERE v1.ticket_status IS DISTINCT FROM v2.ticket_status OR v1.price IS DISTINCT FROM v2.price
"""

PAYLOAD_FIELD_DRIFT_SQL = """
SELECT field_name, count(*) AS records, min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       field_name IN ('ticket_id', 'event_id', 'event_name', 'venue', 'category', 'price', 'currency', 'status',
                      'purchase_timestamp', 'attendee_email_hash') AS known
FROM (SELECT unnest(list_distinct(json_keys(ticket_data))) AS field_name, loaded_at FROM raw_tickets) f
GROUP BY field_name
"""

ARRIVAL_RATE_PER_INTERVAL_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, loaded_at) AS interval_start, count(*) AS records,
       count(DISTINCT batch_id) AS batches, count(*) FILTER (WHERE {_KEY} IS NULL) AS keyless
FROM raw_tickets WHERE loaded_at IS NOT NULL GROUP BY 1
"""

PSEUDONYMIZE_EMAILS_SQL = """
SELECT batch_id, source_file, record_pos, loaded_at,
       substr(sha256(json_extract_string(ticket_data, '$.attendee_email')), 1, 16) AS attendee_email_hash
FROM raw_tickets WHERE json_extract_string(ticket_data, '$.attendee_email') IS NOT NULL
"""

FIRST_WINS_REBUILD_SQL = f"""
SELECT batch_id, source_file, record_pos, loaded_at, ticket_id FROM (
  SELECT *, CASE WHEN ticket_id IS NULL THEN 1 ELSE rank() OVER (PARTITION BY ticket_id
            ORDER BY loaded_at NULLS FIRST, source_file NULLS FIRST) END AS unit_rank
  FROM (SELECT batch_id, source_file, record_pos, loaded_at, {_KEY} AS ticket_id FROM raw_tickets) r) k
WHERE unit_rank = 1
"""

# ---------------------------------------------------------------- staged files

_BATCH_OF_PATH = """CASE WHEN position('batch_id=' IN file_path) > 0
     THEN split_part(substr(file_path, position('batch_id=' IN file_path) + 9), '/', 1) ELSE '' END"""

_KIND = """CASE json_type({v}) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
     WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END"""

_DOCS = f"""
SELECT file_path, content, try_cast(content AS JSON) AS doc,
       {_BATCH_OF_PATH} AS batch_id
FROM landing_files
"""

_DATA = f"""
SELECT file_path, batch_id, doc IS NOT NULL AS parsed,
       CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc -> '$.data') = 'ARRAY' THEN doc -> '$.data' END AS data
FROM ({_DOCS}) d
"""

_ELEMENTS = f"""
SELECT file_path, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS record_pos, unnest(arr) AS e
FROM (SELECT file_path, CAST(data AS JSON[]) AS arr FROM ({_DATA}) x WHERE data IS NOT NULL) y
"""

JSON_ENVELOPE_SCAN_SQL = f"""
SELECT file_path, doc IS NOT NULL AS parsed, CASE WHEN doc IS NOT NULL THEN {_KIND.format(v="doc")} END AS top_kind,
       CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc -> '$.data') = 'ARRAY'
            THEN CAST(json_array_length(doc -> '$.data') AS INTEGER) END AS data_elements
FROM ({_DOCS}) d
"""

FLATTEN_RECORDS_SQL = f"""
SELECT file_path, record_pos, json_extract_string(e, '$.ticket_id') AS ticket_id, {_KIND.format(v="e")} AS element_kind
FROM ({_ELEMENTS}) el
"""

ATTACH_LINEAGE_SQL = f"""
SELECT file_path AS source_file, {_BATCH_OF_PATH} AS batch_id, TIMESTAMP '2025-11-01 00:00:00' AS loaded_at
FROM landing_files
"""

_PRICE_OF = """CASE WHEN abs(try_cast({t} AS DECIMAL(18,2))) < 100000000 THEN CAST(try_cast({t} AS DECIMAL(18,2)) AS DECIMAL(10,2)) END"""
_TS_OF = r"""try_cast(NULLIF(regexp_extract({t}, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?$', 1), '') AS TIMESTAMP)"""

TYPED_RECORDS_LENIENT_SQL = f"""
SELECT file_path, record_pos,
       json_extract_string(e, '$.ticket_id') AS ticket_id, json_extract_string(e, '$.event_id') AS event_id,
       json_extract_string(e, '$.event_name') AS event_name, json_extract_string(e, '$.venue') AS venue,
       json_extract_string(e, '$.category') AS category,
       {_PRICE_OF.replace("{t}", "json_extract_string(e, '$.price')")} AS price,
       json_extract_string(e, '$.currency') AS currency, json_extract_string(e, '$.status') AS ticket_status,
       {_TS_OF.replace("{t}", "json_extract_string(e, '$.purchase_timestamp')")} AS purchase_timestamp,
       json_extract_string(e, '$.attendee_email_hash') AS attendee_email_hash
FROM ({_ELEMENTS}) el
"""

_FAILURES = f"""
SELECT file_path, record_pos, 'price' AS field, json_extract_string(e, '$.ticket_id') AS ticket_id,
       CAST(e -> '$.price' AS VARCHAR) AS raw_value
FROM ({_ELEMENTS}) el
WHERE json_type(e -> '$.price') IS NOT NULL AND json_type(e -> '$.price') <> 'NULL'
  AND {_PRICE_OF.replace("{t}", "json_extract_string(e, '$.price')")} IS NULL
UNION ALL
SELECT file_path, record_pos, 'purchase_timestamp', json_extract_string(e, '$.ticket_id'),
       CAST(e -> '$.purchase_timestamp' AS VARCHAR)
FROM ({_ELEMENTS}) el
WHERE json_type(e -> '$.purchase_timestamp') IS NOT NULL AND json_type(e -> '$.purchase_timestamp') <> 'NULL'
  AND {_TS_OF.replace("{t}", "json_extract_string(e, '$.purchase_timestamp')")} IS NULL
"""

CAST_FAILURE_QUARANTINE_SQL = f"SELECT file_path, record_pos, field, ticket_id, raw_value FROM ({_FAILURES}) f"

BATCH_RECONCILIATION_SQL = f"""
WITH f AS (SELECT batch_id, parsed, coalesce(CAST(json_array_length(data) AS BIGINT), 0) AS elements FROM ({_DATA}) d),
s AS (SELECT batch_id, count(*) AS files, count(*) FILTER (WHERE NOT parsed) AS unreadable_files,
             sum(elements) AS delivered FROM f GROUP BY batch_id),
a AS (SELECT batch_id, max(record_count_expected) AS expected FROM batch_audit GROUP BY batch_id)
SELECT s.batch_id, files, unreadable_files, CAST(delivered AS BIGINT) AS delivered, a.batch_id IS NOT NULL AS registered,
       expected, expected - delivered AS shortfall
FROM s LEFT JOIN a ON s.batch_id = a.batch_id
"""

LANDING_QUALITY_GATE_SQL = f"""
WITH f AS (SELECT file_path, batch_id, (NOT parsed OR data IS NULL) AS bad,
                  coalesce(CAST(json_array_length(data) AS BIGINT), 0) AS elements FROM ({_DATA}) d),
c AS (SELECT file_path, count(*) AS n FROM ({_FAILURES}) x GROUP BY file_path),
b AS (SELECT batch_id, count(*) AS files, count(*) FILTER (WHERE bad) AS bad_files,
             sum(CASE WHEN bad THEN 0 ELSE elements END) AS records, sum(coalesce(c.n, 0)) AS cast_failures
      FROM f LEFT JOIN c ON f.file_path = c.file_path GROUP BY batch_id)
SELECT batch_id, files, bad_files, CAST(records AS BIGINT) AS records, CAST(cast_failures AS BIGINT) AS cast_failures,
       CASE WHEN bad_files = 0 AND cast_failures = 0 THEN 'pass' ELSE 'quarantine' END AS verdict
FROM b
"""


# ---------------------------------------------------------------- orchestration state

# UTC instant of ISO-8601 text: T separator, optional fraction, Z or +hh:mm; no zone means UTC.
_ISO_INSTANT = r"""(try_cast(NULLIF(regexp_extract({t}, '^(\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}(?::\d{{2}}(?:\.\d{{1,9}})?)?)(Z|[+-]\d{{2}}:\d{{2}})?$', 1), '') AS TIMESTAMP)
  - CASE WHEN regexp_extract({t}, '^.*([+-]\d{{2}}):(\d{{2}})$', 1) <> '' AND regexp_matches({t}, 'T.*[+-]\d{{2}}:\d{{2}}$')
         THEN (CAST(regexp_extract({t}, '([+-]\d{{2}}):(\d{{2}})$', 1) AS INTEGER) * 60
               + CASE WHEN starts_with(regexp_extract({t}, '([+-]\d{{2}}):(\d{{2}})$', 1), '-') THEN -1 ELSE 1 END
                 * CAST(regexp_extract({t}, '([+-]\d{{2}}):(\d{{2}})$', 2) AS INTEGER)) * INTERVAL 1 MINUTE
         ELSE INTERVAL 0 MINUTE END)"""


def _instant(text: str) -> str:
    return _ISO_INSTANT.format(t=text)


READ_WATERMARKS_SQL = """
SELECT e.entity_name, w.last_watermark, (w.last_watermark IS NULL OR w.last_watermark = '') AS is_backfill
FROM (SELECT DISTINCT entity_name FROM cursor_proposals) e LEFT JOIN watermarks w ON e.entity_name = w.entity_name
"""

REGISTER_BATCHES_SQL = """
SELECT batch_id, source_name, entity_name, stage_path, run_id, status, record_count_expected, record_count_loaded,
       created_at, updated_at, error_message FROM batch_audit
UNION ALL
SELECT batch_id,
       CASE WHEN position('.' IN entity_name) > 0 THEN split_part(entity_name, '.', 1) ELSE entity_name END,
       entity_name,
       CASE WHEN position('.' IN entity_name) > 0 THEN substr(entity_name, position('.' IN entity_name) + 1)
            ELSE entity_name END || '/batch_id=' || batch_id || '/',
       NULL, 'UPLOADED', NULL, NULL, TIMESTAMP '2025-11-01 00:00:00', TIMESTAMP '2025-11-01 00:00:00', NULL
FROM (SELECT batch_id, arg_min(entity_name, proposal_id) AS entity_name FROM cursor_proposals GROUP BY batch_id) p
WHERE batch_id NOT IN (SELECT batch_id FROM batch_audit WHERE batch_id IS NOT NULL)
"""

UPDATE_BATCH_STATUS_SQL = """
WITH o AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY reported_at DESC, update_id DESC) AS rn
           FROM status_updates),
last AS (SELECT batch_id, status, error_message, reported_at FROM o WHERE rn = 1),
cnt AS (SELECT batch_id, record_count FROM (
          SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY reported_at DESC, update_id DESC) AS r2
          FROM status_updates WHERE record_count IS NOT NULL) q WHERE r2 = 1)
SELECT a.batch_id, a.source_name, a.entity_name, a.stage_path, a.run_id,
       CASE WHEN l.batch_id IS NOT NULL THEN l.status ELSE a.status END AS status,
       a.record_count_expected,
       CASE WHEN l.batch_id IS NOT NULL THEN coalesce(c.record_count, a.record_count_loaded)
            ELSE a.record_count_loaded END AS record_count_loaded,
       a.created_at,
       CASE WHEN l.batch_id IS NOT NULL THEN l.reported_at ELSE a.updated_at END AS updated_at,
       CASE WHEN l.batch_id IS NOT NULL THEN l.error_message ELSE a.error_message END AS error_message
FROM batch_audit a LEFT JOIN last l ON a.batch_id = l.batch_id LEFT JOIN cnt c ON a.batch_id = c.batch_id
"""

BATCH_READINESS_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM cursor_proposals),
s AS (SELECT batch_id, bool_or(status = 'BRONZE_COMPLETE') AS ready, bool_or(status = 'FAILED') AS failed
      FROM batch_audit GROUP BY batch_id),
err AS (SELECT batch_id, error_message FROM (
          SELECT batch_id, error_message, row_number() OVER (PARTITION BY batch_id
                 ORDER BY updated_at DESC NULLS LAST, error_message DESC NULLS LAST) AS rn
          FROM batch_audit WHERE status = 'FAILED') q WHERE rn = 1)
SELECT b.batch_id,
       CASE WHEN s.ready THEN 'ready' WHEN s.failed THEN 'failed' ELSE 'waiting' END AS state,
       CASE WHEN NOT coalesce(s.ready, false) AND s.failed THEN err.error_message END AS error_message
FROM b LEFT JOIN s ON b.batch_id = s.batch_id LEFT JOIN err ON b.batch_id = err.batch_id
"""

AUDIT_TRAIL_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, batch_id NULLS FIRST, status NULLS FIRST,
                          record_count_expected NULLS FIRST, record_count_loaded NULLS FIRST) AS position,
       batch_id, status, record_count_expected, record_count_loaded, created_at
FROM batch_audit
"""

STUCK_BATCH_REPORT_SQL = """
SELECT batch_id, entity_name, status,
       CAST(floor(epoch_us(TIMESTAMP '2025-11-01 00:00:00' - created_at) / 1000000) AS BIGINT) AS waited_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY updated_at DESC NULLS LAST,
                                   created_at DESC NULLS LAST, status DESC NULLS LAST) AS rn FROM batch_audit) c
WHERE rn = 1 AND (status IS NULL OR status IN ('UPLOADED', 'PENDING'))
  AND epoch_us(TIMESTAMP '2025-11-01 00:00:00' - created_at) > 600000000
"""

CURSOR_FRESHNESS_SQL = f"""
SELECT entity_name, cursor_utc,
       CAST(CAST(epoch_us(TIMESTAMP '2025-11-01 00:00:00' - cursor_utc) AS DECIMAL(24,0)) / 1000000 AS DECIMAL(18,6))
         AS lag_seconds,
       cursor_utc IS NOT NULL AS has_cursor
FROM (SELECT entity_name, {_instant("last_watermark")} AS cursor_utc FROM watermarks) w
"""

_APPLICABLE = f"""
SELECT p.*, {_instant("p.proposed_watermark")} AS instant
FROM cursor_proposals p
WHERE p.batch_id IN (SELECT batch_id FROM batch_audit WHERE status = 'BRONZE_COMPLETE')
  AND {_instant("p.proposed_watermark")} IS NOT NULL
"""

ADVANCE_CURSORS_AFTER_LOAD_SQL = f"""
WITH best AS (SELECT entity_name, arg_max(proposed_watermark, (instant, proposal_id)) AS wm,
                     arg_max(batch_id, (instant, proposal_id)) AS bid, max(instant) AS instant
              FROM ({_APPLICABLE}) a GROUP BY entity_name),
cur AS (SELECT *, {_instant("last_watermark")} AS cur FROM watermarks),
j AS (SELECT coalesce(cur.entity_name, best.entity_name) AS entity_name, cur.last_watermark, cur.last_batch_id,
             cur.updated_at, best.wm, best.bid,
             best.entity_name IS NOT NULL AND (cur.cur IS NULL OR best.instant > cur.cur) AS advanced
      FROM cur FULL OUTER JOIN best ON cur.entity_name = best.entity_name)
SELECT entity_name,
       CASE WHEN advanced THEN wm ELSE last_watermark END AS last_watermark,
       CASE WHEN advanced THEN bid ELSE last_batch_id END AS last_batch_id,
       CASE WHEN advanced THEN TIMESTAMP '2025-11-01 00:00:00' ELSE updated_at END AS updated_at,
       advanced
FROM j
"""

CURSOR_HISTORY_SQL = f"""
WITH a AS (SELECT * FROM ({_APPLICABLE}) x),
s AS (SELECT a.*, w.last_watermark AS start_text, {_instant("w.last_watermark")} AS start_instant
      FROM a LEFT JOIN watermarks w ON a.entity_name = w.entity_name),
m AS (SELECT *, greatest(max(instant) OVER (PARTITION BY entity_name ORDER BY proposed_at, proposal_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), start_instant) AS before FROM s),
mv AS (SELECT *, before IS NULL OR instant > before AS moved FROM m)
SELECT proposal_id, entity_name, moved,
       coalesce(last(CASE WHEN moved THEN proposed_watermark END IGNORE NULLS) OVER (PARTITION BY entity_name
                ORDER BY proposed_at, proposal_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), start_text)
         AS cursor_after
FROM mv
"""

STATE_TABLE_CHECKS_SQL = _report([
    _not_null("batch_audit", "SELECT * FROM batch_audit", "batch_id"),
    _unique("batch_audit", "SELECT * FROM batch_audit", "batch_id"),
    _accepted("batch_audit", "SELECT * FROM batch_audit", "status", ["PENDING", "UPLOADED", "BRONZE_COMPLETE", "FAILED"]),
    _not_null("watermarks", "SELECT * FROM watermarks", "entity_name"),
    _unique("watermarks", "SELECT * FROM watermarks", "entity_name"),
    _not_null("cursor_proposals", "SELECT * FROM cursor_proposals", "proposed_watermark"),
])

# ---------------------------------------------------------------- generic vendor feed

VENDOR_LATEST_PER_ID_SQL = """
SELECT id, amount, created_at, loaded_at FROM vendor_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC NULLS LAST, amount DESC NULLS LAST,
                           created_at DESC NULLS LAST) = 1
"""

FIRST_PER_KEY_SQL = """
SELECT id, amount, created_at, loaded_at FROM vendor_records
QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at NULLS FIRST, amount NULLS FIRST,
                           created_at NULLS FIRST) = 1
"""

VENDOR_BUSINESS_KEYS_SQL = """
SELECT 'VR-' || strftime(loaded_at, '%Y%m%d') || '-' || printf('%06d', row_number() OVER (
         PARTITION BY CAST(loaded_at AS DATE)
         ORDER BY loaded_at NULLS FIRST, id NULLS FIRST, amount NULLS FIRST, created_at NULLS FIRST)) AS business_key,
       id, amount, created_at, loaded_at
FROM vendor_records
"""

_ISO_SPACE_INSTANT = _ISO_INSTANT.replace("T\\d{{2}}:\\d{{2}}(?::", "[T ]\\d{{2}}:\\d{{2}}(?::").replace(
    "'T.*[+-]", "'[T ].*[+-]")


def _multi_format(text: str) -> str:
    iso = _ISO_SPACE_INSTANT.format(t=text).replace(
        "try_cast(NULLIF(regexp_extract", "try_cast(replace(NULLIF(regexp_extract").replace(
        "', 1), '') AS TIMESTAMP)", "', 1), ''), ' ', 'T') AS TIMESTAMP)", 1)
    us = (f"CASE WHEN regexp_matches({text}, '^\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}$') "
          f"THEN try_strptime({text}, '%m/%d/%Y %H:%M') END")
    day = f"CASE WHEN regexp_matches({text}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN try_cast({text} AS TIMESTAMP) END"
    return f"coalesce({iso}, {us}, {day})"


PARSE_TIMESTAMPS_SQL = f"""
SELECT id, loaded_at, created_at, {_multi_format("created_at")} AS created_utc,
       created_at IS NOT NULL AND {_multi_format("created_at")} IS NULL AS bad_value
FROM vendor_records
"""

_AMOUNT = "CASE WHEN regexp_matches(trim({t}), '^-?\\d+(\\.\\d+)?$') THEN try_cast(trim({t}) AS {ty}) END"
_BUCKET = """CASE WHEN {a} <= 0 THEN NULL WHEN {a} <= 50 THEN 'small' WHEN {a} <= 200 THEN 'medium'
     WHEN {a} <= 1000 THEN 'large' WHEN {a} > 1000 THEN 'enterprise' END"""

BUCKETIZE_AMOUNTS_SQL = f"""
SELECT id, loaded_at, amount, amount_value, {_BUCKET.format(a="amount_value")} AS bucket
FROM (SELECT *, {_AMOUNT.format(t="amount", ty="DECIMAL(18,2)")} AS amount_value FROM vendor_records) v
"""

VENDOR_FEED_TRANSFORM_SQL = f"""
SELECT id, amount_value AS amount, {_multi_format("created_at")} AS created_at,
       {_BUCKET.format(a="amount_value")} AS revenue_bucket
FROM (SELECT *, {_AMOUNT.format(t="amount", ty="DOUBLE")} AS amount_value FROM ({FIRST_PER_KEY_SQL}) f) v
"""


# ---------------------------------------------------------------- paged vendor extracts

_PAGES = """
WITH t AS (SELECT * FROM vendor_responses WHERE attempt BETWEEN 1 AND 3),
pg AS (SELECT fetch_id, page,
              min(attempt) FILTER (WHERE http_status = 200) AS ok_attempt,
              min(attempt) FILTER (WHERE http_status BETWEEN 400 AND 499 AND http_status <> 429) AS fatal_attempt
       FROM t GROUP BY fetch_id, page),
used AS (SELECT pg.fetch_id, pg.page,
                ok_attempt IS NOT NULL AND (fatal_attempt IS NULL OR fatal_attempt > ok_attempt) AS succeeded,
                (SELECT min(response_id) FROM t WHERE t.fetch_id = pg.fetch_id AND t.page = pg.page
                   AND t.http_status = 200 AND t.attempt = pg.ok_attempt) AS response_id
         FROM pg),
first_page AS (SELECT u.fetch_id,
                      CAST(json_extract(try_cast(r.body AS JSON), '$.meta.total_pages') AS INTEGER) AS total_pages,
                      json_extract_string(try_cast(r.body AS JSON), '$.meta.current_server_time') AS next_cursor
               FROM used u JOIN vendor_responses r ON r.response_id = u.response_id
               WHERE u.page = 1 AND u.succeeded),
ok AS (SELECT f.fetch_id, f.next_cursor, f.total_pages FROM first_page f
       WHERE f.total_pages IS NOT NULL
         AND (SELECT count(*) FROM used u WHERE u.fetch_id = f.fetch_id AND u.succeeded
                AND u.page BETWEEN 1 AND f.total_pages) = f.total_pages),
recs AS (SELECT fetch_id, entity_name, page, next_cursor, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS record_index,
                unnest(arr) AS e
         FROM (SELECT r.fetch_id, r.entity_name, r.page, ok.next_cursor,
                      CAST(json_extract(try_cast(r.body AS JSON), '$.data') AS JSON[]) AS arr
               FROM ok JOIN used u ON u.fetch_id = ok.fetch_id AND u.succeeded AND u.page BETWEEN 1 AND ok.total_pages
                       JOIN vendor_responses r ON r.response_id = u.response_id) b)
"""

EXTRACT_TICKETS_SINCE_CURSOR_SQL = _PAGES + """
SELECT fetch_id, entity_name, page, record_index, json_extract_string(e, '$.ticket_id') AS ticket_id, next_cursor
FROM recs
"""

FETCH_OUTCOMES_SQL = _PAGES + """
SELECT a.fetch_id, a.entity_name, CASE WHEN ok.fetch_id IS NOT NULL THEN 'ok' ELSE 'failed' END AS outcome,
       a.responses, a.rate_limited, a.server_errors, coalesce(n.records, 0) AS records, ok.next_cursor
FROM (SELECT fetch_id, min(entity_name) AS entity_name, count(*) AS responses,
             count(*) FILTER (WHERE http_status = 429) AS rate_limited,
             count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors
      FROM vendor_responses GROUP BY fetch_id) a
LEFT JOIN ok ON ok.fetch_id = a.fetch_id
LEFT JOIN (SELECT fetch_id, count(*) AS records FROM recs GROUP BY fetch_id) n ON n.fetch_id = a.fetch_id
"""

STAGE_EXTRACTED_BATCHES_SQL = _PAGES + """
SELECT fetch_id, 'b20251101000000-' || printf('%012d', fetch_id) AS batch_id,
       CAST(ceil(count(*) / 1000) AS BIGINT) AS files, count(*) AS records
FROM recs GROUP BY fetch_id
"""


# ---------------------------------------------------------------- stage loads and streams

STAGE_FILE_LISTING_SQL = """
SELECT file_path, CAST(octet_length(encode(content)) AS BIGINT) AS size_bytes,
       date_trunc('millisecond', modified_at) AS modified_at
FROM landing_files
"""

# Elements of readable landing files with lineage, in arrival order.
_LANDED_ELEMENTS = f"""
SELECT el.file_path, el.record_pos, json_extract_string(el.e, '$.ticket_id') AS ticket_id,
       {_BATCH_OF_PATH.replace("file_path", "el.file_path")} AS batch_id, l.modified_at
FROM ({_ELEMENTS}) el JOIN landing_files l ON l.file_path = el.file_path
"""

BRONZE_TRIGGERED_LOAD_SQL = f"""
WITH el AS ({_LANDED_ELEMENTS}),
held AS (SELECT DISTINCT {_KEY} AS k FROM raw_tickets WHERE {_KEY} IS NOT NULL),
ranked AS (SELECT *, CASE WHEN ticket_id IS NULL THEN 1
                          ELSE rank() OVER (PARTITION BY ticket_id ORDER BY modified_at, file_path) END AS unit_rank
           FROM el)
SELECT batch_id, file_path AS source_file, record_pos, ticket_id FROM ranked
WHERE unit_rank = 1 AND (ticket_id IS NULL OR ticket_id NOT IN (SELECT k FROM held))
"""

BRONZE_LOAD_RESTART_SQL = BRONZE_TRIGGERED_LOAD_SQL

BRONZE_LOAD_KEEP_VERSIONS_SQL = f"""
SELECT batch_id, file_path AS source_file, record_pos, ticket_id FROM ({_LANDED_ELEMENTS}) el
"""

BRONZE_BATCH_REPLAY_SQL = """
SELECT batch_id, source_file, record_pos, 'none' AS ticket_id FROM raw_tickets WHERE false
"""

NEW_FILE_STREAM_SQL = "SELECT file_path, CAST(1 AS BIGINT) AS emissions FROM landing_files"

SILVER_TICKETS_STREAM_SQL = SILVER_FACT_TICKETS_SQL

REVENUE_STREAM_SQL = GOLD_FACT_REVENUE_SQL

AUDIT_STATUS_STREAM_SQL = UPDATE_BATCH_STATUS_SQL

ARRIVAL_RATE_STREAM_SQL = ARRIVAL_RATE_PER_INTERVAL_SQL


SILVER_INCREMENTAL_SEQUENCE_SQL = f"""
WITH keyed AS (SELECT {_KEY} AS ticket_id, loaded_at FROM raw_tickets WHERE {_KEY} IS NOT NULL),
steps AS (SELECT CAST(k AS INTEGER) AS step, TIMESTAMP '2025-09-01 00:00:00' + INTERVAL (5 * k) DAY AS cutoff
          FROM range(1, 13) t(k))
SELECT step, cutoff,
       (SELECT count(DISTINCT ticket_id) FROM keyed WHERE loaded_at <= cutoff) AS tickets,
       (SELECT max(loaded_at) FROM keyed WHERE loaded_at <= cutoff) AS max_loaded
FROM steps
"""

# ---------------------------------------------------------------- batches through the layers

BATCH_RECORD_ACCOUNTING_SQL = f"""
WITH s AS ({SILVER_FACT_TICKETS_SQL}),
l AS (SELECT batch_id, count(*) AS landed, count(*) FILTER (WHERE {_KEY} IS NULL) AS keyless FROM raw_tickets GROUP BY 1),
c AS (SELECT batch_id, count(*) AS current,
             count(*) FILTER (WHERE ticket_status NOT IN ('cancelled', 'refunded')) AS in_revenue FROM s GROUP BY 1)
SELECT l.batch_id, landed, keyless, coalesce(current, 0) AS current, landed - keyless - coalesce(current, 0) AS superseded,
       coalesce(in_revenue, 0) AS in_revenue
FROM l LEFT JOIN c ON l.batch_id = c.batch_id
"""

# A version is in the first five-minute snapshot after it loads unless the same ticket's next version is, too.
SILVER_LOAD_LATENCY_SQL = f"""
WITH v AS (
  SELECT batch_id, {_KEY} AS ticket_id, loaded_at, source_file, record_pos,
         make_timestamp(CAST(ceil(epoch_us(loaded_at) / 300000000.0) AS BIGINT) * 300000000) AS seen_at
  FROM raw_tickets WHERE {_KEY} IS NOT NULL),
n AS (SELECT *, lead(seen_at) OVER (PARTITION BY ticket_id ORDER BY loaded_at, source_file NULLS FIRST, record_pos, batch_id) AS next_at FROM v),
f AS (SELECT batch_id, min(seen_at) AS snapshot_at FROM n WHERE next_at IS NULL OR next_at > seen_at GROUP BY 1),
r AS (SELECT batch_id, min(created_at) AS registered_at FROM batch_audit GROUP BY 1)
SELECT r.batch_id, registered_at, snapshot_at,
       CAST(CAST(epoch_us(snapshot_at) - epoch_us(registered_at) AS DECIMAL(24,0)) / 1000000 AS DECIMAL(18,6)) AS latency_seconds
FROM r LEFT JOIN f ON r.batch_id = f.batch_id
"""

_FAILED_BATCHES = """(SELECT batch_id FROM (SELECT * FROM batch_audit QUALIFY row_number() OVER (PARTITION BY batch_id
    ORDER BY updated_at DESC, created_at DESC, status DESC NULLS LAST) = 1) a WHERE status = 'FAILED')"""

RESTORE_AFTER_FAILED_BATCHES_SQL = f"""
WITH o AS ({SILVER_FACT_TICKETS_SQL}),
n AS ({_silver(f"(SELECT * FROM raw_tickets WHERE batch_id NOT IN {_FAILED_BATCHES})")})
SELECT o.ticket_id, CASE WHEN n.ticket_id IS NULL THEN 'removed' ELSE 'restored' END AS outcome,
       o.batch_id AS old_batch_id, n.batch_id AS new_batch_id, o.ticket_status AS old_status, n.ticket_status AS new_status,
       o.price AS old_price, n.price AS new_price
FROM o LEFT JOIN n ON o.ticket_id = n.ticket_id WHERE o.batch_id IN {_FAILED_BATCHES}
"""

EVENT_ATTRIBUTE_HISTORY_SQL = f"""
WITH t AS (SELECT * FROM ({SILVER_FACT_TICKETS_SQL}) s WHERE event_id IS NOT NULL AND purchase_timestamp IS NOT NULL),
b AS (SELECT *, row_number() OVER w AS n, lag(event_name) OVER w AS name_before, lag(venue) OVER w AS venue_before
      FROM t WINDOW w AS (PARTITION BY event_id ORDER BY purchase_timestamp, ticket_id)),
r AS (SELECT *, sum(CASE WHEN n = 1 OR event_name IS DISTINCT FROM name_before OR venue IS DISTINCT FROM venue_before
                         THEN 1 ELSE 0 END) OVER (PARTITION BY event_id ORDER BY n) AS version FROM b),
g AS (SELECT event_id, CAST(version AS BIGINT) AS version, any_value(event_name) AS event_name, any_value(venue) AS venue,
             min(purchase_timestamp) AS valid_from, count(*) AS tickets FROM r GROUP BY 1, 2)
SELECT event_id, version, event_name, venue, valid_from, lead(valid_from) OVER w AS valid_to,
       lead(version) OVER w IS NULL AS is_current, tickets
FROM g WINDOW w AS (PARTITION BY event_id ORDER BY version)
"""

COMPACT_BRONZE_SQL = f"SELECT batch_id, source_file, record_pos, loaded_at, {_KEY} AS ticket_id FROM raw_tickets"

GATED_GOLD_PUBLISH_SQL = f"""
WITH v AS (SELECT bool_and(passed) AS passed FROM ({DATA_CONTRACT_REPORT_SQL}) c),
o AS ({_revenue(_silver("(SELECT * FROM raw_tickets WHERE loaded_at <= TIMESTAMP '2025-10-01 00:00:00')"))}),
n AS ({GOLD_FACT_REVENUE_SQL})
SELECT n.*, 'new' AS build FROM n, v WHERE passed
UNION ALL SELECT o.*, 'previous' FROM o, v WHERE NOT passed
"""

# Passing batches load first; released records follow, unless a ticket is taken by then.
LOAD_RELEASED_BATCHES_SQL = f"""
WITH el AS ({_LANDED_ELEMENTS}),
bad AS (SELECT batch_id FROM ({LANDING_QUALITY_GATE_SQL}) g WHERE verdict = 'quarantine'),
held AS (SELECT {_KEY} AS k FROM raw_tickets WHERE {_KEY} IS NOT NULL
         UNION SELECT ticket_id FROM el WHERE ticket_id IS NOT NULL AND batch_id NOT IN (SELECT batch_id FROM bad)),
typed AS (SELECT * FROM el WHERE batch_id IN (SELECT batch_id FROM bad)
          AND (file_path, record_pos) NOT IN (SELECT (file_path, record_pos) FROM ({_FAILURES}) f)),
ranked AS (SELECT *, rank() OVER (PARTITION BY ticket_id ORDER BY modified_at, file_path) AS unit_rank FROM typed)
SELECT batch_id, file_path AS source_file, record_pos, ticket_id FROM ranked
WHERE ticket_id IS NULL OR (unit_rank = 1 AND ticket_id NOT IN (SELECT k FROM held))
"""

# ---------------------------------------------------------------- scans of the vendor API

EXTRACTION_CONTINUITY_SQL = _PAGES + f"""
, c AS (SELECT ok.fetch_id, r.entity_name, {_instant("json_extract_string(try_cast(r.body AS JSON), '$.meta.watermark_used')")} AS since_utc,
               {_instant("ok.next_cursor")} AS until_utc
        FROM ok JOIN used u ON u.fetch_id = ok.fetch_id AND u.page = 1 JOIN vendor_responses r ON r.response_id = u.response_id),
g AS (SELECT *, CAST(CAST(epoch_us(since_utc) - epoch_us(lag(until_utc) OVER (PARTITION BY entity_name ORDER BY until_utc, fetch_id))
                          AS DECIMAL(24,0)) / 1000000 AS DECIMAL(18,6)) AS gap_seconds
      FROM c WHERE since_utc IS NOT NULL AND until_utc IS NOT NULL)
SELECT fetch_id, entity_name, since_utc, until_utc, gap_seconds,
       CASE WHEN gap_seconds IS NULL THEN 'first' WHEN gap_seconds > 0 THEN 'gap' WHEN gap_seconds < 0 THEN 'overlap' ELSE 'joined' END AS verdict
FROM g
"""

_SCANS = f"""
WITH q AS (SELECT *, try_cast(body AS JSON) AS doc FROM api_replies WHERE attempt BETWEEN 1 AND 3
           QUALIFY row_number() OVER (PARTITION BY scan_id, request_since, page, attempt ORDER BY reply_id) = 1),
e AS (SELECT * FROM q WHERE http_status = 200 OR (http_status BETWEEN 400 AND 499 AND http_status <> 429)
      QUALIFY row_number() OVER (PARTITION BY scan_id, request_since, page ORDER BY attempt) = 1),
good AS (SELECT * FROM e WHERE http_status = 200),
p1 AS (SELECT scan_id, greatest(1, CAST(doc -> '$.meta.total_pages' AS INTEGER)) AS total_pages,
              doc ->> '$.meta.watermark_used' AS since, doc ->> '$.meta.current_server_time' AS next_cursor, reply_id
       FROM good WHERE page = 1 AND request_since IS NOT DISTINCT FROM nullif(stored_cursor, '')),
pages AS (SELECT scan_id, reply_id, next_cursor, total_pages FROM p1
          UNION ALL SELECT g.scan_id, g.reply_id, p1.next_cursor, p1.total_pages FROM p1 JOIN good g ON g.scan_id = p1.scan_id
          AND g.page BETWEEN 2 AND p1.total_pages AND g.request_since IS NOT DISTINCT FROM p1.since),
whole AS (SELECT *, count(*) OVER (PARTITION BY scan_id) AS answered FROM pages),
x AS (SELECT w.scan_id, g.page, g.entity_name, w.next_cursor, CAST(g.doc -> '$.data' AS JSON[]) AS arr
      FROM whole w JOIN good g ON g.reply_id = w.reply_id WHERE answered = total_pages AND json_type(g.doc -> '$.data') = 'ARRAY'),
y AS (SELECT scan_id, page, entity_name, next_cursor, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS record_index, unnest(arr) AS r FROM x),
z AS (SELECT *, r ->> '$.ticket_id' AS ticket_id, r ->> '$.purchase_timestamp' AS sold FROM y),
scanned AS (SELECT *, {_instant("sold")} AS sold_at FROM z
            WHERE NOT coalesce({_instant("sold")} > {_instant("next_cursor")}, false))
"""

PAGED_API_SCAN_SQL = _SCANS + "SELECT scan_id, page, record_index, entity_name, ticket_id, next_cursor FROM scanned"

EXTRACT_FROM_STORED_CURSORS_SQL = _SCANS + f"""
, c AS (SELECT DISTINCT a.entity_name, last_watermark IS NULL OR last_watermark = '' AS is_backfill,
               CASE WHEN last_watermark IS NULL OR last_watermark = '' THEN TIMESTAMP '2025-10-25 00:00:00'
                    ELSE {_instant("last_watermark")} END AS since_used
        FROM api_replies a LEFT JOIN watermarks w ON w.entity_name = a.entity_name)
SELECT scan_id, page, record_index, s.entity_name, ticket_id, is_backfill, since_used, TIMESTAMP '2025-11-01 00:00:00' AS next_cursor
FROM scanned s JOIN c ON c.entity_name = s.entity_name
WHERE sold_at > since_used AND sold_at <= TIMESTAMP '2025-11-01 00:00:00'
"""

_ENTITY_TICKETS = _SCANS + f"""
, tickets AS (
  SELECT entity_name, ticket_id, r ->> '$.event_id' AS event_id, r ->> '$.event_name' AS event_name, r ->> '$.venue' AS venue,
         r ->> '$.category' AS category, r ->> '$.status' AS ticket_status,
         {_PRICE_OF.replace("{t}", "(r ->> '$.price')")} AS price, {_TS_OF.replace("{t}", "(r ->> '$.purchase_timestamp')")} AS sold_on
  FROM scanned WHERE ticket_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_name, ticket_id ORDER BY scan_id DESC, page DESC, record_index DESC) = 1)
"""

API_REVENUE_STREAM_SQL = _ENTITY_TICKETS + f"""
SELECT entity_name, CAST(sold_on AS DATE) AS revenue_date, event_id, event_name, category, count(*) AS total_tickets,
       CAST(sum(price) AS DECIMAL(20,2)) AS total_revenue,
       {_ROUNDED_MEAN} AS avg_ticket_price
FROM tickets WHERE ticket_status NOT IN ('cancelled', 'refunded') GROUP BY ALL
"""

UNIFIED_EVENT_SALES_SQL = _ENTITY_TICKETS + """
SELECT min(event_name) AS event_name, min(venue) AS venue,
       list_sort(list(DISTINCT split_part(entity_name, '.', 1))) AS source_platforms,
       count(*) FILTER (ticket_status NOT IN ('cancelled', 'refunded')) AS total_tickets,
       CAST(sum(price) FILTER (ticket_status NOT IN ('cancelled', 'refunded')) AS DECIMAL(20,2)) AS total_revenue
FROM tickets WHERE event_name IS NOT NULL GROUP BY lower(trim(event_name, ' ')), lower(trim(venue, ' '))
"""
