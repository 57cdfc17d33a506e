"""DuckDB reference queries for the sign-up jobs, run against the input tables in UTC."""

# Shared CTEs: the complete, deduplicated CDC changes and their weighted row images.
CHANGE_CTES = """
texts AS (
    SELECT min(log_offset) AS log_offset, msg_value, TRY_CAST(msg_value AS JSON) AS doc
    FROM customer_cdc_messages GROUP BY msg_value
),
envelopes AS (
    SELECT log_offset, msg_value, doc->>'op' AS op, TRY_CAST(doc->>'$.source.lsn' AS BIGINT) AS lsn,
           make_timestamp(TRY_CAST(doc->>'ts_ms' AS BIGINT) * 1000) AS changed_at,
           doc->'before' AS old, doc->'after' AS new,
           TRY_CAST(doc->>'$.before.id' AS BIGINT) AS old_id, TRY_CAST(doc->>'$.after.id' AS BIGINT) AS new_id
    FROM texts
),
changes AS (
    SELECT *, CASE WHEN op = 'd' THEN old_id ELSE new_id END AS id FROM envelopes
    WHERE lsn IS NOT NULL AND (op IN ('c', 'r') AND new_id IS NOT NULL OR op = 'd' AND old_id IS NOT NULL
                               OR op = 'u' AND old_id IS NOT NULL AND new_id IS NOT NULL)
),
images AS (
    SELECT log_offset, weight, lsn, op, (image->>'id')::BIGINT AS id, image->>'name' AS name, image->>'email' AS email,
           TRY_CAST(image->>'created_at' AS TIMESTAMPTZ)::TIMESTAMP AS created_at,
           TRY_CAST(image->>'updated_at' AS TIMESTAMPTZ)::TIMESTAMP AS updated_at
    FROM (SELECT *, 1 AS weight, new AS image FROM changes WHERE op <> 'd'
          UNION ALL
          SELECT *, -1, old FROM changes WHERE op IN ('u', 'd'))
)"""

CUSTOMER_EVENTS_CTE = """
customer_events AS (
    SELECT *, TRY_CAST(payload AS JSON)->>'$.name' AS name, TRY_CAST(payload AS JSON)->>'$.email' AS email
    FROM outbox WHERE aggregatetype = 'Customer' AND type IN ('CustomerCreated', 'CustomerUpdated')
)"""

CDC_CHANGELOG_ROWS = f"WITH {CHANGE_CTES} SELECT * FROM images"

CDC_CURRENT_CUSTOMERS = f"""
WITH {CHANGE_CTES}
SELECT id, name, email, created_at, updated_at, lsn FROM images WHERE weight = 1 OR op = 'd'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, log_offset DESC) = 1 AND op <> 'd'"""

CDC_WINDOW_COUNTS_BACKFILL = f"""
WITH {CHANGE_CTES}
SELECT time_bucket(INTERVAL 30 SECOND, created_at) AS window_start, count(*) FILTER (weight = 1) AS added,
       count(*) FILTER (weight = -1) AS retracted, added - retracted AS customers_created
FROM images WHERE created_at IS NOT NULL GROUP BY 1 HAVING customers_created <> 0"""

CDC_CUSTOMER_HISTORY = f"""
WITH {CHANGE_CTES}
SELECT id, (count(*) FILTER (op <> 'd') OVER in_order)::INT AS version, new->>'name' AS name, new->>'email' AS email,
       changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to,
       lead(op) OVER in_order IS NULL AS is_current, lead(op, 1, '') OVER in_order = 'd' AS ended_by_delete
FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY lsn, log_offset)
QUALIFY op <> 'd'"""

CDC_GAP_AUDIT = f"""
WITH {CHANGE_CTES},
steps AS (
    SELECT *, lag(op, 1, 'd') OVER in_order <> 'd' AS is_live, lag(lsn) OVER in_order AS previous_lsn,
           lag(new) OVER in_order AS expected
    FROM changes WINDOW in_order AS (PARTITION BY id ORDER BY lsn, log_offset)
)
SELECT log_offset, id, lsn, previous_lsn,
       CASE WHEN op IN ('u', 'd') AND NOT is_live THEN 'missing_create'
            WHEN op = 'c' AND is_live THEN 'missing_delete'
            WHEN op IN ('u', 'd') AND (old->>['name', 'email', 'updated_at'])
                 IS DISTINCT FROM (expected->>['name', 'email', 'updated_at']) THEN 'missing_update' END AS problem
FROM steps WHERE problem IS NOT NULL"""

LINKED_CUSTOMER_RECORDS = f"""
WITH RECURSIVE {CHANGE_CTES},
uses AS (
    SELECT DISTINCT id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
               AS address
    FROM images
),
links AS (SELECT DISTINCT a.id AS one, b.id AS other FROM uses a JOIN uses b USING (address)),
reach AS (
    SELECT id, id AS reached FROM uses
    UNION
    SELECT id, other FROM reach JOIN links ON one = reached
)
SELECT id, min(reached) AS person_id, count(*) AS record_count FROM reach GROUP BY 1"""

OUTBOX_EVENTS_FROM_CHANGES = f"""
WITH {CHANGE_CTES}
SELECT log_offset, sha256(to_json([upper(sha256(msg_value))])::VARCHAR)[:32] AS id, 'Customer' AS aggregatetype,
       i.id::VARCHAR AS aggregateid, CASE WHEN op = 'c' THEN 'CustomerCreated' ELSE 'CustomerUpdated' END AS type,
       CASE WHEN op = 'c'
            THEN json_object('id', i.id, 'name', name, 'email', email,
                             'created_at', strftime(created_at, '%Y-%m-%d %H:%M:%S.%f'))
            ELSE json_object('id', i.id, 'email', email, 'updated_at', strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'))
       END::VARCHAR AS payload,
       email, CASE WHEN op = 'c' THEN created_at ELSE updated_at END AS event_time
FROM images i JOIN texts USING (log_offset) WHERE weight = 1 AND op IN ('c', 'u')"""

OUTBOX_REPLAY_CUSTOMERS = f"""
WITH {CUSTOMER_EVENTS_CTE}
SELECT aggregateid,
       last(name ORDER BY created_at NULLS FIRST, type, id) FILTER (name IS NOT NULL) AS name,
       last(email ORDER BY created_at NULLS FIRST, type, id) FILTER (email IS NOT NULL) AS email,
       bool_or(type = 'CustomerCreated') AS has_creation, count(*) AS event_count,
       max(created_at)::TIMESTAMP AS last_event_at
FROM customer_events GROUP BY 1"""

CDC_OUTBOX_RECONCILIATION = f"""
WITH {CHANGE_CTES}, {CUSTOMER_EVENTS_CTE},
expected AS (
    SELECT id::VARCHAR AS aggregateid, CASE WHEN op = 'c' THEN 'CustomerCreated' ELSE 'CustomerUpdated' END AS type,
           coalesce(new->>'email', '') AS email, count(*) AS logged
    FROM changes WHERE op IN ('c', 'u') GROUP BY 1, 2, 3
),
actual AS (
    SELECT aggregateid, type, coalesce(email, '') AS email, count(*) AS sent FROM customer_events GROUP BY 1, 2, 3
)
SELECT aggregateid, type, email, coalesce(logged, 0) AS change_count, coalesce(sent, 0) AS event_count
FROM expected FULL JOIN actual USING (aggregateid, type, email) WHERE change_count <> event_count"""
