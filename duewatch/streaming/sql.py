"""DuckDB reference queries for each streaming job's output after it has consumed all its input. Times are in UTC."""

from duewatch.plans.accounts.sql import PERCENT_CHANGE_TEMPLATE, SAVINGS_REPORTS
from duewatch.plans.feature_store.sql import NIGHTLY_COLUMNS, ROLLING_COLUMNS, VIEW_CTES
from duewatch.plans.features.sql import (
    DAILY_FEATURE_SNAPSHOTS,
    LATE_TXN_FEATURE_REPAIR,
    NIGHTLY_FEATURES_BACKFILL,
    NIGHTLY_FEATURES_BETWEEN,
    TIMELINE_CTES,
)
from duewatch.plans.merchants.sql import MERCHANT_LOOKUP_UPSERT, UPDATE_CTES
from duewatch.plans.scoring.sql import SCORE_COLUMNS, TIER_ESCALATED
from duewatch.plans.signups.sql import CDC_CURRENT_CUSTOMERS, CHANGE_CTES
from duewatch.plans.text.sql import WORD_COUNT
from duewatch.plans.transactions.sql import FLAGGED, FLAGGED_FROM, MESSAGES, TXN_DECODE

STREAM_FEATURE_HISTORY = f"""
WITH {MESSAGES},
surviving AS (
    SELECT * FROM decoded
    QUALIFY row_number() OVER (PARTITION BY customer_id, epoch_us(txn_timestamp) // 1000 ORDER BY log_offset DESC) = 1
),
{FLAGGED_FROM.format(source="surviving")}, {TIMELINE_CTES}
SELECT * FROM timeline WHERE kind = 'arrival' OR timestamp_ms <= (SELECT max(ms) FROM flagged) - 60000"""

STREAM_FEATURE_ENGINEERING = f"""
SELECT * EXCLUDE (kind) FROM ({STREAM_FEATURE_HISTORY})
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY timestamp_ms DESC, kind = 'expiry' DESC) = 1"""

# Only valid when no message falls behind the watermark, e.g. when the table is read in a single micro-batch.
STREAM_FINAL_VECTORS = f"""
SELECT * FROM ({STREAM_FEATURE_HISTORY}) QUALIFY timestamp_ms < max(timestamp_ms) OVER () - 60000"""

STREAM_SAVINGS_FEATURE = f"""
WITH {SAVINGS_REPORTS},
owned AS (SELECT *, max(ms) OVER (PARTITION BY customer_id) AS newest FROM reports WHERE customer_id IS NOT NULL),
per_account AS (
    SELECT customer_id, newest, arg_max(balance, (ms, log_offset)) AS balance,
           arg_max(balance, (ms, log_offset)) FILTER (ms <= newest - 604800000) AS earlier
    FROM owned GROUP BY customer_id, newest, account_id
),
totals AS (
    SELECT customer_id, newest AS timestamp_ms, sum(balance)::DECIMAL(25, 2) AS savings_balance,
           sum(earlier)::DECIMAL(25, 2) AS previous_balance
    FROM per_account GROUP BY 1, 2
)
SELECT *, {PERCENT_CHANGE_TEMPLATE.format(balance="savings_balance")} FROM totals"""

STREAM_RISK_ALERTS = f"""
WITH {FLAGGED}, {TIMELINE_CTES},
features AS (
    SELECT timeline.*, greatest(0, day(make_timestamp(timestamp_ms * 1000)) - expected_salary_day) AS salary_delay_days
    FROM timeline LEFT JOIN bank_customers USING (customer_id) WHERE kind = 'arrival'
)
SELECT customer_id, timestamp_ms, risk_probability, risk_tier,
       lag(risk_tier, 1, 'stable') OVER (PARTITION BY customer_id ORDER BY timestamp_ms) AS previous_tier
FROM (SELECT customer_id, timestamp_ms, {SCORE_COLUMNS} FROM features)
QUALIFY {TIER_ESCALATED}"""

STREAM_TXN_INGEST = f"""
WITH {MESSAGES},
winners AS (
    SELECT *, first_value(received_at) OVER (PARTITION BY txn_id ORDER BY log_offset) AS first_received
    FROM parsed
    WHERE txn_id IS NOT NULL AND txn_type IS NOT NULL AND direction IS NOT NULL
      AND amount IS NOT NULL AND txn_timestamp IS NOT NULL
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM bank_customers))
      AND (account_id IS NULL OR account_id IN (SELECT account_id FROM bank_accounts))
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY log_offset DESC) = 1
)
SELECT txn_id, customer_id, account_id, txn_type, amount, direction, status, txn_timestamp::TIMESTAMP AS txn_timestamp,
       created_at::TIMESTAMP AS created_at, NULL::BIGINT AS log_offset
FROM bank_transactions ANTI JOIN winners USING (txn_id)
UNION ALL
SELECT w.txn_id, w.customer_id, w.account_id, w.txn_type, w.amount, w.direction, w.status, w.txn_timestamp,
       CASE WHEN b.txn_id IS NULL THEN first_received ELSE b.created_at END::TIMESTAMP, log_offset
FROM winners w LEFT JOIN bank_transactions b ON b.txn_id = w.txn_id"""

STREAM_ENRICH_LIVE_LOOKUP = f"""
WITH {UPDATE_CTES}, {FLAGGED}
SELECT txn_id, merchant_category_code, txn_timestamp::TIMESTAMP AS txn_timestamp,
       coalesce(risk_score, merchant_risk_score) AS merchant_risk_score,
       coalesce(risk_category, merchant_risk_category) AS merchant_risk_category, update_seq
FROM flagged f LEFT JOIN usable ON mcc = merchant_category_code AND received_at <= f.txn_timestamp
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY update_seq DESC) = 1"""

STREAM_ACCOUNT_BALANCES = """
WITH winners AS (
    SELECT * FROM account_updates WHERE account_id IS NOT NULL AND balance IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, log_offset DESC) = 1
)
SELECT account_id, a.customer_id, a.account_type, a.currency, coalesce(w.balance, a.balance) AS balance,
       coalesce(w.updated_at, a.updated_at)::TIMESTAMP AS updated_at, log_offset
FROM bank_accounts a LEFT JOIN winners w USING (account_id)
UNION ALL
SELECT account_id, customer_id, account_type, currency, balance, updated_at::TIMESTAMP, log_offset
FROM winners ANTI JOIN bank_accounts USING (account_id)"""

STREAM_CDC_WINDOW_COUNTS = f"""
WITH {CHANGE_CTES},
timed AS (
    SELECT weight, time_bucket(INTERVAL 30 SECOND, created_at) AS window_start,
           max(created_at) OVER (ORDER BY log_offset RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM images WHERE created_at IS NOT NULL
)
SELECT window_start, sum(weight)::BIGINT AS customers_created
FROM timed WHERE clock IS NULL OR window_start + INTERVAL 30 SECOND > clock - INTERVAL 5 SECOND
GROUP BY 1 HAVING customers_created <> 0"""

STREAM_CUSTOMERS_PER_MINUTE = """
SELECT epoch_ms(date_trunc('minute', received_at)) AS window_start, count(*) AS customer_count
FROM (SELECT received_at, TRY_CAST(msg_value AS JSON) AS doc FROM customer_cdc_messages)
WHERE (doc->>'op') = 'c' AND json_type(doc, '$.after') = 'OBJECT'
GROUP BY 1"""

STREAM_CDC_CUSTOMER_TABLE = CDC_CURRENT_CUSTOMERS

STREAM_WORD_COUNT = WORD_COUNT

STREAM_OUTBOX_ROUTING = """
SELECT id, 'outbox.event.' || aggregatetype AS topic, aggregateid AS msg_key, type, payload,
       created_at::TIMESTAMP AS created_at, TRY_CAST(doc->>'$.id' AS BIGINT) AS payload_id,
       doc->>'$.name' AS name, doc->>'$.email' AS email
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM outbox)"""

LIVE_STORE_SERVING = f"""
WITH maintained AS ({MERCHANT_LOOKUP_UPSERT}),
vectors AS ({STREAM_FEATURE_ENGINEERING.replace("JOIN merchant_risk_scores", "JOIN maintained")}),
savings AS ({STREAM_SAVINGS_FEATURE}),
last_night AS ({NIGHTLY_FEATURES_BETWEEN.format(first="TIMESTAMP '2024-04-22'", last="TIMESTAMP '2024-04-22'")}),
wanted AS (SELECT customer_id FROM bank_customers UNION SELECT msg_key FROM txn_messages WHERE msg_key IS NOT NULL)
SELECT customer_id, {SCORE_COLUMNS}, {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS}
FROM wanted LEFT JOIN vectors USING (customer_id) LEFT JOIN savings USING (customer_id)
LEFT JOIN last_night USING (customer_id)"""

SHARED_FEATURE_HISTORY = f"""
WITH {VIEW_CTES},
rolling_history AS (
    FROM (
        SELECT *, 'stored' AS writer, 0 AS turn FROM rolling
        UNION ALL BY NAME SELECT *, 'snapshot' AS writer, 1 AS turn FROM ({DAILY_FEATURE_SNAPSHOTS})
        UNION ALL BY NAME SELECT *, epoch_ms(timestamp_ms) AS feature_timestamp, 'repair' AS writer, 2 AS turn
        FROM ({LATE_TXN_FEATURE_REPAIR})
        UNION ALL BY NAME SELECT *, epoch_ms(timestamp_ms) AS feature_timestamp, 'stream' AS writer,
                                 3 + (kind = 'expiry')::INT AS turn
        FROM ({STREAM_FEATURE_HISTORY})
    ) QUALIFY turn = max(turn) OVER (PARTITION BY customer_id, feature_timestamp)
),
nightly_history AS (
    FROM (
        SELECT *, 'stored' AS writer, 0 AS turn FROM nightly
        UNION ALL BY NAME SELECT *, 'nightly' AS writer, 1 AS turn FROM ({NIGHTLY_FEATURES_BACKFILL})
    ) QUALIFY turn = max(turn) OVER (PARTITION BY customer_id, feature_timestamp)
),
probes AS (
    SELECT customer_id, txn_timestamp::TIMESTAMP AS txn_timestamp FROM bank_transactions WHERE customer_id IS NOT NULL
    UNION SELECT customer_id, txn_timestamp FROM ({TXN_DECODE})
),
r AS (
    SELECT txn_timestamp, h.* FROM probes p
    ASOF JOIN rolling_history h ON h.customer_id = p.customer_id AND feature_timestamp <= txn_timestamp
    WHERE feature_timestamp >= txn_timestamp - INTERVAL 7 DAY
),
n AS (
    SELECT txn_timestamp, h.* FROM probes p
    ASOF JOIN nightly_history h ON h.customer_id = p.customer_id AND feature_timestamp <= txn_timestamp
    WHERE feature_timestamp >= txn_timestamp - INTERVAL 30 DAY
)
SELECT customer_id, txn_timestamp, r.feature_timestamp AS transaction_features_at,
       r.writer AS transaction_features_writer, n.feature_timestamp AS batch_features_at,
       n.writer AS batch_features_writer, {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS}
FROM probes LEFT JOIN r USING (customer_id, txn_timestamp) LEFT JOIN n USING (customer_id, txn_timestamp)"""
