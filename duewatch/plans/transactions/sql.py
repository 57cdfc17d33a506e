"""DuckDB SQL equivalents of the transaction jobs, run against the input tables in UTC."""

# CTEs: all messages parsed into typed fields, and the valid subset used for features.
MESSAGES = r"""
documents_of_messages AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN
                  CASE WHEN json_type(msg_value) = 'OBJECT' THEN msg_value::JSON END END AS doc
    FROM txn_messages
),
parsed AS (
    SELECT log_offset, msg_key, msg_value, received_at, doc IS NOT NULL AS well_formed,
           doc->>'txn_id' AS txn_id, doc->>'customer_id' AS customer_id, doc->>'account_id' AS account_id,
           doc->>'txn_type' AS txn_type, TRY_CAST(doc->>'amount' AS DECIMAL(15, 2)) AS amount,
           doc->>'currency' AS currency, doc->>'merchant_id' AS merchant_id,
           doc->>'merchant_category_code' AS merchant_category_code, doc->>'merchant_name' AS merchant_name,
           doc->>'direction' AS direction, doc->>'status' AS status, doc->>'channel' AS channel,
           doc->>'description' AS description,
           CASE WHEN json_type(doc, '$.txn_timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN make_timestamp(floor(1000000 * TRY_CAST(
                    regexp_extract(msg_value, '"txn_timestamp"\s*:\s*([-+.0-9eE]+)', 1) AS DECIMAL(24, 9)))::BIGINT)
                WHEN regexp_matches(doc->>'txn_timestamp', '^\d{4}-\d\d-\d\dT.*(Z|[+-]\d\d:?\d\d)$')
                THEN TRY_CAST(doc->>'txn_timestamp' AS TIMESTAMPTZ)::TIMESTAMP END AS txn_timestamp
    FROM documents_of_messages
),
decoded AS (
    SELECT * FROM parsed WHERE customer_id IS NOT NULL AND amount IS NOT NULL AND txn_timestamp IS NOT NULL
)"""

# CTE: the rows of {source} enriched with merchant risk and behaviour flags.
FLAGGED_FROM = """
flagged AS (
    SELECT t.*, epoch_us(txn_timestamp) // 1000 AS ms,
           coalesce(risk_score, 0.50)::DECIMAL(3, 2) AS merchant_risk_score,
           coalesce(risk_category, 'medium') AS merchant_risk_category,
           coalesce(direction = 'debit' AND status = 'success', false) AS is_settled,
           coalesce(is_settled AND merchant_category_code IN ('5691', '5732', '7011', '5812', '5944', '5945', '7832'),
                    false) AS is_discretionary,
           coalesce(is_settled AND (txn_type = 'ATM' OR merchant_category_code = '6011'), false) AS is_atm,
           coalesce(is_settled AND (merchant_category_code IN ('6051', '6012') OR risk_category = 'critical'),
                    false) AS is_lending,
           coalesce(txn_type = 'auto_debit' AND status = 'failed', false) AS is_failed_autodebit
    FROM {source} t LEFT JOIN merchant_risk_scores ON mcc = merchant_category_code
)"""
FLAGGED = FLAGGED_FROM.format(source="bank_transactions")

TXN_DECODE = f"""
WITH {MESSAGES}
SELECT * EXCLUDE (msg_key, msg_value, received_at, well_formed) FROM decoded"""

TXN_REJECTS = f"""
WITH {MESSAGES}
SELECT log_offset,
       CASE WHEN coalesce(trim(msg_value, ' '), '') = '' THEN 'empty'
            WHEN NOT well_formed THEN 'malformed'
            WHEN customer_id IS NULL THEN 'no_customer'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN txn_timestamp IS NULL THEN 'bad_timestamp' END AS reason,
       msg_key, msg_value, received_at::TIMESTAMP AS received_at
FROM parsed WHERE reason IS NOT NULL"""

TXN_ENCODE_MESSAGES = """
SELECT txn_id, 'transactions' AS topic, customer_id AS msg_key,
       (to_json(struct_pack(txn_id, customer_id, account_id, txn_type))::VARCHAR)[:-2]
       || ',"amount":' || amount || ','
       || (to_json(struct_pack(currency, merchant_id, merchant_category_code, merchant_name,
                               direction, status, channel, description))::VARCHAR)[2:-2]
       || ',"txn_timestamp":' || (epoch_us(txn_timestamp) * 0.000001)::DECIMAL(24, 9) || '}' AS msg_value
FROM bank_transactions"""

TXN_ENRICH_AND_CLASSIFY = f"""
WITH {FLAGGED}
SELECT txn_id, customer_id, txn_timestamp::TIMESTAMP AS txn_timestamp, amount, merchant_category_code,
       merchant_risk_score, merchant_risk_category,
       is_settled, is_discretionary, is_atm, is_lending, is_failed_autodebit
FROM flagged"""

TXN_COLLAPSE_SAME_MS = """
SELECT customer_id, epoch_us(txn_timestamp) // 1000 AS timestamp_ms, txn_id, amount,
       count(*) OVER (PARTITION BY customer_id, timestamp_ms) - 1 AS dropped_count
FROM bank_transactions WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id, timestamp_ms
                           ORDER BY created_at DESC NULLS LAST, txn_timestamp DESC, txn_id DESC) = 1"""

SOURCE_TABLE_COUNTS = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT t.customer_id) AS customer_count,
       count(*) - count(t.customer_id) AS null_customer_rows,
       count(DISTINCT t.customer_id) FILTER (c.customer_id IS NULL) AS unknown_customers
FROM {table} t LEFT JOIN bank_customers c ON c.customer_id = t.customer_id"""
    for table in (
        "bank_customers",
        "bank_accounts",
        "bank_transactions",
        "account_updates",
        "customer_features_offline",
        "risk_scores",
        "interventions",
    )
)

TXN_INTEGRITY_AUDIT = """
WITH checked AS (
    SELECT txn_id, t.customer_id,
           c.customer_id IS NULL AS no_customer, a.account_id IS NULL AS no_account,
           a.customer_id <> t.customer_id AS owner_mismatch, direction NOT IN ('debit', 'credit') AS bad_direction,
           status IS NULL AS no_status, amount <= 0 AS non_positive_amount,
           txn_id > min(txn_id) OVER (PARTITION BY t.customer_id, t.account_id, merchant_id, direction, amount,
                                                   txn_timestamp) AS double_posting
    FROM bank_transactions t
    LEFT JOIN bank_customers c ON c.customer_id = t.customer_id
    LEFT JOIN bank_accounts a ON a.account_id = t.account_id
)
SELECT txn_id, rule_name, customer_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (txn_id, customer_id)) INTO NAME rule_name VALUE broken)
WHERE broken"""

TOPIC_TABLE_RECONCILIATION = f"""
WITH {MESSAGES},
topic AS (
    SELECT * FROM decoded WHERE txn_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY log_offset DESC) = 1
)
SELECT coalesce(b.txn_timestamp::TIMESTAMP, m.txn_timestamp)::DATE AS txn_date,
       CASE WHEN b.txn_id IS NULL THEN 'only_topic' WHEN m.txn_id IS NULL THEN 'only_table'
            WHEN b.customer_id = m.customer_id AND b.amount = m.amount AND b.status IS NOT DISTINCT FROM m.status
                 AND b.txn_timestamp::TIMESTAMP = m.txn_timestamp THEN 'same' ELSE 'differs' END AS verdict,
       count(*) AS txn_count, coalesce(sum(b.amount), 0)::DECIMAL(25, 2) AS table_amount,
       coalesce(sum(m.amount), 0)::DECIMAL(25, 2) AS topic_amount
FROM bank_transactions b FULL JOIN topic m ON m.txn_id = b.txn_id
GROUP BY 1, 2"""

TXN_LATENESS_PROFILE = f"""
WITH {MESSAGES},
lags AS (
    SELECT received_at::DATE AS received_date, epoch_us(txn_timestamp) // 1000 AS ms,
           greatest(0, max(ms) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ms) AS lag
    FROM decoded
)
SELECT received_date, count(*) AS message_count, count(*) FILTER (lag > 5000) AS over_5s,
       count(*) FILTER (lag > 60000) AS over_60s, count(*) FILTER (lag > 3600000) AS over_1h,
       count(*) FILTER (lag > 604800000) AS over_7d, max(lag) AS max_lag_ms
FROM lags GROUP BY 1"""
