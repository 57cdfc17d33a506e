"""DuckDB reference queries for the feature jobs, run over the input tables in UTC.

Windows favour clarity over speed: each timestamp is range-joined to the transactions in its window.
"""

from duewatch.plans.transactions.sql import FLAGGED

# The seven rolling features as aggregates over rows of `flagged`, aliased f.
VECTOR_AGGREGATES = """
    coalesce(sum(f.amount) FILTER (is_discretionary), 0)::DECIMAL(25, 2) AS discretionary_spend_7d,
    count(*) FILTER (is_atm) AS atm_withdrawals_count_7d,
    count(*) FILTER (is_lending) AS lending_app_txn_count_7d,
    coalesce(sum(merchant_risk_score) FILTER (is_lending), 0)::DECIMAL(15, 2) AS weighted_lending_risk_7d,
    count(*) FILTER (is_failed_autodebit) AS failed_autodebits_count_7d,
    count(f.amount) AS total_txn_count_7d,
    coalesce(sign(sum(f.amount)) * ((abs(sum(f.amount) * 200)::HUGEINT + count(f.amount))
             // (2 * count(f.amount)))::BIGINT * 0.01, 0)::DECIMAL(15, 2) AS avg_txn_amount_7d"""

# Range-joins each row of p (a customer and a timestamp in milliseconds) to the transactions in its window.
ROLLING_WINDOW_JOIN = "LEFT JOIN flagged f ON f.customer_id = p.customer_id AND f.ms BETWEEN p.ms - 604800000 AND p.ms"

TIMELINE_CTES = f"""
instants AS (SELECT DISTINCT customer_id, ms FROM flagged WHERE customer_id IS NOT NULL),
moments AS (
    SELECT *, 'arrival' AS kind FROM instants UNION ALL SELECT customer_id, ms + 604800000, 'expiry' FROM instants
),
timeline AS (
    SELECT p.customer_id, p.ms AS timestamp_ms, kind, {VECTOR_AGGREGATES}
    FROM moments p {ROLLING_WINDOW_JOIN} AND (kind = 'arrival' OR f.ms > p.ms - 604800000)
    GROUP BY 1, 2, 3
)"""

FEATURES_AS_OF = f"""
WITH {FLAGGED}
SELECT p.customer_id, p.ms AS timestamp_ms, {VECTOR_AGGREGATES}
FROM (SELECT customer_id, epoch_ms(TIMESTAMP '2024-03-15') AS ms FROM bank_customers) p {ROLLING_WINDOW_JOIN}
GROUP BY 1, 2"""

ROLLING_FEATURES_BACKFILL = f"""
WITH {FLAGGED}
SELECT p.txn_id, p.customer_id, p.ms AS timestamp_ms, {VECTOR_AGGREGATES}
FROM (SELECT txn_id, customer_id, ms FROM flagged WHERE customer_id IS NOT NULL) p {ROLLING_WINDOW_JOIN}
GROUP BY 1, 2, 3"""

FEATURE_TIMELINE = f"WITH {FLAGGED}, {TIMELINE_CTES} SELECT * FROM timeline"

DAILY_FEATURE_SNAPSHOTS = f"""
WITH {FLAGGED},
midnights AS (
    SELECT DISTINCT customer_id, (ms // 86400000 + unnest(range(9))) * 86400000 AS ms
    FROM flagged WHERE customer_id IS NOT NULL
)
SELECT p.customer_id, make_timestamp(p.ms * 1000) AS feature_timestamp, {VECTOR_AGGREGATES}
FROM midnights p {ROLLING_WINDOW_JOIN}
GROUP BY 1, 2 HAVING total_txn_count_7d > 0"""

STORED_FEATURE_AUDIT = f"""
WITH {FLAGGED},
stored AS (
    SELECT *, epoch_us(feature_timestamp) // 1000 AS ms FROM customer_features_offline
    WHERE concat(*COLUMNS('_7d$')) <> ''
),
recomputed AS (SELECT p.customer_id, feature_timestamp, {VECTOR_AGGREGATES} FROM stored p {ROLLING_WINDOW_JOIN} GROUP BY 1, 2)
SELECT r.* REPLACE (r.feature_timestamp::TIMESTAMP AS feature_timestamp),
       (r.discretionary_spend_7d IS DISTINCT FROM s.discretionary_spend_7d)::INT
       + (r.atm_withdrawals_count_7d IS DISTINCT FROM s.atm_withdrawals_count_7d)::INT
       + (r.lending_app_txn_count_7d IS DISTINCT FROM s.lending_app_txn_count_7d)::INT
       + (r.weighted_lending_risk_7d IS DISTINCT FROM s.weighted_lending_risk_7d)::INT
       + (r.failed_autodebits_count_7d IS DISTINCT FROM s.failed_autodebits_count_7d)::INT
       + (r.total_txn_count_7d IS DISTINCT FROM s.total_txn_count_7d)::INT
       + (r.avg_txn_amount_7d IS DISTINCT FROM s.avg_txn_amount_7d)::INT AS mismatches
FROM recomputed r JOIN stored s ON s.customer_id = r.customer_id AND s.feature_timestamp = r.feature_timestamp"""

LATE_TXN_FEATURE_REPAIR = f"""
WITH {FLAGGED}
SELECT p.customer_id, p.ms AS timestamp_ms,
       count(*) FILTER (epoch_us(created_at) - epoch_us(txn_timestamp) > 60000000) AS late_txn_count, {VECTOR_AGGREGATES}
FROM (SELECT DISTINCT customer_id, ms FROM flagged) p {ROLLING_WINDOW_JOIN}
GROUP BY 1, 2 HAVING late_txn_count > 0"""

# The three nightly features for every midnight from {first} to {last}.
NIGHTLY_FEATURES_BETWEEN = f"""
WITH {FLAGGED},
nights AS (
    SELECT customer_id, expected_salary_day, unnest(generate_series({{first}}, {{last}}, INTERVAL 1 DAY)) AS night
    FROM bank_customers
),
seen AS (
    SELECT customer_id, night, txn_timestamp::TIMESTAMP AS paid_at, amount, merchant_category_code, is_discretionary
    FROM nights JOIN flagged USING (customer_id)
    WHERE is_settled AND (is_discretionary OR merchant_category_code = '4900') AND txn_timestamp::TIMESTAMP <= night
),
bills AS (
    SELECT customer_id, night, greatest(0, day(min(paid_at)) - 5) AS delay
    FROM seen WHERE merchant_category_code = '4900' GROUP BY customer_id, night, date_trunc('month', paid_at)
),
delays AS (
    SELECT customer_id, night, (20 * sum(delay) + count(*)) // (2 * count(*)) AS tenths FROM bills GROUP BY 1, 2
),
spending AS (
    SELECT customer_id, night,
           coalesce(sum(amount * 100) FILTER (paid_at > night - INTERVAL 7 DAY), 0)::HUGEINT AS recent,
           nullif(sum(amount * 100) FILTER (paid_at <= night - INTERVAL 7 DAY), 0)::HUGEINT AS earlier
    FROM seen WHERE is_discretionary AND paid_at > night - INTERVAL 14 DAY GROUP BY 1, 2
)
SELECT customer_id, night AS feature_timestamp,
       CASE WHEN day(night) < expected_salary_day THEN 0 ELSE day(night) - expected_salary_day END::INT
           AS salary_delay_days,
       (tenths::BIGINT * 0.1)::DECIMAL(5, 1) AS utility_payment_avg_delay_days,
       (sign(recent) * sign(earlier) * ((200 * abs(recent) + abs(earlier)) // (2 * abs(earlier)))
        * 0.01)::DECIMAL(25, 2) AS discretionary_spend_trend
FROM nights LEFT JOIN delays USING (customer_id, night) LEFT JOIN spending USING (customer_id, night)"""

NIGHTLY_BATCH_FEATURES = NIGHTLY_FEATURES_BETWEEN.format(
    first="TIMESTAMP '2024-03-15'", last="TIMESTAMP '2024-03-15'"
)

NIGHTLY_FEATURES_BACKFILL = NIGHTLY_FEATURES_BETWEEN.format(
    first="TIMESTAMP '2024-03-01'", last="TIMESTAMP '2024-03-31'"
)
