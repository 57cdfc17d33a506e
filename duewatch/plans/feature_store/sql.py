"""DuckDB reference queries that compute the feature store jobs' results from the input tables, in UTC."""

from duewatch.plans.accounts.sql import (
    MISSED_PAYMENT_AFTER,
    PERCENT_CHANGE_TEMPLATE,
    SAVINGS_REPORTS,
)
from duewatch.plans.features.sql import (
    NIGHTLY_BATCH_FEATURES,
    NIGHTLY_FEATURES_BETWEEN,
    VECTOR_AGGREGATES,
    ROLLING_WINDOW_JOIN,
)
from duewatch.plans.transactions.sql import FLAGGED

ROLLING_COLUMNS = """discretionary_spend_7d, atm_withdrawals_count_7d, lending_app_txn_count_7d, weighted_lending_risk_7d,
    savings_balance_pct_change_7d, failed_autodebits_count_7d, total_txn_count_7d, avg_txn_amount_7d"""
NIGHTLY_COLUMNS = (
    "salary_delay_days, utility_payment_avg_delay_days, discretionary_spend_trend"
)
SERVING_COLUMNS = """discretionary_spend_7d, atm_withdrawals_count_7d, lending_app_txn_count_7d, weighted_lending_risk_7d,
    failed_autodebits_count_7d, salary_delay_days, utility_payment_avg_delay_days"""

# CTEs for each view's history and the union of both.
VIEW_CTES = f"""
rolling AS (
    SELECT customer_id, feature_timestamp::TIMESTAMP AS feature_timestamp, {ROLLING_COLUMNS}
    FROM customer_features_offline WHERE coalesce({ROLLING_COLUMNS}) IS NOT NULL
),
nightly AS (
    SELECT customer_id, feature_timestamp::TIMESTAMP AS feature_timestamp, {NIGHTLY_COLUMNS}
    FROM customer_features_offline WHERE coalesce({NIGHTLY_COLUMNS}) IS NOT NULL
),
both_views AS (
    SELECT 'transaction_features' AS feature_view, INTERVAL 7 DAY AS ttl, * FROM rolling
    UNION ALL BY NAME
    SELECT 'batch_features' AS feature_view, INTERVAL 30 DAY AS ttl, * FROM nightly
)"""

# Join each row p to the rolling (r) and nightly (n) rows that are valid at p.time.
POINT_IN_TIME_JOINS = """
LEFT JOIN (SELECT *, lead(feature_timestamp, 1, 'infinity') OVER (PARTITION BY customer_id ORDER BY feature_timestamp)
                     AS replaced FROM rolling) r
  ON r.customer_id = p.customer_id AND p.time < r.replaced
 AND p.time BETWEEN r.feature_timestamp AND r.feature_timestamp + INTERVAL 7 DAY
LEFT JOIN (SELECT *, lead(feature_timestamp, 1, 'infinity') OVER (PARTITION BY customer_id ORDER BY feature_timestamp)
                     AS replaced FROM nightly) n
  ON n.customer_id = p.customer_id AND p.time < n.replaced
 AND p.time BETWEEN n.feature_timestamp AND n.feature_timestamp + INTERVAL 30 DAY"""

LATEST_FEATURE_JOINS = """
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM rolling ORDER BY feature_timestamp DESC) USING (customer_id)
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM nightly ORDER BY feature_timestamp DESC) USING (customer_id)"""

ONLINE_FEATURE_LOOKUP = f"""
WITH {VIEW_CTES}
SELECT customer_id, {SERVING_COLUMNS}
FROM (SELECT DISTINCT msg_key AS customer_id FROM txn_messages WHERE msg_key IS NOT NULL) {LATEST_FEATURE_JOINS}"""

FEATURE_SERVICE_VECTORS = f"""
WITH {VIEW_CTES}
SELECT p.customer_id, r.feature_timestamp AS transaction_features_at, n.feature_timestamp AS batch_features_at,
       {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS}
FROM (SELECT customer_id, TIMESTAMP '2024-03-15' AS time FROM bank_customers) p {POINT_IN_TIME_JOINS}"""

POINT_IN_TIME_FEATURES = f"""
WITH {VIEW_CTES}
SELECT txn_id, p.customer_id, p.time AS txn_timestamp, r.feature_timestamp AS transaction_features_at,
       n.feature_timestamp AS batch_features_at, {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS}
FROM (SELECT txn_id, customer_id, txn_timestamp::TIMESTAMP AS time FROM bank_transactions) p {POINT_IN_TIME_JOINS}"""

LABELLED_FEATURE_HISTORY = f"""
WITH {VIEW_CTES},
mondays AS (
    SELECT customer_id, unnest(generate_series(TIMESTAMP '2024-01-08', TIMESTAMP '2024-03-11', INTERVAL 7 DAY)) AS time
    FROM bank_customers
)
SELECT p.customer_id, p.time AS observed_at, {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS},
       {MISSED_PAYMENT_AFTER.format(time="p.time")} AS missed_payment
FROM mondays p {POINT_IN_TIME_JOINS}"""

MATERIALIZE_INCREMENTAL = f"""
WITH {VIEW_CTES}
SELECT DISTINCT ON (feature_view, customer_id) feature_view, customer_id, feature_timestamp,
       CASE WHEN feature_timestamp <= '2024-03-01' THEN TIMESTAMP '2024-03-01'
            WHEN feature_timestamp <= '2024-03-08' THEN TIMESTAMP '2024-03-08'
            ELSE TIMESTAMP '2024-03-15' END AS run_end,
       {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS}
FROM both_views WHERE feature_timestamp BETWEEN TIMESTAMP '2024-03-01' - ttl AND TIMESTAMP '2024-03-15'
ORDER BY feature_timestamp DESC"""

NIGHTLY_REFRESH = f"""
WITH {VIEW_CTES}
SELECT * FROM ({NIGHTLY_BATCH_FEATURES})
UNION ALL
(SELECT DISTINCT ON (customer_id) * FROM nightly ANTI JOIN bank_customers USING (customer_id)
 WHERE feature_timestamp BETWEEN TIMESTAMP '2024-03-15' - INTERVAL 30 DAY AND TIMESTAMP '2024-03-15'
 ORDER BY feature_timestamp DESC)"""

FEATURE_KEY_VALUE_EXPORT = f"""
WITH {VIEW_CTES},
records AS (
    SELECT DISTINCT ON (customer_id) 'customer_features:' || customer_id AS store_key, customer_id,
           (epoch_us(feature_timestamp) // 1000)::VARCHAR AS timestamp_ms,
           coalesce(COLUMNS('^[^s].*_7d$'), 0)::VARCHAR
    FROM rolling ORDER BY feature_timestamp DESC
)
SELECT * FROM (UNPIVOT records ON COLUMNS(* EXCLUDE (store_key)) INTO NAME field_name VALUE field_value)"""

FEATURE_HISTORY_COMPACTION = f"""
WITH {VIEW_CTES},
grouped AS (
    SELECT *, CASE WHEN feature_timestamp >= TIMESTAMP '2024-03-15' - ttl THEN feature_timestamp
                   ELSE date_trunc('week', feature_timestamp) END AS period
    FROM both_views
)
SELECT feature_view, customer_id, feature_timestamp, count(*) OVER rivals - 1 AS replaced_rows, {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS}
FROM grouped WINDOW rivals AS (PARTITION BY feature_view, customer_id, period)
QUALIFY feature_timestamp = max(feature_timestamp) OVER rivals"""

FEATURE_STORE_REBUILD = f"""
WITH {FLAGGED}, {SAVINGS_REPORTS},
all_nights AS ({
    NIGHTLY_FEATURES_BETWEEN.format(
        first="(SELECT min(txn_timestamp)::DATE::TIMESTAMP FROM bank_transactions)",
        last="(SELECT max(txn_timestamp)::DATE + INTERVAL 1 DAY FROM bank_transactions)",
    )
}),
silences AS (
    SELECT txn_day, lead(txn_day) OVER (ORDER BY txn_day) AS next_day
    FROM (SELECT DISTINCT txn_timestamp::DATE AS txn_day FROM bank_transactions) QUALIFY next_day - txn_day > 30
),
night_rows AS (FROM all_nights ANTI JOIN silences ON feature_timestamp > txn_day + 1 AND feature_timestamp < next_day),
points AS (SELECT customer_id, feature_timestamp, epoch_ms(feature_timestamp) AS ms FROM night_rows),
vectors AS (SELECT p.customer_id, feature_timestamp, {VECTOR_AGGREGATES} FROM points p {ROLLING_WINDOW_JOIN} GROUP BY 1, 2),
per_account AS (
    SELECT p.customer_id, feature_timestamp, arg_max(balance, (r.ms, log_offset)) AS balance,
           arg_max(balance, (r.ms, log_offset)) FILTER (r.ms <= p.ms - 604800000) AS previous_balance
    FROM points p JOIN reports r ON r.customer_id = p.customer_id AND r.ms <= p.ms
    GROUP BY p.customer_id, feature_timestamp, account_id
),
totals AS (
    SELECT customer_id, feature_timestamp, sum(balance) AS balance, sum(previous_balance) AS previous_balance
    FROM per_account GROUP BY 1, 2
),
savings AS (SELECT customer_id, feature_timestamp, {PERCENT_CHANGE_TEMPLATE.format(balance="balance")} FROM totals)
SELECT customer_id, feature_timestamp, {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS}
FROM night_rows JOIN vectors USING (customer_id, feature_timestamp)
LEFT JOIN savings USING (customer_id, feature_timestamp)"""

FEATURE_FRESHNESS = f"""
WITH {VIEW_CTES},
checks AS (
    SELECT *, unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)) AS checked_at
    FROM (VALUES ('transaction_features'), ('batch_features')) names(feature_view)
),
counted AS (
    SELECT c.feature_view, checked_at, count(DISTINCT customer_id) AS seen,
           count(DISTINCT customer_id) FILTER (feature_timestamp >= checked_at - ttl) AS fresh
    FROM checks c LEFT JOIN (FROM both_views SEMI JOIN bank_customers USING (customer_id)) v
      ON v.feature_view = c.feature_view AND feature_timestamp <= checked_at
    GROUP BY 1, 2
)
SELECT feature_view, checked_at, fresh AS fresh_customers, seen - fresh AS expired_customers,
       (SELECT count(*) FROM bank_customers) - seen AS missing_customers
FROM counted"""

FEATURE_DRIFT = f"""
WITH observed AS (
    UNPIVOT (SELECT date_trunc('month', feature_timestamp)::DATE AS month_start,
                    COLUMNS(* EXCLUDE (customer_id, feature_timestamp))::DOUBLE FROM customer_features_offline)
    ON {ROLLING_COLUMNS}, {NIGHTLY_COLUMNS} INTO NAME feature VALUE value
),
baseline AS (
    SELECT feature, list(value ORDER BY value) AS sorted FROM observed WHERE month_start = '2024-01-01' GROUP BY 1
),
bounds AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS edges FROM baseline
),
months AS (
    SELECT feature, month_start, count(*) AS value_count, any_value(len(edges) + 1)::INT AS bin_count,
           histogram(len([edge FOR edge IN edges IF edge < value])) AS counts
    FROM observed JOIN bounds USING (feature) GROUP BY 1, 2
),
shares AS (
    SELECT *, (coalesce(counts[bin], 0) + 0.5::DOUBLE) / (value_count + 0.5 * bin_count) AS share
    FROM (SELECT *, unnest(range(bin_count)) AS bin FROM months)
)
SELECT feature, m.month_start, m.value_count, m.bin_count, sum((m.share - b.share) * ln(m.share / b.share)) AS psi
FROM shares m JOIN shares b USING (feature, bin)
WHERE b.month_start = '2024-01-01' AND m.month_start <> b.month_start
GROUP BY 1, 2, 3, 4"""

IMPORT_OFFLINE_HISTORY = f"""
WITH {VIEW_CTES} SELECT feature_view, 'stored' AS writer, count(*) AS row_count FROM both_views GROUP BY 1"""
