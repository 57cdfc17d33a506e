"""Reference DuckDB SQL queries for the scoring jobs, run against the input tables in UTC."""

from duewatch.plans.accounts.sql import MISSED_PAYMENT_AFTER
from duewatch.plans.feature_store.sql import (
    LATEST_FEATURE_JOINS,
    SERVING_COLUMNS,
    POINT_IN_TIME_JOINS,
    VIEW_CTES,
)
from duewatch.plans.features.sql import FEATURES_AS_OF

SCORE_COLUMNS = """
    greatest(0, least(1, 0.10::DOUBLE
        + 0.15::DOUBLE * coalesce(weighted_lending_risk_7d, 0)::DOUBLE
        + 0.02::DOUBLE * coalesce(atm_withdrawals_count_7d, 0)
        + 0.20::DOUBLE * coalesce(failed_autodebits_count_7d, 0)
        + 0.05::DOUBLE * coalesce(salary_delay_days, 0))) AS risk_probability,
    floor(850 - 550 * risk_probability)::INT AS credit_score,
    CASE WHEN risk_probability >= 0.70::DOUBLE THEN 'critical' WHEN risk_probability >= 0.50 THEN 'watch'
         ELSE 'stable' END AS risk_tier"""

TIER_NAMES = "['stable', 'watch', 'critical']"
TIER_ESCALATED = f"list_position({TIER_NAMES}, risk_tier) > list_position({TIER_NAMES}, previous_tier)"

TIERED_SCORES_CTE = f"""
tiered AS (
    SELECT customer_id, score_timestamp::TIMESTAMP AS time, risk_tier, risk_probability
    FROM risk_scores WHERE risk_tier IN {TIER_NAMES}
)"""

HISTOGRAM_CTES = f"""
labelled AS (
    SELECT coalesce(model_version, 'unknown') AS model_version, risk_probability,
           ({MISSED_PAYMENT_AFTER.format(time="score_timestamp")})::INT AS missed
    FROM risk_scores p
    WHERE risk_probability IS NOT NULL
      AND score_timestamp + INTERVAL 14 DAY <= (SELECT max(txn_timestamp) FROM bank_transactions)
),
bins AS (
    SELECT model_version, risk_probability, count(*) AS score_count, sum(missed)::BIGINT AS missed_count
    FROM labelled GROUP BY 1, 2
)"""

SCORE_CUSTOMERS = f"WITH {VIEW_CTES} SELECT customer_id, {SCORE_COLUMNS}, {SERVING_COLUMNS} FROM bank_customers {LATEST_FEATURE_JOINS}"

RISK_SCORES_FROM_TRANSACTIONS = f"""
SELECT customer_id, {SCORE_COLUMNS}
FROM ({FEATURES_AS_OF})
JOIN (SELECT customer_id, greatest(0, 15 - expected_salary_day) AS salary_delay_days FROM bank_customers)
USING (customer_id)"""

SCORE_HISTORY_WITH_FACTORS = f"""
WITH {VIEW_CTES}
SELECT p.customer_id, p.time AS score_timestamp, {SCORE_COLUMNS},
       coalesce(array_to_string([term[2] FOR term IN list_sort([
           (-0.15 * weighted_lending_risk_7d::DECIMAL(15, 2), 'weighted_lending_risk_7d'),
           (-0.02 * atm_withdrawals_count_7d, 'atm_withdrawals_count_7d'),
           (-0.20 * failed_autodebits_count_7d, 'failed_autodebits_count_7d'),
           (-0.05 * salary_delay_days, 'salary_delay_days')]) IF term[1] <> 0][:3], ','), '') AS top_factors,
       'rule-1' AS model_version
FROM (SELECT customer_id, feature_timestamp::TIMESTAMP AS time FROM customer_features_offline) p {POINT_IN_TIME_JOINS}"""

DAILY_TIER_COUNTS = f"""
WITH {TIERED_SCORES_CTE},
days AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 DAY)) AS checked_at),
standing AS (
    SELECT * FROM days JOIN tiered ON time <= checked_at
    QUALIFY row_number() OVER (PARTITION BY checked_at, customer_id ORDER BY time DESC) = 1
)
SELECT checked_at, risk_tier, count(customer_id) AS customer_count, avg(risk_probability) AS mean_probability
FROM (SELECT *, unnest({TIER_NAMES}) AS risk_tier FROM days) LEFT JOIN standing USING (checked_at, risk_tier)
GROUP BY 1, 2"""

TIER_EPISODES = f"""
WITH {TIERED_SCORES_CTE},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY time)
              - row_number() OVER (PARTITION BY customer_id, risk_tier ORDER BY time) AS run
    FROM tiered
),
spells AS (
    SELECT customer_id, risk_tier, min(time) AS started_at, count(*) AS score_count,
           max(risk_probability) AS peak_probability
    FROM runs GROUP BY customer_id, risk_tier, run
)
SELECT customer_id, started_at, lead(started_at) OVER in_order AS ended_at, risk_tier,
       lead(risk_tier) OVER in_order AS next_tier, score_count, peak_probability
FROM spells WINDOW in_order AS (PARTITION BY customer_id ORDER BY started_at)"""

TIER_MIGRATION_MATRIX = f"""
WITH {TIERED_SCORES_CTE},
months AS (
    SELECT customer_id, date_trunc('month', time)::DATE AS month_start, arg_max(risk_tier, time) AS tier
    FROM tiered GROUP BY 1, 2
),
moves AS (
    SELECT a.month_start, a.tier AS from_tier, coalesce(b.tier, 'unscored') AS to_tier, count(*) AS customer_count
    FROM months a
    LEFT JOIN months b ON b.customer_id = a.customer_id AND b.month_start = a.month_start + INTERVAL 1 MONTH
    GROUP BY 1, 2, 3
)
SELECT *, customer_count / sum(customer_count) OVER (PARTITION BY month_start, from_tier) AS share FROM moves"""

TIER_FORECAST = f"""
WITH RECURSIVE {TIERED_SCORES_CTE},
weeks AS (
    SELECT customer_id, coalesce(region, 'unknown') AS region, date_trunc('week', time)::DATE AS monday,
           arg_max(risk_tier, time) AS tier
    FROM tiered LEFT JOIN bank_customers USING (customer_id) GROUP BY 1, 2, 3
),
states AS (SELECT DISTINCT region, unnest({TIER_NAMES}) AS tier FROM weeks),
moves AS (
    SELECT a.region, a.tier, b.tier AS target, count(*) / sum(count(*)) OVER (PARTITION BY a.region, a.tier) AS chance
    FROM weeks a JOIN weeks b ON b.customer_id = a.customer_id AND b.monday = a.monday + 7 GROUP BY 1, 2, 3
),
chances AS (
    SELECT * FROM moves
    UNION ALL
    SELECT region, tier, tier, ((region, tier) NOT IN (SELECT (region, tier) FROM moves))::DOUBLE FROM states
),
projected AS (
    SELECT region, 0 AS weeks_ahead, tier AS risk_tier, count(customer_id)::DOUBLE AS expected_customers
    FROM states LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM weeks ORDER BY monday DESC) USING (region, tier)
    GROUP BY 1, 2, 3
    UNION ALL
    SELECT p.region, weeks_ahead + 1, target, sum(expected_customers * chance)
    FROM projected p JOIN chances c ON c.region = p.region AND c.tier = p.risk_tier
    WHERE weeks_ahead < 12 GROUP BY 1, 2, 3
)
SELECT * FROM projected"""

RISK_BY_REGION_AND_PRODUCT = """
WITH probabilities AS (
    SELECT customer_id, arg_max(risk_probability, score_timestamp) AS probability
    FROM risk_scores WHERE risk_probability IS NOT NULL GROUP BY 1
),
offered AS (
    SELECT customer_id, TRY_CAST(product_holdings AS JSON) AS holdings, unnest(json_keys(holdings)) AS product
    FROM bank_customers
),
held AS (
    SELECT customer_id, product FROM offered WHERE TRY_CAST((holdings->product)::VARCHAR AS DOUBLE) > 0
    UNION
    SELECT customer_id, 'all' FROM bank_customers
)
SELECT coalesce(region, 'unknown') AS region, product, count(*) AS customer_count, count(probability) AS scored_count,
       count(*) FILTER (probability >= 0.70) AS critical_count, avg(probability) AS mean_probability
FROM bank_customers JOIN held USING (customer_id) LEFT JOIN probabilities USING (customer_id)
GROUP BY 1, 2"""

SCORE_FACTOR_SUMMARY = """
WITH elements AS (
    SELECT customer_id, score_timestamp, coalesce(model_version, 'unknown') AS model_version,
           unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM (SELECT *, json_extract(TRY_CAST(top_shap_factors AS JSON), '$[*]') AS items FROM risk_scores)
),
factors AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id, score_timestamp ORDER BY abs(value) DESC, position) AS place
    FROM (SELECT *, item->>'feature' AS feature, TRY_CAST((item->'value')::VARCHAR AS DOUBLE) AS value FROM elements)
    WHERE feature IS NOT NULL AND value IS NOT NULL
)
SELECT model_version, feature, count(*) AS mentions, count(*) FILTER (value > 0) AS raising_mentions,
       count(*) FILTER (place = 1) AS lead_count, avg(abs(value)) AS mean_abs_value
FROM factors GROUP BY 1, 2"""

CUSTOMER_RISK_PROFILE = """
SELECT customer_id, credit_bureau_score, coalesce(accounts, 0) AS account_count, coalesce(txns, 0) AS txn_count,
       coalesce(failures, 0) AS failed_autodebits, last_txn_at, risk_probability, risk_tier,
       coalesce(contacts, 0) AS intervention_count, outcome AS last_outcome
FROM bank_customers
LEFT JOIN (SELECT customer_id, count(*) AS accounts FROM bank_accounts GROUP BY 1) USING (customer_id)
LEFT JOIN (SELECT customer_id, count(*) AS txns, max(txn_timestamp)::TIMESTAMP AS last_txn_at,
                  count(*) FILTER (txn_type = 'auto_debit' AND status = 'failed') AS failures
           FROM bank_transactions GROUP BY 1) USING (customer_id)
LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM risk_scores ORDER BY score_timestamp DESC) USING (customer_id)
LEFT JOIN (SELECT customer_id, outcome, count(*) OVER (PARTITION BY customer_id) AS contacts FROM interventions
           QUALIFY row_number() OVER (PARTITION BY customer_id
                                      ORDER BY triggered_at DESC NULLS LAST, intervention_id DESC) = 1
          ) USING (customer_id)"""

SCORE_BACKTEST = f"""
WITH {HISTOGRAM_CTES},
pairs AS (
    SELECT model_version, a.missed_count * (b.score_count - b.missed_count) AS pairs,
           (sign(a.risk_probability - b.risk_probability) + 1) / 2 AS won
    FROM bins a JOIN bins b USING (model_version) WHERE a.missed_count > 0
)
SELECT model_version, count(*) AS score_count, sum(missed)::BIGINT AS missed_count,
       avg((risk_probability::DOUBLE - missed) ** 2) AS brier, any_value(auc) AS auc
FROM labelled
LEFT JOIN (SELECT model_version, sum(pairs * won) / nullif(sum(pairs), 0) AS auc FROM pairs GROUP BY 1)
USING (model_version)
GROUP BY 1"""

# Isotonic regression via the max-min formula: fit[i] = max over start <= i of min over end >= i of mean(start..end).
SCORE_CALIBRATION = f"""
WITH {HISTOGRAM_CTES},
running AS (
    SELECT *, (sum(score_count) OVER so_far)::BIGINT AS scores, (sum(missed_count) OVER so_far)::BIGINT AS misses
    FROM bins WINDOW so_far AS (PARTITION BY model_version ORDER BY risk_probability)
),
least_means AS (
    SELECT b.model_version, b.risk_probability, b.score_count, b.missed_count,
           min((b.misses - a.misses + a.missed_count) / (b.scores - a.scores + a.score_count))
               OVER (PARTITION BY a.model_version, a.risk_probability ORDER BY b.risk_probability DESC) AS mean
    FROM running a JOIN running b ON b.model_version = a.model_version AND b.risk_probability >= a.risk_probability
)
SELECT model_version, risk_probability, score_count, missed_count, max(mean) AS calibrated_probability
FROM least_means GROUP BY 1, 2, 3, 4"""

CALIBRATED_SCORES = f"""
WITH steps AS MATERIALIZED ({SCORE_CALIBRATION})
SELECT customer_id, score_timestamp::TIMESTAMP AS score_timestamp, model_version, risk_probability,
       (SELECT coalesce(max(calibrated_probability) FILTER (m.risk_probability <= s.risk_probability),
                        min(calibrated_probability))
        FROM steps m WHERE m.model_version = coalesce(s.model_version, 'unknown') AND s.risk_probability IS NOT NULL)
           AS calibrated_probability
FROM risk_scores s"""
