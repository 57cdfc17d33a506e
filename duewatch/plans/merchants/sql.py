"""DuckDB reference queries for the merchant jobs, run over the input tables in UTC."""

from duewatch.plans.transactions.sql import FLAGGED

# CTEs for the valid updates and for the lookup with those updates applied.
UPDATE_CTES = """
usable AS (
    SELECT * REPLACE (round(TRY_CAST(risk_score AS DECIMAL(30, 15)), 2)::DECIMAL(3, 2) AS risk_score)
    FROM merchant_risk_updates u
    WHERE mcc IS NOT NULL AND category_name IS NOT NULL AND risk_category IS NOT NULL
      AND TRY_CAST(u.risk_score AS DOUBLE) BETWEEN 0 AND 1
),
updated AS (
    SELECT mcc, category_name, risk_score, risk_category, update_seq FROM usable
    QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY update_seq DESC) = 1
    UNION ALL
    SELECT *, NULL FROM merchant_risk_scores ANTI JOIN usable USING (mcc)
)"""

MERCHANT_LOOKUP_SEED = f"""
WITH {UPDATE_CTES}
SELECT *, false AS inserted FROM merchant_risk_scores
UNION ALL
SELECT mcc, category_name, risk_score, risk_category, true FROM usable ANTI JOIN merchant_risk_scores USING (mcc)
QUALIFY row_number() OVER (PARTITION BY mcc ORDER BY update_seq) = 1"""

MERCHANT_LOOKUP_UPSERT = f"WITH {UPDATE_CTES} SELECT * FROM updated"

MERCHANT_CODE_EXPOSURE = """
WITH codes AS (
    SELECT date_trunc('month', txn_timestamp)::DATE AS month_start, coalesce(merchant_category_code, 'unknown') AS mcc,
           count(*) AS txn_count, count(DISTINCT customer_id) AS customer_count, sum(amount)::DECIMAL(25, 2) AS spend
    FROM bank_transactions WHERE direction = 'debit' AND status = 'success' GROUP BY 1, 2
)
SELECT month_start, mcc, m.risk_score IS NOT NULL AS listed, coalesce(m.risk_category, 'medium') AS risk_category,
       txn_count, customer_count, spend, spend / nullif(sum(spend) OVER (PARTITION BY month_start), 0) AS spend_share
FROM codes LEFT JOIN merchant_risk_scores m USING (mcc)"""

LOOKUP_CHANGE_IMPACT = f"""
WITH {UPDATE_CTES}, {FLAGGED},
payments AS (
    SELECT customer_id, CASE WHEN is_lending THEN merchant_risk_score END AS old_risk,
           CASE WHEN merchant_category_code IN ('6051', '6012') OR risk_category = 'critical'
                THEN coalesce(risk_score, 0.50) END AS new_risk
    FROM flagged LEFT JOIN updated ON mcc = merchant_category_code
    WHERE is_settled AND customer_id IS NOT NULL
      AND ms BETWEEN epoch_ms(TIMESTAMP '2024-03-08') AND epoch_ms(TIMESTAMP '2024-03-15')
)
SELECT customer_id, count(old_risk) AS old_lending_count, count(new_risk) AS new_lending_count,
       coalesce(sum(old_risk), 0)::DECIMAL(15, 2) AS old_weighted_risk,
       coalesce(sum(new_risk), 0)::DECIMAL(15, 2) AS new_weighted_risk
FROM payments GROUP BY 1
HAVING old_lending_count <> new_lending_count OR old_weighted_risk <> new_weighted_risk"""

PROPAGATION_STEPS = ",".join(f"""
customers_{step} AS (
    SELECT customer_id, count(*) AS link_count, avg(risk) AS risk
    FROM links JOIN merchants_{step - 1} USING (merchant_id) GROUP BY 1
),
merchants_{step} AS (
    SELECT merchant_id, count(*) AS link_count, any_value(start.risk) / 2 + avg(c.risk) / 2 AS risk
    FROM links JOIN customers_{step} c USING (customer_id) JOIN merchants_0 start USING (merchant_id) GROUP BY 1
)""" for step in range(1, 11))

MERCHANT_RISK_PROPAGATION = f"""
WITH {FLAGGED},
payments AS (SELECT * FROM flagged WHERE is_settled AND customer_id IS NOT NULL AND merchant_id IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT customer_id, merchant_id FROM payments),
merchants_0 AS MATERIALIZED (SELECT merchant_id, max(merchant_risk_score)::DOUBLE AS risk FROM payments GROUP BY 1),
{PROPAGATION_STEPS}
SELECT 'customer' AS node_kind, customer_id AS node_id, link_count, risk FROM customers_10
UNION ALL
SELECT 'merchant', * FROM merchants_10"""
