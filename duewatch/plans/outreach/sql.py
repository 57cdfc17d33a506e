"""Reference DuckDB SQL queries for the outreach jobs, run against the input tables in UTC."""

from duewatch.plans.scoring.sql import TIERED_SCORES_CTE, TIER_ESCALATED
from duewatch.plans.transactions.sql import FLAGGED

INTERVENTION_TRIGGERS = f"""
WITH {TIERED_SCORES_CTE},
steps AS (
    SELECT *, lag(risk_tier, 1, 'stable') OVER (PARTITION BY customer_id ORDER BY time) AS previous_tier FROM tiered
)
SELECT customer_id, time AS triggered_at,
       sha256(to_json([customer_id, epoch_us(time)::VARCHAR])::VARCHAR)[:32] AS intervention_id,
       previous_tier, risk_tier, risk_probability AS risk_score_at_trigger,
       coalesce(preferred_channel, 'app') AS channel, 'sent' AS status
FROM steps LEFT JOIN bank_customers USING (customer_id) WHERE {TIER_ESCALATED}"""

OUTREACH_WORKLIST = """
WITH newest AS (
    SELECT DISTINCT ON (customer_id) * FROM risk_scores
    WHERE risk_probability IS NOT NULL AND score_timestamp <= '2024-03-15' ORDER BY score_timestamp DESC
),
open_cases AS (
    SELECT customer_id FROM interventions
    WHERE triggered_at <= '2024-03-15' AND (resolved_at IS NULL OR resolved_at > '2024-03-15')
)
SELECT coalesce(c.region, 'unknown') AS region,
       row_number() OVER (PARTITION BY coalesce(c.region, 'unknown')
                          ORDER BY risk_probability DESC, s.score_timestamp DESC, customer_id)::INT AS list_rank,
       customer_id, risk_probability, s.score_timestamp::TIMESTAMP AS score_timestamp,
       coalesce(preferred_channel, 'app') AS channel
FROM bank_customers c JOIN newest s USING (customer_id) ANTI JOIN open_cases USING (customer_id)
WHERE risk_probability >= 0.50 QUALIFY list_rank <= 100"""

MISSED_INTERVENTIONS = """
SELECT s.customer_id, score_timestamp::TIMESTAMP AS score_timestamp, risk_probability,
       (max(triggered_at) FILTER (triggered_at < s.score_timestamp))::TIMESTAMP AS last_contact_at
FROM risk_scores s LEFT JOIN interventions i ON i.customer_id = s.customer_id AND status IS DISTINCT FROM 'failed'
WHERE risk_tier = 'critical'
GROUP BY 1, 2, 3
HAVING count(*) FILTER (
    triggered_at BETWEEN s.score_timestamp - INTERVAL 7 DAY AND s.score_timestamp + INTERVAL 3 DAY) = 0"""

INTERVENTION_COOLDOWN = f"""
WITH RECURSIVE {TIERED_SCORES_CTE},
critical AS (SELECT * FROM tiered WHERE risk_tier = 'critical'),
contacts AS (
    SELECT customer_id, min(time) AS contact_at, 1 AS contact_number FROM critical GROUP BY 1
    UNION ALL
    SELECT customer_id, min(time), contact_number + 1 FROM contacts JOIN critical USING (customer_id)
    WHERE time >= contact_at + INTERVAL 7 DAY GROUP BY 1, 3
)
SELECT customer_id, contact_at, contact_number, max(risk_probability) FILTER (time = contact_at) AS risk_probability,
       count(*) - 1 AS suppressed_count
FROM contacts JOIN critical USING (customer_id)
WHERE time >= contact_at AND time < contact_at + INTERVAL 7 DAY
GROUP BY 1, 2, 3"""

INTERVENTION_OUTCOMES = """
SELECT coalesce(intervention_type, 'unknown') AS intervention_type, coalesce(channel, 'unknown') AS channel,
       count(*) AS intervention_count, count(*) - count(outcome) AS open_count,
       count(*) FILTER (outcome = 'recovered') AS recovered_count,
       count(*) FILTER (outcome = 'defaulted') AS defaulted_count,
       recovered_count / nullif(count(outcome), 0) AS recovery_rate,
       median(epoch_us(resolved_at) - epoch_us(triggered_at)) FILTER (resolved_at >= triggered_at) / 3600000000
           AS median_hours
FROM interventions GROUP BY 1, 2"""

INTERVENTION_BEFORE_AFTER = f"""
WITH {FLAGGED},
nearby AS (
    SELECT intervention_id, i.customer_id, txn_timestamp > triggered_at AS is_after, is_failed_autodebit, is_lending
    FROM interventions i LEFT JOIN flagged f
      ON f.customer_id = i.customer_id
     AND txn_timestamp > triggered_at - INTERVAL 7 DAY AND txn_timestamp <= triggered_at + INTERVAL 7 DAY
    WHERE i.customer_id IS NOT NULL AND triggered_at IS NOT NULL
)
SELECT intervention_id, customer_id,
       count(*) FILTER (NOT is_after) AS txn_count_before, count(*) FILTER (is_after) AS txn_count_after,
       count(*) FILTER (is_failed_autodebit AND NOT is_after) AS failed_before,
       count(*) FILTER (is_failed_autodebit AND is_after) AS failed_after,
       count(*) FILTER (is_lending AND NOT is_after) AS lending_before,
       count(*) FILTER (is_lending AND is_after) AS lending_after
FROM nearby GROUP BY 1, 2"""

MISSED_PAYMENTS_CTE = """
misses AS (
    SELECT DISTINCT customer_id, txn_timestamp::TIMESTAMP AS missed_at FROM bank_transactions
    WHERE customer_id IS NOT NULL AND txn_type = 'auto_debit' AND status = 'failed'
)"""

EARLY_WARNING_LEAD_TIME = f"""
WITH {TIERED_SCORES_CTE}, {MISSED_PAYMENTS_CTE},
onsets AS (
    SELECT * FROM misses m WHERE NOT EXISTS (
        FROM misses e WHERE e.customer_id = m.customer_id
        AND e.missed_at >= m.missed_at - INTERVAL 30 DAY AND e.missed_at < m.missed_at)
),
before AS (
    SELECT o.customer_id, missed_at, time, risk_tier,
           max(time) FILTER (risk_tier = 'stable') OVER (PARTITION BY o.customer_id, missed_at) AS calm_at
    FROM onsets o LEFT JOIN tiered t ON t.customer_id = o.customer_id AND time < missed_at
),
warned AS (
    SELECT customer_id, missed_at, arg_max(risk_tier, time) AS tier_before,
           min(time) FILTER (calm_at IS NULL OR time > calm_at) AS warned_at
    FROM before GROUP BY 1, 2
)
SELECT *, (epoch_us(missed_at) - epoch_us(warned_at)) / 3.6e9 AS lead_hours,
       (SELECT min(triggered_at)::TIMESTAMP FROM interventions i WHERE i.customer_id = w.customer_id
        AND triggered_at::TIMESTAMP >= warned_at AND triggered_at::TIMESTAMP < missed_at) AS contacted_at
FROM warned w"""

OUTREACH_VS_UNCONTACTED = f"""
WITH {MISSED_PAYMENTS_CTE},
banded AS (
    SELECT customer_id, date_trunc('week', score_timestamp::TIMESTAMP) + INTERVAL 7 DAY AS monday,
           floor(10 * arg_max(risk_probability, score_timestamp)) AS band
    FROM risk_scores WHERE risk_probability IS NOT NULL GROUP BY 1, 2
),
cases AS (
    SELECT *,
        (SELECT coalesce(intervention_type, 'unknown') FROM interventions i WHERE i.customer_id = b.customer_id
         AND date_trunc('week', triggered_at::TIMESTAMP) = monday
         ORDER BY triggered_at, intervention_id LIMIT 1) AS kind,
        EXISTS (FROM misses m WHERE m.customer_id = b.customer_id
                AND missed_at >= monday + INTERVAL 7 DAY AND missed_at < monday + INTERVAL 21 DAY)::INT AS missed
    FROM banded b WHERE monday + INTERVAL 21 DAY <= (SELECT max(txn_timestamp)::TIMESTAMP FROM bank_transactions)
),
controls AS (SELECT monday, band, avg(missed) AS rate FROM cases WHERE kind IS NULL GROUP BY 1, 2)
SELECT kind AS intervention_type, count(*) AS case_count, count(rate) AS matched_count,
       avg(missed) FILTER (rate IS NOT NULL) AS missed_rate, avg(rate) AS control_rate,
       missed_rate / nullif(control_rate, 0) AS risk_ratio
FROM cases LEFT JOIN controls USING (monday, band) WHERE kind IS NOT NULL GROUP BY 1"""
