"""DuckDB reference queries for the account jobs, run against the input tables in UTC."""

SAVINGS_REPORTS = """
reports AS (
    SELECT DISTINCT log_offset, customer_id, account_id, balance, epoch_us(updated_at) // 1000 AS ms
    FROM account_updates
    WHERE account_type = 'savings' AND account_id IS NOT NULL AND balance IS NOT NULL AND updated_at IS NOT NULL
)"""

# Percentage change from previous_balance to {balance}, rounded to two decimals using integer arithmetic.
PERCENT_CHANGE_TEMPLATE = """
    (sign({balance} - previous_balance) * 0.01 * (
        (abs({balance} - previous_balance)::DECIMAL(28, 2) * 2000000 + abs(previous_balance) * 100)::HUGEINT
        // nullif(abs(previous_balance) * 200, 0)::HUGEINT))::DECIMAL(25, 2) AS savings_balance_pct_change_7d"""

# Whether the customer in outer row `p` missed a payment in the 14 days after {time}.
MISSED_PAYMENT_AFTER = """
    EXISTS (SELECT 1 FROM bank_transactions t
            WHERE t.customer_id = p.customer_id AND txn_type = 'auto_debit' AND t.status = 'failed'
              AND txn_timestamp > {time} AND txn_timestamp <= {time} + INTERVAL 14 DAY)"""

CUSTOMER_ACCOUNTS = """
SELECT account_id, customer_id, name, account_type, balance, currency
FROM bank_accounts JOIN bank_customers USING (customer_id)"""

ACCOUNT_RUNNING_BALANCE = """
WITH moves AS (SELECT *, CASE WHEN direction = 'debit' THEN -amount ELSE amount END AS move FROM bank_transactions)
SELECT txn_id, account_id, a.customer_id, account_type, txn_timestamp::TIMESTAMP AS updated_at,
       (coalesce(a.balance, 0) + sum(move) OVER so_far)::DECIMAL(25, 2) AS balance,
       (coalesce(a.balance, 0) + sum(CASE WHEN status = 'success' THEN move ELSE 0 END) OVER so_far)::DECIMAL(25, 2)
           AS settled_balance
FROM moves JOIN bank_accounts a USING (account_id)
WINDOW so_far AS (PARTITION BY account_id ORDER BY txn_timestamp, txn_id)"""

SAVINGS_BALANCE_CHANGE = f"""
WITH {SAVINGS_REPORTS},
instants AS (
    SELECT * FROM reports QUALIFY row_number() OVER (PARTITION BY account_id, ms ORDER BY log_offset DESC) = 1
),
compared AS (
    SELECT n.account_id, n.ms AS timestamp_ms, n.customer_id, n.balance, b.balance AS previous_balance
    FROM instants n ASOF LEFT JOIN instants b ON b.account_id = n.account_id AND b.ms <= n.ms - 604800000
)
SELECT *, {PERCENT_CHANGE_TEMPLATE.format(balance="balance")} FROM compared"""

SALARY_ARRIVAL_DELAY = """
WITH months AS (
    SELECT customer_id, expected_salary_day, unnest([DATE '2024-01-01', DATE '2024-02-01', DATE '2024-03-01']) AS first
    FROM bank_customers WHERE expected_salary_day BETWEEN 1 AND 31
),
due AS (SELECT customer_id, least(first + expected_salary_day - 1, last_day(first)) AS due_date FROM months),
paid AS (
    SELECT d.customer_id, due_date, min(txn_timestamp::DATE) AS paid_date
    FROM due d LEFT JOIN bank_transactions t
      ON t.customer_id = d.customer_id AND direction = 'credit' AND status = 'success'
     AND merchant_category_code = '0000' AND txn_timestamp::DATE BETWEEN due_date - 3 AND due_date + 24
    GROUP BY 1, 2
)
SELECT *, CASE WHEN paid_date < due_date THEN 0 ELSE paid_date - due_date END::INT AS delay_days FROM paid"""

FAILED_AUTODEBIT_RECOVERY = """
WITH debits AS (
    SELECT txn_id, customer_id, merchant_id, status, txn_timestamp::TIMESTAMP AS time
    FROM bank_transactions WHERE txn_type = 'auto_debit' AND customer_id IS NOT NULL
),
failures AS (
    SELECT txn_id, customer_id, merchant_id, time AS failed_at,
           (SELECT min(s.time) FROM debits s
            WHERE s.customer_id = f.customer_id AND s.merchant_id = f.merchant_id AND s.status = 'success'
              AND s.time > f.time AND s.time <= f.time + INTERVAL 30 DAY) AS recovered_at
    FROM debits f WHERE status = 'failed'
)
SELECT *, (SELECT count(*) FROM debits d
           WHERE d.customer_id = f.customer_id AND d.merchant_id = f.merchant_id AND d.status = 'failed'
             AND d.time > failed_at AND coalesce(d.time < recovered_at, d.time <= failed_at + INTERVAL 30 DAY)
          ) AS further_failures
FROM failures f"""
