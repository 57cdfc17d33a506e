"""Declared schemas of the input tables. Schema inference is never used."""

MESSAGE_SCHEMA = (
    "log_offset bigint, msg_key string, msg_value string, received_at timestamp"
)

SCHEMAS = {
    "bank_transactions": """
        txn_id string, customer_id string, account_id string, txn_type string, amount decimal(15,2),
        currency string, merchant_id string, merchant_category_code string, merchant_name string,
        direction string, status string, channel string, description string,
        txn_timestamp timestamp, created_at timestamp""",
    "txn_messages": MESSAGE_SCHEMA,
    "bank_customers": """
        customer_id string, name string, age int, gender string, region string, tenure_months int,
        product_holdings string, credit_bureau_score int, expected_salary_day int,
        preferred_channel string, created_at timestamp, updated_at timestamp""",
    "bank_accounts": """
        account_id string, customer_id string, account_type string, balance decimal(15,2),
        currency string, created_at timestamp, updated_at timestamp""",
    "account_updates": """
        log_offset bigint, account_id string, customer_id string, account_type string,
        balance decimal(15,2), currency string, updated_at timestamp""",
    "merchant_risk_scores": "mcc string, category_name string, risk_score decimal(3,2), risk_category string",
    "merchant_risk_updates": """
        update_seq bigint, mcc string, category_name string, risk_score string, risk_category string,
        received_at timestamp""",
    "customer_features_offline": """
        customer_id string, feature_timestamp timestamp,
        discretionary_spend_7d decimal(15,2), atm_withdrawals_count_7d int, lending_app_txn_count_7d int,
        weighted_lending_risk_7d decimal(5,2), savings_balance_pct_change_7d decimal(5,2),
        failed_autodebits_count_7d int, total_txn_count_7d int, avg_txn_amount_7d decimal(15,2),
        salary_delay_days int, utility_payment_avg_delay_days decimal(5,1),
        discretionary_spend_trend decimal(5,2)""",
    "risk_scores": """
        customer_id string, score_timestamp timestamp, risk_probability decimal(5,4), credit_score int,
        risk_tier string, top_shap_factors string, model_version string""",
    "interventions": """
        intervention_id string, customer_id string, risk_score_at_trigger decimal(5,4),
        intervention_type string, channel string, status string, outcome string,
        triggered_at timestamp, resolved_at timestamp""",
    "customer_cdc_messages": MESSAGE_SCHEMA,
    "outbox": "id string, aggregatetype string, aggregateid string, type string, payload string, created_at timestamp",
    "documents": "text string",
}
