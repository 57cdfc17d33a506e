"""Portfolio reports: risk by segment, score factor summaries and customer risk profiles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.behaviour import is_failed_autodebit
from duewatch.functions.evaluation import evaluate_once
from duewatch.functions.json_text import json_number, parse_value
from duewatch.functions.numbers import zero_if_null
from duewatch.functions.scoring import CRITICAL_THRESHOLD
from duewatch.functions.text import or_unknown
from duewatch.operators.latest import latest_per_key
from duewatch.operators.sizing import ensure_parallelism
from duewatch.sources.tables import read_table, read_tables

ALL_PRODUCTS = "all"


def get_latest_probabilities(scores: DataFrame) -> DataFrame:
    """Return each customer's latest score with a non-null probability."""
    valid = scores.select("customer_id", "score_timestamp", "risk_probability").dropna(
        subset="risk_probability"
    )
    return latest_per_key(valid, ["customer_id"], ["score_timestamp"])


def aggregate_risk_by_segment(customers: DataFrame, scores: DataFrame) -> DataFrame:
    """Aggregate current risk by region and product held. Each customer also counts once under the product `all`."""
    holdings = parse_value("product_holdings", "map<string,variant>")
    held_products = F.map_keys(
        F.map_filter(holdings, lambda _, quantity: json_number(quantity, "double") > 0)
    )
    products = F.array_union(
        F.coalesce(held_products, F.array()), F.lit([ALL_PRODUCTS])
    )
    probability = F.col("risk_probability")
    exact_sum = F.sum(probability.cast("decimal(20,4)"))
    return (
        customers.join(get_latest_probabilities(scores), "customer_id", "left")
        .select(or_unknown("region"), F.explode(products).alias("product"), probability)
        .groupBy("region", "product")
        .agg(
            F.count("*").alias("customer_count"),
            F.count(probability).alias("scored_count"),
            F.count_if(probability >= F.lit(Decimal(str(CRITICAL_THRESHOLD)))).alias(
                "critical_count"
            ),
            F.try_divide(exact_sum.cast("double"), F.count(probability)).alias(
                "mean_probability"
            ),
        )
    )


def summarize_factors(scores: DataFrame) -> DataFrame:
    """Count how often each feature appears, increases the score and is the top SHAP factor, per model version."""

    def parse_factor(element: Column) -> Column:
        return element.withField("value", json_number(element["value"], "double"))

    parsed = F.transform(
        parse_value("top_shap_factors", "array<struct<feature string, value variant>>"),
        parse_factor,
    )
    factors = F.filter(
        parsed,
        lambda factor: factor["feature"].isNotNull() & factor["value"].isNotNull(),
    )
    magnitudes = F.transform("factors.value", lambda value: F.abs(value))
    return (
        ensure_parallelism(scores)
        .select(or_unknown("model_version"), evaluate_once(factors).alias("factors"))
        .withColumn("lead", F.array_position(magnitudes, F.array_max(magnitudes)) - 1)
        .select(
            "model_version", "lead", F.posexplode("factors").alias("position", "factor")
        )
        .groupBy("model_version", "factor.feature")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if(F.col("factor.value") > 0).alias("raising_mentions"),
            F.count_if(F.col("position") == F.col("lead")).alias("lead_count"),
            F.avg(F.abs("factor.value")).alias("mean_abs_value"),
        )
    )


def build_risk_profiles(
    customers: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    scores: DataFrame,
    interventions: DataFrame,
) -> DataFrame:
    """Build one risk profile per customer. Each table is pre-aggregated by customer to avoid join fan-out."""
    summaries = [
        accounts.groupBy("customer_id").agg(F.count("*").alias("account_count")),
        transactions.groupBy("customer_id").agg(
            F.count("*").alias("txn_count"),
            F.count_if(is_failed_autodebit()).alias("failed_autodebits"),
            F.max("txn_timestamp").alias("last_txn_at"),
        ),
        scores.groupBy("customer_id").agg(
            F.max_by(
                F.struct("risk_probability", "risk_tier"), "score_timestamp"
            ).alias("score")
        ),
        interventions.groupBy("customer_id").agg(
            F.count("*").alias("intervention_count"),
            F.max_by("outcome", F.struct("triggered_at", "intervention_id")).alias(
                "last_outcome"
            ),
        ),
    ]
    profiles = customers.select("customer_id", "credit_bureau_score")
    for summary in summaries:
        profiles = profiles.join(summary, "customer_id", "left")
    count_columns = (
        "account_count",
        "txn_count",
        "failed_autodebits",
        "intervention_count",
    )
    return profiles.withColumns(
        {name: zero_if_null(name) for name in count_columns}
    ).select(
        "customer_id",
        "credit_bureau_score",
        "account_count",
        "txn_count",
        "failed_autodebits",
        "last_txn_at",
        "score.*",
        "intervention_count",
        "last_outcome",
    )


def risk_by_region_and_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the portfolio's current risk down by region and by product held."""
    return aggregate_risk_by_segment(
        *read_tables(spark, data_dir, "bank_customers", "risk_scores")
    )


def score_factor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize which features drive the logged scores, per model version."""
    return summarize_factors(read_table(spark, data_dir, "risk_scores"))


def customer_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each customer's accounts, transactions, scores and outreach in one row for case handlers."""
    table_names = (
        "bank_customers",
        "bank_accounts",
        "bank_transactions",
        "risk_scores",
        "interventions",
    )
    return build_risk_profiles(*read_tables(spark, data_dir, *table_names))
