"""Check that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from duewatch.catalog import JOBS
from duewatch.plans.transactions.sql import FLAGGED
from tests.support import query, collect_sorted_rows


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_customers_within_error_bounds(spark, data_dir):
    exact_sql = f"""
        WITH {FLAGGED},
        paying AS (SELECT txn_timestamp::DATE AS day, merchant_risk_category AS category, customer_id, count(*) AS rows
                   FROM flagged WHERE is_settled AND customer_id IS NOT NULL GROUP BY ALL)
        SELECT d.day, d.category, sum(rows) FILTER (p.day = d.day), count(*) FILTER (p.day = d.day),
               count(DISTINCT customer_id)
        FROM (SELECT DISTINCT day, category FROM paying) d
        JOIN paying p ON p.category = d.category AND p.day BETWEEN d.day - 6 AND d.day GROUP BY 1, 2"""
    estimates = collect_sorted_rows(JOBS["approx_active_customers"](spark, data_dir))
    for estimate, exact in zip(
        estimates, collect_sorted_rows(query(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert all(
            abs(estimate[index] - exact[index]) <= max(2, 0.05 * exact[index])
            for index in (3, 4)
        )


def test_approx_heavy_hitters_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT week, kind, id, sum(count(*)) OVER (PARTITION BY week, kind)::BIGINT AS total, count(*)
        FROM (UNPIVOT (SELECT date_trunc('week', txn_timestamp)::DATE AS week, customer_id AS customer,
                              merchant_id AS merchant FROM bank_transactions)
              ON customer, merchant INTO NAME kind VALUE id)
        GROUP BY 1, 2, 3"""
    exact = {row[:4]: row[4] for row in collect_sorted_rows(query(data_dir, exact_sql))}
    estimates = {
        row[:4]: row[4]
        for row in collect_sorted_rows(JOBS["approx_busiest_keys"](spark, data_dir))
    }
    assert {key for key, count in exact.items() if count >= 0.01 * key[3]} <= set(
        estimates
    )
    assert all(
        exact[key] >= 0.008 * key[3] and abs(count - exact[key]) <= 0.002 * key[3]
        for key, count in estimates.items()
    )


def test_approx_feature_quantiles_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT feature, date_trunc('month', feature_timestamp)::DATE AS month, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT feature_timestamp, COLUMNS(* EXCLUDE (customer_id, feature_timestamp))::DOUBLE
                       FROM customer_features_offline)
              ON COLUMNS(* EXCLUDE feature_timestamp) INTO NAME feature VALUE value)
        GROUP BY 1, 2"""
    estimates = collect_sorted_rows(JOBS["approx_feature_quantiles"](spark, data_dir))
    for estimate, (feature, month, values) in zip(
        estimates, collect_sorted_rows(query(data_dir, exact_sql)), strict=True
    ):
        assert estimate[:5] == (feature, month, len(values), values[0], values[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[5:], strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = len(values) / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
