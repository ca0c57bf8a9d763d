"""Plan properties: no Python in the hot path, no single-task windows, results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

import helpers
from bazaar.operators import churn, geo, kpis, reports
from bazaar.tables import Tables

QUERIES = {
    "revenue_by_state": kpis.revenue_by_state,
    "revenue_by_state_month": kpis.revenue_by_state_month,
    "customers_order_frequency": kpis.customers_order_frequency,
    "customers_no_orders": kpis.customers_no_orders,
    "churn_features": lambda t: churn.churn_features(t, "2023-10-01"),
    "order_point_clusters": lambda t: geo.order_point_clusters(geo.orders_geo_location(t)),
    "geolocation_quality": geo.geolocation_quality,
    "review_score_by_category": reports.review_score_by_category,
    "late_delivery_rate_by_state": reports.late_delivery_rate_by_state,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_stays_in_the_jvm(spark, name):
    plan = _plan(QUERIES[name](Tables.load(spark, helpers.data_dir("sf0.001"))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    windows = [line.lstrip(" +-:") for line in plan.splitlines() if line.lstrip(" +-:").startswith("Window [")]
    assert all(_window_lists(w) == 3 for w in windows), "a window without partition keys runs on one task"


def _window_lists(node: str) -> int:
    """Top-level bracketed lists of a Window node: expressions, partition keys, ordering."""
    depth, lists = 0, 0
    for ch in node:
        if ch == "[":
            depth += 1
            if depth == 1:
                lists += 1
        elif ch == "]":
            depth -= 1
    return lists


def test_window_check_sees_unpartitioned_windows(spark):
    plan = _plan(churn.top_k_categories(Tables.load(spark, helpers.data_dir("sf0.001"))))
    windows = [line.lstrip(" +-:") for line in plan.splitlines() if line.lstrip(" +-:").startswith("Window [")]
    # The top-k ranking numbers at most k rows after the limit, without partition keys.
    assert windows and all(_window_lists(w) == 2 for w in windows)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_results_ignore_partitioning_and_row_order(spark, name):
    folder = helpers.data_dir("odd")
    base = Tables.load(spark, folder)
    shuffled = Tables(
        **{
            field: getattr(base, field).repartition(7).orderBy(F.rand(11))
            for field in ["customers", "orders", "items_raw", "payments", "reviews_raw", "products", "sellers",
                          "geolocation", "translation"]
        }
    )
    a = helpers.spark_rows(QUERIES[name](base))
    b = helpers.spark_rows(QUERIES[name](shuffled))
    assert len(a) == len(b)
    assert all(helpers.close(x, y) for x, y in zip(a, b))
