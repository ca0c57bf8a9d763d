"""Approximate aggregates against exact values, wide spend, validation reports and publishing round trips."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import helpers
from bazaar import schemas
from bazaar.functions import checks as C
from bazaar.operators import churn, kpis, quality, reports
from bazaar.plans import catalog
from bazaar.sources import ingest, publish
from bazaar.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return Tables.load(spark, helpers.data_dir(request.param))


@pytest.fixture(scope="module")
def odd(spark):
    return Tables.load(spark, helpers.data_dir("odd"))


@pytest.fixture(scope="module")
def kept(odd):
    with odd.kept() as t:
        yield t


def lower_quantile(values, q):
    """Smallest v with at least q * n values <= v."""
    v = np.sort(np.asarray(values, dtype=float))
    k = max(int(math.ceil(q * len(v))), 1)
    return v[k - 1]


def within(a, b, rel=0.05):
    return abs(a - b) <= rel * abs(b) + 1e-12


def test_approx_distinct_customers(tables):
    exact = {r["state"]: r["num_customers"] for r in kpis.customers_per_state(tables).collect()}
    approx = {r["state"]: r["approx_customers"] for r in reports.approx_customers_per_state(tables).collect()}
    assert set(exact) == set(approx)
    assert all(within(approx[s], exact[s]) for s in exact)


def test_approx_freight_quantiles(tables):
    values = [r[0] for r in reports.freight_ratio_values(tables).collect()]
    got = reports.approx_freight_ratio_quantiles(tables).first()
    assert got["count"] == len(values)
    for name, q in [("q25", 0.25), ("q50", 0.5), ("q75", 0.75), ("q90", 0.9)]:
        assert within(got[name], lower_quantile(values, q)), name


def test_approx_delivery_days(tables):
    pdf = (
        tables.orders.join(tables.customers.select("customer_id", "customer_state"), "customer_id")
        .where(F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull())
        .select("customer_state", "order_purchase_timestamp", "order_delivered_customer_date")
        .toPandas()
    )
    pdf["days"] = (pdf.order_delivered_customer_date - pdf.order_purchase_timestamp).dt.total_seconds() / 86400
    got = {r["state"]: r for r in reports.approx_delivery_days_by_state(tables).collect()}
    groups = pdf.groupby(pdf.customer_state.fillna("<null>"))["days"]
    assert len(got) == groups.ngroups
    for state, days in groups:
        row = got[None if state == "<null>" else state]
        assert row["orders"] == len(days)
        assert within(row["p50"], lower_quantile(days, 0.5)) and within(row["p90"], lower_quantile(days, 0.9))


def test_top_category_spend_matches_pandas(tables):
    spend = churn.customer_category_spend(tables).toPandas()
    spend["customer_id"] = spend.customer_id.fillna("<null>")
    top = [r["category"] for r in churn.top_k_categories(tables).orderBy("rank").collect()]
    wide = churn.top_category_spend(tables).toPandas()
    wide["customer_id"] = wide.customer_id.fillna("<null>")
    wide = wide.set_index("customer_id")
    assert sorted(wide.index) == sorted(spend.customer_id.unique())
    for cat in top:
        col = churn.spend_column_name(cat)
        sel = spend[spend.category.isna()] if cat is None else spend[spend.category == cat]
        expected = sel.groupby("customer_id").category_spent.sum()
        got = wide[col].astype(float)
        exp = expected.reindex(wide.index).fillna(0).astype(float)
        assert np.allclose(got.to_numpy(), exp.to_numpy())


def test_validation_reports_cover_every_rule(tables):
    q = quality.validate_query_results(tables).toPandas()
    assert set(q["query"]) == set(quality.query_rules(tables))
    assert q.loc[(q["query"] == "revenue_total") & (q["check"] == "sum_total_revenue"), "passed"].all()
    c = quality.validate_curated_tables(tables).toPandas()
    assert set(c["query"]) == {"customers_curated", "orders_curated", "products_curated"}
    assert c.loc[c["check"] == "columns", "passed"].all()
    f = {r["check"]: r for r in quality.validate_churn_features(tables, "2023-10-01").collect()}
    assert f["not_empty"]["passed"] and f["label_values"]["passed"] and f["label_balance"]["passed"]


def test_ingest_round_trip_and_rerun(spark):
    folder = helpers.data_dir("odd")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = {r["table_name"]: r for r in ingest.ingest_base_tables(spark, folder, target).collect()}
    second = {r["table_name"]: r for r in ingest.ingest_base_tables(spark, folder, target).collect()}
    assert first == second and set(first) == set(schemas.TABLES)
    t = Tables.load(spark, target, fmt="table")
    assert first["order_items"]["rows_written"] == t.items_raw.count() == t.items.count()
    assert first["order_reviews"]["rows_written"] == t.reviews_raw.select("review_id").distinct().count()
    assert first["order_payments"]["rows_read"] == first["order_payments"]["rows_written"]


def test_csv_ingest_keeps_multiline_text(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up review text with quotes, commas, a CR LF line break and padding.
    text = 'Muito bom, "recomendo"\r\nchegou antes  '
    pd.DataFrame([{"review_id": "r1", "order_id": "o1", "review_score": 5, "review_comment_title": None,
                   "review_comment_message": text, "review_creation_date": "2018-01-02 00:00:00",
                   "review_answer_timestamp": "2018-01-03 10:11:12"}]).to_csv(
        os.path.join(folder, "order_reviews.csv"), index=False)
    row = ingest.ingest_csv(spark, "order_reviews", os.path.join(folder, "order_reviews.csv")).first()
    assert row["review_comment_message"] == text and row["review_score"] == 5


def test_publish_new_skips_complete_and_replaces_partial(spark):
    t = Tables.load(spark, helpers.data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    names = ["revenue_by_state", "orders_per_month"]
    os.makedirs(os.path.join(root, "orders_per_month"))
    with open(os.path.join(root, "orders_per_month", "part-00000.csv"), "w") as f:
        f.write("month,num_orders\n")  # a write stopped before it committed
    first = {r["name"]: r["status"] for r in publish.export_new(t, root, catalog.PUBLISHED, names).collect()}
    second = {r["name"]: r["status"] for r in publish.export_new(t, root, catalog.PUBLISHED, names).collect()}
    assert first == {"revenue_by_state": "written", "orders_per_month": "written"}
    assert second == {"revenue_by_state": "skipped", "orders_per_month": "skipped"}
    back = publish.load_result(spark, root, "orders_per_month", "month timestamp_ntz, num_orders bigint")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, kpis.orders_per_month(t).collect()))
    kpi = publish.revenue_kpi_from_export(spark, root).first()["total_revenue"]
    assert kpi == kpis.revenue_by_state(t).agg(F.sum("total_revenue")).first()[0]
    with pytest.raises(FileNotFoundError):
        publish.load_result(spark, root, "churn_features", "customer_id string")


@pytest.mark.parametrize("name", [n for n in catalog.PUBLISHED if n != "churn_v2"])
def test_kept_tables_give_the_same_results(odd, kept, name):
    def sorted_rows(t):
        return sorted(str(helpers._norm(tuple(row))) for row in catalog.PUBLISHED[name](t).collect())

    assert sorted_rows(kept) == sorted_rows(odd)


def test_kept_tables_need_no_further_shuffle(spark, kept):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, -1)  # larger tables aren't broadcast
    try:
        for frame in (kept.orders, kept.lines("order_id"), kept.payments):
            frame.count()
        result = catalog.PUBLISHED["orders_curated"](kept)
        result.collect()
    finally:
        spark.conf.set(threshold, before)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_kept_tables_are_released(spark):
    with Tables.load(spark, helpers.data_dir("sf0.001")).kept() as t:
        held = [t.orders, t.items_raw, kpis.account_orders(t)]
        assert all(frame.storageLevel.useMemory for frame in held)
    assert not any(frame.storageLevel.useMemory for frame in held)


def test_publish_records_failures_and_finishes(spark):
    t = Tables.load(spark, helpers.data_dir("sf0.001"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def broken(_):
        raise RuntimeError("made-up failure for the test")

    results = {"revenue_total": kpis.revenue_total, "broken": broken, "revenue_by_state": kpis.revenue_by_state}
    with pytest.raises(publish.PublishError) as err:
        publish.export_all(t, root, results)
    statuses = {r["name"]: r["status"] for r in err.value.manifest.collect()}
    assert statuses == {"revenue_total": "written", "broken": "failed", "revenue_by_state": "written"}


@pytest.mark.parametrize("name", ["products_top_categories", "revenue_total", "revenue_by_customer", "revenue_by_state"])
def test_lost_or_doubled_revenue_fails_its_check(tables, name):
    result, rules = quality.query_rules(tables)[name]
    rules = [rule for rule in rules if rule.check.startswith("sum_")]
    totals = quality.result_totals(tables)
    passed = lambda df: [row["passed"] for row in C.evaluate(df, rules, totals).collect()]
    assert passed(result) == [True]
    assert passed(result.where(f"{result.columns[-1]} < 0")) == [False]
    assert passed(result.union(result)) == [False]


def test_outlier_budgets_as_shares_of_the_rows(spark):
    rows = spark.createDataFrame([(-1,)] * 2 + [(1,)] * 98, "x int")
    rules = [C.negatives("x", 1, "few"), C.negatives("x", name="share", max_share=0.02), C.negatives("x", name="low", max_share=0.01)]
    assert [row["passed"] for row in C.evaluate(rows, rules).collect()] == [False, True, False]
