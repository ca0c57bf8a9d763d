"""Jobs that keep a store, release tables or learn from the past."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import helpers
from bazaar.models import backtest
from bazaar.operators.churn import AS_OF_TEST
from bazaar.sources import monthly
from bazaar.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return helpers.data_dir(request.param)


def batches(root):
    """Files of every stored batch."""
    return {
        (table, batch): sorted(os.listdir(os.path.join(root, table, batch)))
        for table in ("orders", "items")
        for batch in os.listdir(os.path.join(root, table))
        if batch.startswith("batch=")
    }


def test_monthly_store_continues_and_mends_itself(spark, folder, tmp_path):
    root, t = str(tmp_path / "store"), Tables.load(spark, folder)
    # The store starts with some of the orders of every other year.
    early = Tables(session=spark, orders=t.orders.where("crc32(order_id) % 2 = 0 AND year(order_purchase_timestamp) % 2 = 0"), items_raw=t.items_raw)
    monthly.load_orders_by_month(early, root)
    helpers.assert_same(monthly.load_orders_by_month(t, root), folder, monthly.ORDERS_BY_MONTH_LOG_SQL)
    before = batches(root)
    helpers.assert_same(monthly.load_orders_by_month(t, root), folder, monthly.ORDERS_BY_MONTH_LOG_SQL)
    assert batches(root) == before
    # A run that stopped while it wrote a batch leaves some of its rows.
    broken = sorted(batch for table, batch in before if table == "orders")[0]
    part = os.path.join(root, "orders", broken)
    frame = spark.read.parquet(part).limit(0)
    frame.write.mode("overwrite").parquet(part)
    helpers.assert_same(monthly.load_orders_by_month(t, root), folder, monthly.ORDERS_BY_MONTH_LOG_SQL)
    after = batches(root)
    assert {key for key in after if after[key] != before[key]} <= {("orders", broken), ("items", broken)}


def test_monthly_store_follows_changed_prices_and_statuses(spark, tmp_path):
    root, t = str(tmp_path / "store"), Tables.load(spark, helpers.data_dir("sf0.001"))
    old = monthly.load_orders_by_month(t, root).agg(F.sum("revenue")).first()[0]
    before = batches(root)
    dated = t.orders.where("order_purchase_timestamp IS NOT NULL")
    item = t.items.join(dated, "order_id").orderBy("order_id", "order_item_id").select("order_id", "order_item_id", "price").first()
    order = dated.where(F.col("order_id") != item.order_id).orderBy(F.desc("order_purchase_timestamp"), "order_id").first()
    dearer = F.when((F.col("order_id") == item.order_id) & (F.col("order_item_id") == item.order_item_id), F.col("price") + 5).otherwise(F.col("price"))
    status = F.when(F.col("order_id") == order.order_id, F.lit("changed")).otherwise(F.col("order_status"))
    items = t.items_raw.withColumn("price", dearer.cast(t.items_raw.schema["price"].dataType))
    changed = Tables(session=spark, orders=t.orders.withColumn("order_status", status), items_raw=items)
    new = monthly.load_orders_by_month(changed, root).agg(F.sum("revenue")).first()[0]
    assert new - old == 5
    assert spark.read.parquet(os.path.join(root, "orders")).where("order_status = 'changed'").count() == 1
    after = batches(root)
    assert 1 <= len({batch for table, batch in after if after[table, batch] != before[table, batch]}) <= 2


def test_monthly_store_empties_months_that_lost_their_orders(spark, tmp_path):
    root, t = str(tmp_path / "store"), Tables.load(spark, helpers.data_dir("sf0.001"))
    monthly.load_orders_by_month(t, root)
    # All orders of one year are found to be of another one.
    moved = F.when(F.year("order_purchase_timestamp") == 2022, F.lit("2021-05-05 00:00:00").cast("timestamp_ntz")).otherwise(F.col("order_purchase_timestamp"))
    changed = Tables(session=spark, orders=t.orders.withColumn("order_purchase_timestamp", moved), items_raw=t.items_raw)
    log = monthly.load_orders_by_month(changed, root)
    assert log.where("year(month) = 2022").count() == 0
    assert log.agg(F.max("orders_to_date")).first()[0] == log.agg(F.sum("orders")).first()[0] == t.orders.count()


def test_backtest_rows_match_a_direct_count(spark):
    folder = helpers.data_dir("sf0.001")
    t = Tables.load(spark, folder)
    orders = helpers.duck_frame(folder, "SELECT order_id, customer_unique_id AS person, order_purchase_timestamp AS ts FROM market_orders JOIN customers USING (customer_id)")
    items = helpers.duck_frame(folder, "SELECT DISTINCT * FROM order_items")
    ts = helpers.duck_frame(folder, "SELECT order_purchase_timestamp AS ts FROM market_orders").ts
    orders = orders.dropna()
    lines = items.merge(orders, on="order_id")
    starts = [c for c in pd.date_range(ts.min().to_period("Q").start_time, ts.max(), freq="QS") if ts.min() < c <= ts.max() - pd.Timedelta(days=90)]
    got = backtest.backtest_rows(t).toPandas()
    assert sorted(pd.to_datetime(got.cutoff).unique()) == starts
    for cutoff in starts:
        known = lines[lines.ts < cutoff].groupby("person")
        back = set(orders[(orders.ts >= cutoff) & (orders.ts < cutoff + pd.Timedelta(days=90))].person)
        rows = got[pd.to_datetime(got.cutoff) == cutoff].set_index("person").sort_index()
        assert list(rows.index) == sorted(known.groups)
        assert list(rows.churned) == [int(p not in back) for p in rows.index]
        assert np.allclose(rows.lines, known.size()) and np.allclose(rows.products, known.product_id.nunique())
        assert np.allclose(rows.spent, known.price.apply(lambda x: float(sum(v for v in x if v == v and v is not None))))
        assert np.allclose(rows.days_since, (cutoff - known.ts.max()) / pd.Timedelta(days=1))
    found = backtest.churn_backtest(t).orderBy("cutoff").toPandas()
    sizes = got.groupby("cutoff").size().to_numpy()
    assert list(found.persons) == list(sizes[1:]) and list(found.train_rows) == list(np.cumsum(sizes)[:-1])
    assert found.roc_auc.dropna().between(0, 1).all()
