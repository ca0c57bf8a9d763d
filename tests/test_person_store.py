"""The person table kept from batches equals that of all rows at once."""

import os

import pytest
from pyspark.sql import functions as F

import helpers
from bazaar.sources import persons
from bazaar.sources.buckets import BucketStore
from bazaar.sources.persons import customers_curated_incremental
from bazaar.tables import Tables

TABLES = {"customers": "customer_id", "orders": "order_id", "items_raw": "order_item_id", "payments": "payment_value"}


def parts(t, conditions):
    """Batches of the four tables; each takes the rows whose hash meets its condition."""
    hashed = lambda name: getattr(t, name).withColumn("h", F.pmod(F.xxhash64(TABLES[name]), F.lit(10)))
    return {k: Tables(session=t.spark, **{name: hashed(name).where(c.get(name, "false")).drop("h") for name in TABLES}) for k, c in conditions.items()}


def files(root):
    return sorted(os.path.join(folder, name) for folder, _, names in os.walk(root) for name in names)


def test_only_touched_buckets_are_written(spark, tmp_path):
    t = Tables.load(spark, helpers.data_dir("sf0.001"))
    customers_curated_incremental(spark, str(tmp_path), {"all": t}, count=16)
    before = BucketStore(spark, str(tmp_path), 16).places
    row = t.orders.join(t.customers.where("customer_unique_id IS NOT NULL"), "customer_id", "left_semi").limit(1)
    none = {name: getattr(t, name).limit(0) for name in ("customers", "items_raw", "payments")}
    customers_curated_incremental(spark, str(tmp_path), {"all": t, "one": Tables(session=spark, orders=row, **none)}, count=16)
    after = BucketStore(spark, str(tmp_path), 16).places
    changed = sorted(table for table, k in after if after[table, k] != before[table, k])
    assert changed == ["orders", "persons", "purchases"]


def test_a_batch_of_orders_is_shuffled_once(spark, tmp_path):
    t = Tables.load(spark, helpers.data_dir("sf0.001"))
    rows = persons._arrived(t)
    merged = persons._merged_orders(BucketStore(spark, str(tmp_path), 4).dealt(rows, "order_id"))
    assert merged.count() == t.orders.select("order_id").union(t.items_raw.select("order_id")).union(t.payments.select("order_id")).na.drop().distinct().count()
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.partition("Initial Plan")[0].count("Exchange") == 1
