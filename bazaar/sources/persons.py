"""The person feature table, kept current from batches of new and changed rows.

The store holds four tables.  ``orders`` sums up what is known of each order, whichever table its rows
came from, and ``accounts`` has the customer accounts.  ``purchases`` joins the two and is dealt out by
owner: the person, or the account as long as nobody knows whose it is.  ``persons`` is the feature
table.  A batch changes some orders and accounts; their owners before and after tell which buckets of
purchases and persons to compute again.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.operators.customers import CUSTOMERS_CURATED_COLUMNS, profile_of_orders, with_person_key
from bazaar.sources.buckets import BucketStore
from bazaar.tables import Tables

ACCOUNTS = "customer_id string, customer_unique_id string, customer_city string, customer_state string"
ORDERS = """order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, items array<int>,
    pay_rows long, pay_value decimal(28,2), inst_sum long, inst_cnt long, types array<struct<type: string, rows: long>>"""
MERGED_ACCOUNTS = f"{ACCOUNTS}, changed boolean"
MERGED_ORDERS = f"{ORDERS}, changed boolean, earlier_customer_id string"
PURCHASES = f"owner string, {ORDERS}, customer_unique_id string, customer_city string, customer_state string"
PLACE = ["owner", "customer_unique_id", "customer_city", "customer_state"]
PERSONS = """owner string, customer_unique_id string, total_orders long, first_purchase_ts timestamp_ntz,
    last_purchase_ts timestamp_ntz, tenure_days double, avg_order_value double, total_spent decimal(28,2),
    avg_items_per_order double, avg_days_between_orders double, preferred_payment_type string, avg_installments double,
    customer_city string, customer_state string"""


def _shaped(df: DataFrame, schema: str) -> DataFrame:
    """``df`` in the columns and types of ``schema``; columns that it lacks are NULL."""
    wanted = df.sparkSession.createDataFrame([], schema).schema
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in wanted])


def _arrived(t: Tables) -> DataFrame:
    """What each row of a batch tells of its order; ``newer`` marks rows of the orders table."""
    orders = t.orders.withColumn("newer", F.lit(1))
    items = t.items_raw.select("order_id", F.array("order_item_id").alias("items"))
    payments = t.payments.select(
        "order_id",
        F.lit(1).alias("pay_rows"),
        F.col("payment_value").alias("pay_value"),
        F.col("payment_installments").alias("inst_sum"),
        F.col("payment_installments").isNotNull().cast("int").alias("inst_cnt"),
        F.array(F.struct(F.col("payment_type").alias("type"), F.lit(1).alias("rows"))).alias("types"),
    )
    parts = [_shaped(part, f"{ORDERS}, newer int") for part in (orders, items, payments)]
    return reduce(DataFrame.union, parts).where("order_id IS NOT NULL").withColumn("arrived", F.lit(True))


def _merged_orders(rows: DataFrame) -> DataFrame:
    """One row per order.  The newest row of the orders table counts, every payment, and each item once.

    ``rows`` are dealt into buckets by order.  ``changed`` tells whether the batch had rows of the order,
    and ``earlier_customer_id`` whose it was before, if it has gone to another account.
    """
    found = rows.groupBy("bucket", "order_id").agg(
        F.max_by(F.struct("customer_id", "order_purchase_timestamp"), "newer").alias("row"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
        *[F.sum(name).alias(name) for name in ("pay_rows", "pay_value", "inst_sum", "inst_cnt")],
        F.flatten(F.collect_list("types")).alias("found_types"),
        F.bool_or("arrived").alias("changed"),
        F.max(F.when(F.col("newer") == 0, F.col("customer_id"))).alias("before"),
    )
    rows_of = lambda kind: F.aggregate(
        F.filter("found_types", lambda x: x["type"].eqNullSafe(kind)), F.lit(0).cast("long"), lambda n, x: n + x["rows"]
    )
    types = F.transform(F.array_distinct("found_types.type"), lambda kind: F.struct(kind.alias("type"), rows_of(kind).alias("rows")))
    earlier = F.when(~F.col("before").eqNullSafe(F.col("row.customer_id")), F.col("before")).alias("earlier_customer_id")
    return _shaped(found.select("*", "row.*", types.alias("types"), earlier), f"bucket int, {MERGED_ORDERS}")


def _merged_accounts(rows: DataFrame) -> DataFrame:
    """The newest row of each account in ``rows``, dealt into buckets; ``changed`` if it came with the batch."""
    row = F.max_by(F.struct("customer_unique_id", "customer_city", "customer_state"), "arrived").alias("row")
    found = rows.groupBy("bucket", "customer_id").agg(row, F.bool_or("arrived").alias("changed"))
    return _shaped(found.select("*", "row.*"), f"bucket int, {MERGED_ACCOUNTS}")


def _person_owner() -> F.Column:
    """Persons own their purchases; those of accounts without a person have one owner together."""
    return F.coalesce(F.concat(F.lit("person "), "customer_unique_id"), F.lit("nobody"))


def _owned(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders with their account and owner.  An account that isn't known yet owns its orders itself."""
    joined = orders.where("customer_id IS NOT NULL").join(accounts.withColumn("known", F.lit(True)), "customer_id", "left")
    return joined.withColumn("owner", F.when(F.col("known"), _person_owner()).otherwise(F.concat(F.lit("account "), "customer_id")))


def _features(purchases: DataFrame) -> DataFrame:
    """The feature rows of all persons in ``purchases``, with their owner."""
    lines = F.when(F.size("items") > 0, F.size("items"))
    known = with_person_key(purchases.where("NOT startswith(owner, 'account ')").withColumn("lines", lines))
    types = known.select("_pk", "_pnull", F.inline("types")).where("type IS NOT NULL")
    types = types.groupBy("_pk", "_pnull", "type").agg(F.sum("rows").alias("rows"))
    usual = types.groupBy("_pk", "_pnull").agg(F.min_by("type", F.struct(-F.col("rows"), F.col("type"))).alias("preferred_payment_type"))
    found = profile_of_orders(known).join(usual, ["_pk", "_pnull"], "left")
    return _shaped(found.withColumn("owner", _person_owner()), PERSONS)


def take_in(store: BucketStore, name: str, t: Tables) -> None:
    """Bring the store up to date with one batch of rows of the four tables."""
    arrived = _arrived(t)
    buckets = store.buckets(arrived, "order_id")
    stored = store.read("orders", ORDERS, buckets).withColumns({"newer": F.lit(0), "arrived": F.lit(False)})
    store.write("orders", _merged_orders(store.dealt(stored.union(arrived), "order_id")), "order_id", buckets)
    changed = store.read("orders", MERGED_ORDERS, buckets).where("changed")

    accounts = _shaped(t.customers, ACCOUNTS).where("customer_id IS NOT NULL")
    left = changed.select(F.col("earlier_customer_id").alias("customer_id"))
    before = left.union(accounts.select("customer_id")).where("customer_id IS NOT NULL")
    involved = store.buckets(before.union(changed.select("customer_id").where("customer_id IS NOT NULL")), "customer_id")
    old_accounts = store.read("accounts", ACCOUNTS, involved)
    buckets = store.buckets(accounts, "customer_id")
    stored = store.read("accounts", ACCOUNTS, buckets).withColumn("arrived", F.lit(False))
    together = stored.union(accounts.withColumn("arrived", F.lit(True)))
    store.write("accounts", _merged_accounts(store.dealt(together, "customer_id")), "customer_id", buckets)
    renewed = store.read("accounts", MERGED_ACCOUNTS, buckets).where("changed").drop("changed")

    added = _shaped(_owned(changed, store.read("accounts", ACCOUNTS, involved)), PURCHASES).persist()
    owners = [added.select("owner"), _owned(before, old_accounts).select("owner"), renewed.select(_person_owner().alias("owner"))]
    buckets = store.buckets(reduce(DataFrame.union, owners), "owner")
    kept = store.read("purchases", PURCHASES, buckets).join(changed.select("order_id"), "order_id", "left_anti")
    # Purchases of a changed account may move to another person or place.
    place = F.struct(_person_owner().alias("owner"), *PLACE[1:])
    kept = kept.join(renewed.select("customer_id", place.alias("new")), "customer_id", "left")
    kept = kept.withColumns({c: F.when(F.col("new").isNotNull(), F.col("new")[c]).otherwise(F.col(c)) for c in PLACE})
    store.write("purchases", _shaped(kept, PURCHASES).union(added), "owner", buckets)
    added.unpersist()
    store.write("persons", _features(store.read("purchases", PURCHASES, buckets)), "owner", buckets)
    store.commit(name)


def customers_curated_incremental(spark: SparkSession, root: str, batches: Mapping[str, Tables], count: int = 32) -> DataFrame:
    """Take in the batches that the store at ``root`` lacks, in their order, and return its person table.

    The table is that of :func:`bazaar.operators.customers.customers_curated` over all rows taken in.
    Rows may come in any order, items and payments also before their order and orders before their
    account.  An account or order that comes again replaces its earlier row.  Repeated item lines count
    once and every payment row counts.  A run that stopped continues with the batch it was at.
    """
    store = BucketStore(spark, root, count)
    for name, t in batches.items():
        if name not in store.batches:
            take_in(store, name, t)
    return store.read("persons", PERSONS).select(*CUSTOMERS_CURATED_COLUMNS)
