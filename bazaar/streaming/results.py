"""Streaming versions of the counts, revenue, review table and order features.

Each job reads its table(s) as file streams from a landing folder, keeps a
stateful aggregation current (no watermark: late rows are never dropped,
so state holds one entry per key), stores changed keys through
:mod:`bazaar.streaming.changelog`, and returns the current result table.
After a stream has delivered whole tables, each result equals its batch
counterpart.  A job run again with the same ``root`` resumes from its
checkpoint and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaar import schemas
from bazaar.functions.columns import month_start
from bazaar.operators.orders import ORDERS_CURATED_COLUMNS, basket_columns, order_outlier_flags, order_timings
from bazaar.operators.reviews import REVIEW_COLUMNS, REVIEW_PREFERENCE
from bazaar.streaming.changelog import current, sink_paths, stream_table, write_changes
from bazaar.tables import read_table

MONTH_COUNTS = T.StructType([T.StructField("month", T.TimestampNTZType()), T.StructField("num_orders", T.LongType())])
TYPE_COUNTS = T.StructType([T.StructField("payment_type", T.StringType()), T.StructField("num_payments", T.LongType())])
STATE_REVENUE = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("total_revenue", T.DecimalType(28, 2))]
)
ORDERS_CURATED_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        *[T.StructField(c, T.DoubleType()) for c in
          ["hours_to_approval", "days_to_carrier", "days_carrier_to_customer", "days_est_vs_actual"]],
        T.StructField("order_items_value", T.DecimalType(28, 2)),
        T.StructField("freight_value", T.DecimalType(28, 2)),
        T.StructField("freight_ratio", T.DoubleType()),
        *[T.StructField(c, T.LongType()) for c in ["distinct_sellers", "distinct_products", "total_items"]],
        T.StructField("max_installments", T.IntegerType()),
        T.StructField("primary_payment_type", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in
          ["freight_ratio_outlier", "neg_days_to_carrier", "neg_days_carrier_to_customer"]],
    ]
)


def stream_orders_per_month(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """Orders per purchase month, kept current as order files arrive (late rows count in their month)."""
    orders = stream_table(spark, landing, "market_orders", schemas.ORDERS, max_files)
    counts = orders.groupBy(month_start("order_purchase_timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("num_orders")
    )
    sink, ckpt = sink_paths(root, "orders_per_month")
    write_changes(counts, sink, ckpt)
    return current(spark, sink, ["month"], ["month", "num_orders"], MONTH_COUNTS)


def stream_payments_distribution(
    spark: SparkSession, landing: str, root: str, max_files: int | None = None
) -> DataFrame:
    """Payment rows per payment type (repeats included), kept current as payment files arrive."""
    pays = stream_table(spark, landing, "order_payments", schemas.ORDER_PAYMENTS, max_files)
    counts = pays.groupBy("payment_type").agg(F.count(F.lit(1)).alias("num_payments"))
    sink, ckpt = sink_paths(root, "payments_distribution")
    write_changes(counts, sink, ckpt)
    return current(spark, sink, ["payment_type"], ["payment_type", "num_payments"], TYPE_COUNTS)


def stream_revenue_by_state(
    spark: SparkSession, landing: str, tables: str, root: str, max_files: int | None = None
) -> DataFrame:
    """Item revenue per customer state from streamed item lines joined to the current orders and customers.

    A repeated ``(order_id, order_item_id)`` line is dropped by streaming
    de-duplication however late it arrives, so its key stays in state.
    """
    items = stream_table(spark, landing, "order_items", schemas.ORDER_ITEMS, max_files)
    orders = read_table(spark, tables, "market_orders").select("order_id", "customer_id")
    customers = read_table(spark, tables, "customers").select(
        "customer_id", F.col("customer_state").alias("state")
    )
    revenue = (
        items.dropDuplicates(["order_id", "order_item_id"])
        .join(orders, "order_id")
        .join(customers, "customer_id")
        .groupBy("state")
        .agg(F.sum("price").cast("decimal(28,2)").alias("total_revenue"))
    )
    sink, ckpt = sink_paths(root, "revenue_by_state")
    write_changes(revenue, sink, ckpt)
    return current(spark, sink, ["state"], ["state", "total_revenue"], STATE_REVENUE)


def _preference_key():
    """Sort key of the review preference order, NULL before any value in each part."""
    parts = []
    for c in REVIEW_PREFERENCE:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def stream_reviews_upsert(spark: SparkSession, landing: str, root: str, max_files: int | None = None) -> DataFrame:
    """One review per review_id, replaced whenever a preferred row for the id arrives."""
    reviews = stream_table(spark, landing, "order_reviews", schemas.ORDER_REVIEWS, max_files)
    values = [c for c in REVIEW_COLUMNS if c != "review_id"]
    best = reviews.groupBy("review_id").agg(F.min_by(F.struct(*values), _preference_key()).alias("_r"))
    rows = best.select("review_id", *[F.col(f"_r.{c}").alias(c) for c in values])
    sink, ckpt = sink_paths(root, "reviews")
    write_changes(rows, sink, ckpt)
    return current(spark, sink, ["review_id"], REVIEW_COLUMNS, schemas.ORDER_REVIEWS)


_ORDER_FIELDS = [f.name for f in schemas.ORDERS.fields]


def _recompute_orders(batch: DataFrame) -> DataFrame:
    """Order features of the orders updated in a micro-batch, from their running summaries."""
    known = batch.where(F.col("o").isNotNull())
    timed = order_timings(known.select("o.*"))
    summaries = known.select(
        F.col("o.order_id").alias("order_id"),
        "price_sum",
        "freight_sum",
        "lines",
        "distinct_sellers",
        "distinct_products",
        "payment_rows",
        "max_installments",
        "primary_payment_type",
    )
    joined = timed.join(summaries, "order_id").select(*timed.columns, *basket_columns())
    return order_outlier_flags(joined).select(*ORDERS_CURATED_COLUMNS)


def stream_orders_curated_upsert(
    spark: SparkSession, landing: str, root: str, max_files: int | None = None
) -> DataFrame:
    """The order feature table kept current while orders, items and payments arrive in any interleaving.

    State per order is a fixed set of running summaries, never the order's
    rows: item lines, (order, seller) and (order, product) pairs first pass
    streaming de-duplication (state per line or pair, spread by key), then
    one aggregation per order keeps the order row, price and freight sums,
    line, seller, product and payment-row counts, the maximum instalments
    and the payment-type mode.  Every order touched in a micro-batch is
    recomputed from its summaries and stored; orders whose own row has not
    arrived yet wait until it does.
    """
    o = stream_table(spark, landing, "market_orders", schemas.ORDERS, max_files)
    i = stream_table(spark, landing, "order_items", schemas.ORDER_ITEMS, max_files)
    p = stream_table(spark, landing, "order_payments", schemas.ORDER_PAYMENTS, max_files)
    lines = i.dropDuplicates(["order_id", "order_item_id"]).select(
        "order_id", "price", "freight_value", F.lit(1).alias("line")
    )
    sellers = (
        i.where(F.col("seller_id").isNotNull()).select("order_id", "seller_id").dropDuplicates()
        .select("order_id", F.lit(1).alias("seller"))
    )
    products = (
        i.where(F.col("product_id").isNotNull()).select("order_id", "product_id").dropDuplicates()
        .select("order_id", F.lit(1).alias("product"))
    )
    pays = p.select("order_id", F.lit(1).alias("payment"), "payment_installments", "payment_type")
    heads = o.select("order_id", F.struct(*[F.col(c) for c in _ORDER_FIELDS]).alias("o"))
    merged = heads
    for part in (lines, sellers, products, pays):
        merged = merged.unionByName(part, allowMissingColumns=True)
    state = merged.groupBy("order_id").agg(
        F.max("o").alias("o"),
        F.sum("price").alias("price_sum"),
        F.sum("freight_value").alias("freight_sum"),
        F.count("line").alias("lines"),
        F.count("seller").alias("distinct_sellers"),
        F.count("product").alias("distinct_products"),
        F.count("payment").alias("payment_rows"),
        F.max("payment_installments").alias("max_installments"),
        F.mode("payment_type", deterministic=True).alias("primary_payment_type"),
    )
    sink, ckpt = sink_paths(root, "orders_curated")
    write_changes(state, sink, ckpt, transform=_recompute_orders)
    return current(spark, sink, ["order_id"], ORDERS_CURATED_COLUMNS, ORDERS_CURATED_SCHEMA)
