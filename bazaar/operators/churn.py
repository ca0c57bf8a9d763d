"""Churn labels, recency-frequency-monetary features and category spend.

Two clocks are involved, as in the published features:

* :func:`churn_label` measures from a reference date ``as_of``.
* :func:`churn_label_at_data_end` measures from the last purchase date in
  the data; it labels the rows of :func:`churn_features`.

Labels compare calendar dates (``datediff``); ``recency`` truncates the
elapsed time from the latest purchase to ``as_of`` at midnight to whole
days.  In the features ``total_orders`` counts item lines and
``frequency`` equals it, as published.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.functions.columns import MICROS_PER_DAY, flag, mean_of_sum, micros_between, month_start
from bazaar.operators.kpis import account_orders, categorized_products
from bazaar.tables import Tables, keys_of

CHURN_FEATURES_COLUMNS = [
    "customer_id",
    "total_orders",
    "total_spent",
    "avg_order_value",
    "distinct_products",
    "recency",
    "frequency",
    "customer_state",
    "churned",
]


def as_of_date(as_of: dt.date | str | None) -> dt.date:
    """The reference date: a date, an ISO string, or today when None."""
    if as_of is None:
        return dt.date.today()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def _last_purchase_date(t: Tables) -> DataFrame:
    return account_orders(t, items=False).select("customer_id", F.col("last_purchase").cast("date").alias("last_date"))


def _label(customers: DataFrame, last: DataFrame, reference, days: int) -> DataFrame:
    return customers.select("customer_id").join(last, "customer_id", "left").select(
        "customer_id", flag(F.datediff(reference, F.col("last_date")) > days).alias("churned")
    )


def churn_label(t: Tables, as_of: dt.date | str | None = None, days: int = 90) -> DataFrame:
    """1 for customers whose last order date is more than ``days`` days before ``as_of``.

    Customers without dated orders get 0; exactly ``days`` days gives 0.
    """
    return _label(t.customers, _last_purchase_date(t), F.lit(as_of_date(as_of)), days)


def churn_label_at_data_end(t: Tables, days: int = 90) -> DataFrame:
    """As :func:`churn_label`, measured from the latest purchase date over all orders.

    The data end is a one-row aggregate, attached to every customer by a
    broadcast cross join.
    """
    end = t.orders.agg(F.max("order_purchase_timestamp").cast("date").alias("end_date"))
    last = _last_purchase_date(t).crossJoin(F.broadcast(end))
    return (
        t.customers.select("customer_id")
        .join(last, "customer_id", "left")
        .select("customer_id", flag(F.datediff("end_date", "last_date") > days).alias("churned"))
    )


def customer_rfm(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Item-line count, spend, mean item price, distinct products and recency per order customer.

    Lines are first grouped per (customer, product), which makes the
    distinct product count a plain count at the customer level.  They are
    shuffled once, by customer, for both groupings.
    """
    # Midnight of the reference date as a wall-clock value; a string cast
    # involves no time zone (a Python datetime literal would).
    ref = F.lit(f"{as_of_date(as_of).isoformat()} 00:00:00").cast("timestamp_ntz")
    lines = t.lines("order_id", "product_id", "price").join(
        t.orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id"
    )
    wanted = lines.select("customer_id", "product_id", "price", "order_purchase_timestamp")
    per_product = wanted.repartition("customer_id").groupBy("customer_id", "product_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("price").alias("s"),
        F.count("price").alias("np"),
        F.max("order_purchase_timestamp").alias("last_ts"),
    )
    per_customer = per_product.groupBy("customer_id").agg(
        F.sum("n").alias("total_orders"),
        F.sum("s").cast("decimal(28,2)").alias("total_spent"),
        F.sum("np").alias("priced"),
        F.count("product_id").alias("distinct_products"),
        F.max("last_ts").alias("last_ts"),
    )
    recency = (micros_between("last_ts", ref) / F.lit(float(MICROS_PER_DAY))).cast("long").cast("double")
    return per_customer.select(
        "customer_id",
        "total_orders",
        "total_spent",
        mean_of_sum(F.col("total_spent"), F.col("priced")).alias("avg_order_value"),
        "distinct_products",
        recency.alias("recency"),
        F.col("total_orders").cast("double").alias("frequency"),
    )


def churn_features(t: Tables, as_of: dt.date | str | None = None, days: int = 90) -> DataFrame:
    """RFM features, state and data-end churn label for existing customers who bought items."""
    return (
        customer_rfm(t, as_of)
        .join(t.customers.select("customer_id", "customer_state"), "customer_id")
        .join(churn_label_at_data_end(t, days), "customer_id", "left")
        .where(F.col("total_orders") > 0)
        .select(*CHURN_FEATURES_COLUMNS)
    )


def customer_monthly_frequency(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Item lines per month since the first purchase, for existing customers who bought items.

    ``months`` counts whole months from the first purchase with items to midnight of ``as_of``
    (NULL without a purchase time).  Within the first month, ``frequency`` is the number of lines.
    """
    ref = F.lit(f"{as_of_date(as_of).isoformat()} 00:00:00").cast("timestamp_ntz")
    lines = t.lines("order_id").groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    per_customer = (
        lines.join(t.orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("total_orders"), F.min("order_purchase_timestamp").alias("first"))
        .join(keys_of(t.customers, "customer_id"), "customer_id", "left_semi")
    )
    month = lambda ts: F.year(ts) * 12 + F.month(ts)
    within = lambda ts: micros_between(month_start(ts), ts)
    first = F.col("first")
    unfinished = F.when((first <= ref) & (within(first) > within(ref)), 1).when((first > ref) & (within(first) < within(ref)), -1)
    months = month(ref) - month(first) - unfinished.otherwise(0)
    return per_customer.withColumn("months", months.cast("int")).select(
        "customer_id",
        "total_orders",
        "months",
        F.when(F.col("months") >= 1, F.col("total_orders") / F.col("months")).otherwise(F.col("total_orders")).cast("double").alias("frequency"),
    )


def customer_category_spend(t: Tables) -> DataFrame:
    """Item spend per (order customer, English category); untranslated categories pool under NULL."""
    per_product = (
        t.lines("order_id", "product_id", "price")
        .join(t.orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_id")
        .agg(F.sum("price").alias("spent"))
    )
    cats = categorized_products(t).select("product_id", F.col("english").alias("category"))
    return (
        per_product.join(cats, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("spent").cast("decimal(28,2)").alias("category_spent"))
    )


def top_k_categories(t: Tables, k: int = 5) -> DataFrame:
    """The ``k`` categories with the largest item spend; the NULL pool can rank.

    Ties go to the smaller category, NULL first.  The ranking window runs
    over at most ``k`` rows left by the top-k limit.
    """
    order = [F.desc("total_spent"), F.asc_nulls_first("category")]
    top = (
        customer_category_spend(t)
        .groupBy("category")
        .agg(F.sum("category_spent").cast("decimal(28,2)").alias("total_spent"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "category", "total_spent"
    )


def spend_column_name(category: str | None) -> str:
    """``spend_<category>``, with ``spend_unknown`` for the NULL pool."""
    return "spend_unknown" if category is None else f"spend_{category}"


def top_category_spend(t: Tables, k: int = 5) -> DataFrame:
    """One row per customer with items in a known product: a zero-filled spend column per top category.

    The ``k`` category names are read to the driver to name the columns
    (``k`` rows); the spend itself is a conditional sum per customer.
    """
    cats = [r["category"] for r in top_k_categories(t, k).orderBy("rank").collect()]
    spend = customer_category_spend(t)
    cols = [
        F.coalesce(
            F.sum(F.when(F.col("category").eqNullSafe(F.lit(c).cast("string")), F.col("category_spent"))),
            F.lit(0),
        )
        .cast("decimal(28,2)")
        .alias(spend_column_name(c))
        for c in cats
    ]
    if not cols:
        return spend.select("customer_id").distinct()
    return spend.groupBy("customer_id").agg(*cols)


AS_OF_TEST = "2023-10-01"

CHURN_LABEL_SQL = f"""
SELECT c.customer_id,
       CASE WHEN DATE '{AS_OF_TEST}' - CAST(max(o.order_purchase_timestamp) AS DATE) > 90 THEN 1 ELSE 0 END AS churned
FROM customers c LEFT JOIN market_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id
"""

CHURN_LABEL_AT_DATA_END_SQL = """
WITH e AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) AS end_date FROM market_orders)
SELECT c.customer_id,
       CASE WHEN (SELECT end_date FROM e) - CAST(max(o.order_purchase_timestamp) AS DATE) > 90 THEN 1 ELSE 0 END
         AS churned
FROM customers c LEFT JOIN market_orders o ON c.customer_id = o.customer_id
GROUP BY c.customer_id
"""

CHURN_FEATURES_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM order_items),
lab AS ({CHURN_LABEL_AT_DATA_END_SQL}),
f AS (
  SELECT o.customer_id, count(*) AS total_orders, sum(i.price) AS total_spent,
         CAST(sum(i.price) AS DOUBLE) / count(i.price) AS avg_order_value,
         count(DISTINCT i.product_id) AS distinct_products,
         CAST(trunc((epoch_us(TIMESTAMP '{AS_OF_TEST} 00:00:00') - epoch_us(max(o.order_purchase_timestamp)))
                    / 86400000000.0) AS DOUBLE) AS recency,
         CAST(count(*) AS DOUBLE) AS frequency
  FROM market_orders o JOIN i ON o.order_id = i.order_id
  GROUP BY o.customer_id)
SELECT f.customer_id, f.total_orders, f.total_spent, f.avg_order_value, f.distinct_products,
       f.recency, f.frequency, c.customer_state, lab.churned
FROM f JOIN customers c ON f.customer_id = c.customer_id
LEFT JOIN lab ON f.customer_id = lab.customer_id
"""

CUSTOMER_CATEGORY_SPEND_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT o.customer_id, t.product_category_name_english AS category, sum(i.price) AS category_spent
FROM i JOIN market_orders o ON i.order_id = o.order_id
JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1, 2
"""

TOP_K_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC, category ASC NULLS FIRST) AS INTEGER) AS rank,
       category, total_spent
FROM (SELECT category, sum(category_spent) AS total_spent FROM ({CUSTOMER_CATEGORY_SPEND_SQL}) GROUP BY category)
ORDER BY total_spent DESC, category ASC NULLS FIRST
LIMIT 5
"""

CUSTOMER_MONTHLY_FREQUENCY_SQL = f"""
WITH i AS (SELECT DISTINCT * FROM order_items),
b AS (
  SELECT o.customer_id, count(*) AS total_orders,
         datesub('month', min(o.order_purchase_timestamp), TIMESTAMP '{AS_OF_TEST}') AS months
  FROM i JOIN market_orders o ON i.order_id = o.order_id
  WHERE o.customer_id IN (SELECT customer_id FROM customers) GROUP BY o.customer_id)
SELECT customer_id, total_orders, months,
       CASE WHEN months >= 1 THEN total_orders / months ELSE total_orders END AS frequency FROM b
"""
