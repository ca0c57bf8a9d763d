"""Operational reports: integrity, payment reconciliation, delivery, reviews and distributions.

Each report is one or a few aggregations over the base tables.  Exact
quantiles use the distributed ranking in :mod:`bazaar.functions.ranking`;
approximate ones use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``)
which aggregate map-side with bounded memory per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import MICROS_PER_DAY, mean_of_sum, micros_between, month_start
from bazaar.functions.ranking import exact_quantiles
from bazaar.operators.kpis import categorized_products
from bazaar.tables import Tables, keys_of

EXACT = "decimal(20,0)"
APPROX_ACCURACY = 100_000


def freight_ratio_values(t: Tables) -> DataFrame:
    """The non-NULL per-order freight-to-price ratios of the order feature table.

    The ratio depends on the order's item lines only, so it is computed from
    per-order item sums of the orders that exist, without the payment side
    of the feature table.
    """
    sums = t.lines("order_id", "price", "freight_value").groupBy("order_id").agg(F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
    ratio = F.try_divide(F.col("f").cast("double"), F.nullif(F.col("p"), F.lit(0)).cast("double"))
    return (
        sums.join(keys_of(t.orders, "order_id"), "order_id", "left_semi")
        .select(ratio.alias("freight_ratio"))
        .where(F.col("freight_ratio").isNotNull())
    )


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample deviation, minimum, exact interpolated quartiles and maximum of non-NULL values."""
    values = df.select(column).where(F.col(column).isNotNull())
    stats = values.agg(
        F.count(column).alias("count"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        F.max(column).alias("max"),
    )
    quartiles = exact_quantiles(values, column, [0.25, 0.5, 0.75], names=["q25", "q50", "q75"])
    return stats.crossJoin(quartiles).select("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def freight_ratio_profile(t: Tables) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles of the freight ratio."""
    return profile_column(freight_ratio_values(t), "freight_ratio")


def orphan_rows_report(t: Tables) -> DataFrame:
    """Rows whose references lead nowhere and entities lacking children, one row per rule."""
    orders = t.orders.select("order_id")

    def missing(df: DataFrame, key: str, ref: DataFrame, ref_key: str) -> DataFrame:
        # Rows are counted per key first, so that a frequent key is a single row in the join.
        r = ref.select(F.col(ref_key).alias(key)).distinct()
        return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).join(r, key, "left_anti")

    rules = {
        "items_without_order": missing(t.lines("order_id"), "order_id", orders, "order_id"),
        "items_without_product": missing(t.lines("product_id"), "product_id", t.products, "product_id"),
        "items_without_seller": missing(t.lines("seller_id"), "seller_id", t.sellers, "seller_id"),
        "payments_without_order": missing(t.payments, "order_id", orders, "order_id"),
        "reviews_without_order": missing(t.reviews_raw, "order_id", orders, "order_id"),
        "orders_without_customer": missing(t.orders, "customer_id", t.customers, "customer_id"),
        "orders_without_items": missing(orders, "order_id", t.items_raw, "order_id"),
        "orders_without_payments": missing(orders, "order_id", t.payments, "order_id"),
        "orders_without_reviews": missing(orders, "order_id", t.reviews_raw, "order_id"),
        "customers_without_orders": missing(t.customers, "customer_id", t.orders, "customer_id"),
        "untranslated_categories": missing(
            t.products.where(F.col("product_category_name").isNotNull()).select("product_category_name").distinct(),
            "product_category_name",
            t.translation,
            "product_category_name",
        ),
    }
    counts = [df.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("violations")).select(F.lit(rule).alias("rule"), "violations")
              for rule, df in rules.items()]
    return reduce(lambda a, b: a.unionByName(b), counts)


ORPHAN_ROWS_REPORT_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT 'items_without_order' AS rule, count(*) AS violations FROM i
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'items_without_product', count(*) FROM i
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
UNION ALL SELECT 'items_without_seller', count(*) FROM i
  WHERE seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
UNION ALL SELECT 'payments_without_order', count(*) FROM order_payments
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'reviews_without_order', count(*) FROM order_reviews
  WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM market_orders WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_customer', count(*) FROM market_orders
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'orders_without_items', count(*) FROM market_orders
  WHERE order_id NOT IN (SELECT order_id FROM i WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_payments', count(*) FROM market_orders
  WHERE order_id NOT IN (SELECT order_id FROM order_payments WHERE order_id IS NOT NULL)
UNION ALL SELECT 'orders_without_reviews', count(*) FROM market_orders
  WHERE order_id NOT IN (SELECT order_id FROM order_reviews WHERE order_id IS NOT NULL)
UNION ALL SELECT 'customers_without_orders', count(*) FROM customers
  WHERE customer_id NOT IN (SELECT customer_id FROM market_orders WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'untranslated_categories', count(DISTINCT product_category_name) FROM products
  WHERE product_category_name IS NOT NULL
    AND product_category_name NOT IN (SELECT product_category_name FROM category_translation)
"""


def order_payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose payments differ from their item prices plus freight (NULL amounts count 0)."""
    items = t.lines("order_id", "price", "freight_value").groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))).alias("it")
    )
    pays = t.payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("pt"), F.count(F.lit(1)).alias("payment_rows")
    )
    zero = F.lit(0).cast("decimal(28,2)")
    joined = (
        t.orders.select("order_id")
        .join(items, "order_id", "left")
        .join(pays, "order_id", "left")
        .select(
            "order_id",
            F.coalesce(F.col("it").cast("decimal(28,2)"), zero).alias("items_total"),
            F.coalesce(F.col("pt").cast("decimal(28,2)"), zero).alias("payments_total"),
            F.coalesce("payment_rows", F.lit(0)).alias("payment_rows"),
        )
    )
    return joined.where(F.col("items_total") != F.col("payments_total")).select(
        "order_id",
        "items_total",
        "payments_total",
        (F.col("payments_total") - F.col("items_total")).alias("difference"),
        "payment_rows",
    )


ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
it AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS s FROM i GROUP BY order_id),
pt AS (SELECT order_id, sum(payment_value) AS s, count(*) AS n FROM order_payments GROUP BY order_id),
j AS (
  SELECT o.order_id, coalesce(it.s, 0) AS items_total, coalesce(pt.s, 0) AS payments_total,
         coalesce(pt.n, 0) AS payment_rows
  FROM market_orders o LEFT JOIN it ON o.order_id = it.order_id LEFT JOIN pt ON o.order_id = pt.order_id)
SELECT order_id, items_total, payments_total, payments_total - items_total AS difference, payment_rows
FROM j WHERE items_total <> payments_total
"""


def _delivered_by_state(t: Tables) -> DataFrame:
    return t.orders.where(F.col("order_delivered_customer_date").isNotNull()).join(
        t.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"
    )


def late_delivery_rate_by_state(t: Tables) -> DataFrame:
    """Delivered orders, orders delivered after the estimate, late share and mean delivery days per state."""
    delivered = _delivered_by_state(t)
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    days_us = micros_between("order_purchase_timestamp", "order_delivered_customer_date")
    agg = delivered.groupBy("state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_orders"),
        F.sum(days_us.cast(EXACT)).alias("_us"),
        F.count(days_us).alias("_n"),
    )
    return agg.select(
        "state",
        "delivered_orders",
        "late_orders",
        (F.col("late_orders") / F.col("delivered_orders")).alias("late_rate"),
        (mean_of_sum(F.col("_us"), F.col("_n")) / F.lit(float(MICROS_PER_DAY))).alias("avg_delivery_days"),
    )


LATE_DELIVERY_RATE_BY_STATE_SQL = """
SELECT c.customer_state AS state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / count(*) AS late_rate,
       CAST(sum(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) AS DOUBLE)
         / count(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp))
         / 86400000000.0 AS avg_delivery_days
FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1
"""


def review_score_by_category(t: Tables) -> DataFrame:
    """Reviews, mean score and share of low (1-2) scores per category of the reviewed orders.

    A review counts once per distinct category among its order's items.
    """
    cats = categorized_products(t).select("product_id", "category")
    order_cats = (
        t.lines("order_id", "product_id")
        .join(cats, "product_id", "left")
        .select("order_id", F.coalesce("category", F.lit("Unknown")).alias("category"))
        .distinct()
    )
    scored = t.reviews.select("order_id", "review_score").join(order_cats, "order_id")
    score = F.col("review_score")
    agg = scored.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(score).alias("_sum"),
        F.count(score).alias("_scored"),
        F.count_if(score.isin(1, 2)).alias("_low"),
    )
    return agg.select(
        "category",
        "reviews",
        mean_of_sum(F.col("_sum"), F.col("_scored")).alias("avg_score"),
        mean_of_sum(F.col("_low"), F.col("_scored")).alias("low_share"),
    )


REVIEW_SCORE_BY_CATEGORY_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date ASC NULLS FIRST, order_id ASC NULLS FIRST,
             review_answer_timestamp ASC NULLS FIRST, review_score ASC NULLS FIRST,
             review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1),
oc AS (
  SELECT DISTINCT i.order_id, coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category
  FROM i LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name)
SELECT oc.category, count(*) AS reviews,
       CAST(sum(r.review_score) AS DOUBLE) / nullif(count(r.review_score), 0) AS avg_score,
       CAST(count(*) FILTER (WHERE r.review_score IN (1, 2)) AS DOUBLE) / nullif(count(r.review_score), 0) AS low_share
FROM r JOIN oc ON r.order_id = oc.order_id
GROUP BY 1
"""


FREIGHT_RATIO_PROFILE_SQL = f"""
WITH v AS (
  SELECT CAST(fs AS DOUBLE) / CAST(nullif(ps, 0) AS DOUBLE) AS r FROM (
    SELECT order_id, sum(freight_value) AS fs, sum(price) AS ps FROM (SELECT DISTINCT * FROM order_items)
    GROUP BY order_id) WHERE order_id IN (SELECT order_id FROM market_orders))
SELECT count(r) AS count, avg(r) AS mean, stddev_samp(r) AS std, min(r) AS min,
       quantile_cont(r, 0.25) AS q25, quantile_cont(r, 0.5) AS q50, quantile_cont(r, 0.75) AS q75, max(r) AS max
FROM v WHERE r IS NOT NULL
"""


# --- approximate aggregates ------------------------------------------------------


def approx_customers_per_state(t: Tables, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customer ids per state (relative deviation ``rsd``)."""
    return t.customers.groupBy(F.col("customer_state").alias("state")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers")
    )


def approx_freight_ratio_quantiles(t: Tables, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact count and approximate quartiles and 90th percentile of the freight ratio."""
    values = freight_ratio_values(t)
    q = F.percentile_approx("freight_ratio", [0.25, 0.5, 0.75, 0.9], accuracy)
    return values.agg(F.count("freight_ratio").alias("count"), q.alias("_q")).select(
        "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])]
    )


def approx_delivery_days_by_state(t: Tables, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact order count and approximate median and 90th percentile delivery days per state."""
    days = (
        t.orders.join(t.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id")
        .select(
            "state",
            (micros_between("order_purchase_timestamp", "order_delivered_customer_date")
             / F.lit(float(MICROS_PER_DAY))).alias("days"),
        )
        .where(F.col("days").isNotNull())
    )
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return days.groupBy("state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "state", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def seller_scorecard(t: Tables) -> DataFrame:
    """Per seller: item revenue, orders, delivered and late orders, late share and mean review score.

    Lines are reduced to one row per (seller, order) first; an order counts
    as late when delivered after its estimate.  Each review of an order
    counts once for every seller in that order.  Sellers without lines
    report zeros and NULL means.
    """
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    orders = t.orders.select(
        "order_id",
        F.col("order_delivered_customer_date").isNotNull().alias("delivered"),
        F.coalesce(late, F.lit(False)).alias("late"),
    )
    reviews = t.reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"), F.count("review_score").alias("score_cnt")
    )
    per_order = (
        t.lines("order_id", "seller_id", "price").groupBy("seller_id", "order_id")
        .agg(F.sum("price").alias("revenue"))
        .join(orders, "order_id", "left")
        .join(reviews, "order_id", "left")
    )
    per_seller = per_order.groupBy("seller_id").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("item_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.coalesce("delivered", F.lit(False))).alias("delivered_orders"),
        F.count_if(F.coalesce("late", F.lit(False))).alias("late_orders"),
        F.sum("score_sum").alias("_ss"),
        F.sum("score_cnt").alias("_sc"),
    )
    return (
        t.sellers.select("seller_id")
        .join(per_seller, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("item_revenue", F.lit(0).cast("decimal(28,2)")).alias("item_revenue"),
            F.coalesce("orders", F.lit(0)).alias("orders"),
            F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
            F.coalesce("late_orders", F.lit(0)).alias("late_orders"),
            F.try_divide(F.col("late_orders").cast("double"), F.col("delivered_orders").cast("double")).alias(
                "late_share"
            ),
            mean_of_sum(F.col("_ss"), F.col("_sc")).alias("avg_review_score"),
        )
    )


SELLER_SCORECARD_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date ASC NULLS FIRST, order_id ASC NULLS FIRST,
             review_answer_timestamp ASC NULLS FIRST, review_score ASC NULLS FIRST,
             review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1),
so AS (SELECT seller_id, order_id, sum(price) AS revenue FROM i GROUP BY 1, 2),
agg AS (
  SELECT so.seller_id, sum(so.revenue) AS item_revenue, count(*) AS orders,
         count(*) FILTER (WHERE o.order_delivered_customer_date IS NOT NULL) AS delivered_orders,
         count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
         CAST(sum((SELECT sum(review_score) FROM r WHERE r.order_id = so.order_id)) AS DOUBLE)
           / nullif(sum((SELECT count(review_score) FROM r WHERE r.order_id = so.order_id)), 0) AS avg_review_score
  FROM so LEFT JOIN market_orders o ON so.order_id = o.order_id
  GROUP BY so.seller_id)
SELECT s.seller_id, coalesce(agg.item_revenue, 0) AS item_revenue, coalesce(agg.orders, 0) AS orders,
       coalesce(agg.delivered_orders, 0) AS delivered_orders, coalesce(agg.late_orders, 0) AS late_orders,
       CAST(agg.late_orders AS DOUBLE) / nullif(agg.delivered_orders, 0) AS late_share, agg.avg_review_score
FROM sellers s LEFT JOIN agg ON s.seller_id = agg.seller_id
"""


def _latest_purchase(t: Tables) -> DataFrame:
    """One row: the latest purchase time, up to which the data tell what happened."""
    return t.orders.agg(F.max("order_purchase_timestamp").alias("_end"))


def _passed(since: str, days: int) -> F.Column:
    """Whether ``days`` whole days lie between ``since`` and the latest purchase."""
    return micros_between(since, "_end") >= F.lit(days * MICROS_PER_DAY)


def repeat_purchase_by_cohort(t: Tables, days: int = 90) -> DataFrame:
    """Per first-purchase month: persons, persons ordering again within ``days`` days, and their share.

    A person's orders are those of their existing customer accounts with a
    purchase time; "again" means another order placed after the first one
    and at most ``days`` whole days (by wall clock) later.  Both are NULL
    until every person of the month has had that time before the latest purchase.
    """
    ts = F.col("order_purchase_timestamp")
    po = (
        t.orders.where(ts.isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
    )
    first = po.groupBy("customer_unique_id").agg(F.min(ts).alias("first_ts"))
    window = F.lit(days * MICROS_PER_DAY)
    gap = micros_between("first_ts", "order_purchase_timestamp")
    per_person = (
        po.join(first, "customer_unique_id")
        .groupBy("customer_unique_id", "first_ts")
        .agg(F.count_if((gap > 0) & (gap <= window)).alias("_again"))
    )
    months = per_person.groupBy(month_start("first_ts").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("_again") > 0).alias("_again"), F.max("first_ts").alias("_last")
    )
    known = _passed("_last", days)
    return months.crossJoin(F.broadcast(_latest_purchase(t))).select(
        "cohort_month",
        "persons",
        F.when(known, F.col("_again")).alias("repeat_persons"),
        F.when(known, F.col("_again") / F.col("persons")).alias("repeat_rate"),
    )


REPEAT_PURCHASE_BY_COHORT_SQL = """
WITH po AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, c.customer_unique_id AS person
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
f AS (SELECT person, min(ts) AS first_ts FROM po GROUP BY person),
p AS (
  SELECT f.person, f.first_ts,
         count(*) FILTER (WHERE epoch_us(po.ts) - epoch_us(f.first_ts) > 0
                            AND epoch_us(po.ts) - epoch_us(f.first_ts) <= 90 * 86400000000) AS again
  FROM f JOIN po ON f.person = po.person GROUP BY f.person, f.first_ts)
SELECT CAST(date_trunc('month', first_ts) AS TIMESTAMP) AS cohort_month, count(*) AS persons,
       CASE WHEN max(first_ts) + INTERVAL 90 DAY <= last THEN count(*) FILTER (WHERE again > 0) END AS repeat_persons,
       repeat_persons / count(*) AS repeat_rate
FROM p, (SELECT max(order_purchase_timestamp) AS last FROM market_orders) GROUP BY 1, last
"""


EARTH_RADIUS_KM = 6371.0


def all_zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix over all geolocation points (repeats add weight)."""
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng")
    )


def haversine_km(lat1, lng1, lat2, lng2) -> F.Column:
    """Great-circle distance in kilometres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = F.radians(lat2) - F.radians(lat1), F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))  # rounding may pass 1


def freight_by_distance_band(t: Tables, band_km: float = 100.0) -> DataFrame:
    """Item lines, freight and freight-to-price ratio per band of seller-to-customer distance.

    The distance runs between the seller's and the customer's zip centroids
    (all geolocation points of the zip); lines whose order, customer,
    seller or either centroid is missing are left out.  ``band_start_km``
    is the lower edge of a ``band_km``-wide band.
    """
    cents = all_zip_centroids(t.geolocation)
    cust = t.customers.select("customer_id", "customer_zip_code_prefix").join(
        cents.select(F.col("zip").alias("customer_zip_code_prefix"), F.col("lat").alias("c_lat"),
                     F.col("lng").alias("c_lng")),
        "customer_zip_code_prefix",
    )
    sell = t.sellers.select("seller_id", "seller_zip_code_prefix").join(
        cents.select(F.col("zip").alias("seller_zip_code_prefix"), F.col("lat").alias("s_lat"),
                     F.col("lng").alias("s_lng")),
        "seller_zip_code_prefix",
    )
    lines = (
        t.lines("order_id", "seller_id", "price", "freight_value")
        .join(t.orders.select("order_id", "customer_id"), "order_id")
        .join(cust.select("customer_id", "c_lat", "c_lng"), "customer_id")
        .join(sell.select("seller_id", "s_lat", "s_lng"), "seller_id")
        .where(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull()
               & F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull())
    )
    km = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    ratio = F.when(F.col("price") > 0, F.col("freight_value").cast("double") / F.col("price").cast("double"))
    return (
        lines.groupBy((F.floor(km / F.lit(float(band_km))) * F.lit(float(band_km))).alias("band_start_km"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("freight_value").cast("decimal(28,2)").alias("total_freight"),
            mean_of_sum(F.sum("freight_value"), F.count("freight_value")).alias("avg_freight"),
            F.avg(ratio).alias("avg_freight_ratio"),
        )
    )


FREIGHT_BY_DISTANCE_BAND_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
z AS (SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
      FROM geolocation GROUP BY 1),
l AS (
  SELECT i.price, i.freight_value, zc.lat AS c_lat, zc.lng AS c_lng, zs.lat AS s_lat, zs.lng AS s_lng
  FROM i JOIN market_orders o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN sellers s ON i.seller_id = s.seller_id
  JOIN z zc ON c.customer_zip_code_prefix = zc.zip
  JOIN z zs ON s.seller_zip_code_prefix = zs.zip
  WHERE zc.lat IS NOT NULL AND zc.lng IS NOT NULL AND zs.lat IS NOT NULL AND zs.lng IS NOT NULL),
d AS (
  SELECT *, 2 * 6371.0 * asin(sqrt(pow(sin((radians(c_lat) - radians(s_lat)) / 2), 2)
            + cos(radians(s_lat)) * cos(radians(c_lat)) * pow(sin((radians(c_lng) - radians(s_lng)) / 2), 2))) AS km
  FROM l)
SELECT floor(km / 100.0) * 100.0 AS band_start_km, count(*) AS lines, sum(freight_value) AS total_freight,
       CAST(sum(freight_value) AS DOUBLE) / nullif(count(freight_value), 0) AS avg_freight,
       avg(CASE WHEN price > 0 THEN CAST(freight_value AS DOUBLE) / CAST(price AS DOUBLE) END) AS avg_freight_ratio
FROM d GROUP BY 1
"""


def review_response_hours_by_score(t: Tables) -> DataFrame:
    """Per review score and creation month: reviews, answered reviews and mean hours to the answer."""
    hours_us = micros_between("review_creation_date", "review_answer_timestamp")
    return (
        t.reviews.groupBy("review_score", month_start("review_creation_date").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(hours_us).alias("answered"),
            F.sum(hours_us.cast(EXACT)).alias("_us"),
        )
        .select(
            "review_score",
            "month",
            "reviews",
            "answered",
            (mean_of_sum(F.col("_us"), F.col("answered")) / F.lit(3_600_000_000.0)).alias("avg_response_hours"),
        )
    )


REVIEW_RESPONSE_HOURS_BY_SCORE_SQL = """
WITH r AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date ASC NULLS FIRST, order_id ASC NULLS FIRST,
             review_answer_timestamp ASC NULLS FIRST, review_score ASC NULLS FIRST,
             review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1)
SELECT review_score, CAST(date_trunc('month', review_creation_date) AS TIMESTAMP) AS month, count(*) AS reviews,
       count(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) AS answered,
       CAST(sum(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) AS DOUBLE)
         / nullif(count(epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)), 0)
         / 3600000000.0 AS avg_response_hours
FROM r GROUP BY 1, 2
"""


def seller_customer_state_flows(t: Tables) -> DataFrame:
    """Item revenue, lines, orders and mean delivery days per (seller state, customer state) pair.

    Lines need an existing order, customer and seller.  An order counts once
    per pair it ships along; its delivery time (delivered minus purchase,
    in days) enters the pair's mean once, when both times are known.
    """
    days_us = micros_between("order_purchase_timestamp", "order_delivered_customer_date")
    orders = t.orders.select("order_id", "customer_id", days_us.alias("delivery_us"))
    per_pair_order = (
        t.lines("order_id", "seller_id", "price")
        .join(orders, "order_id")
        .join(t.customers.select("customer_id", F.col("customer_state")), "customer_id")
        .join(t.sellers.select("seller_id", F.col("seller_state")), "seller_id")
        .groupBy("seller_state", "customer_state", "order_id")
        .agg(
            F.sum("price").alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
            F.max("delivery_us").alias("delivery_us"),
        )
    )
    agg = per_pair_order.groupBy("seller_state", "customer_state").agg(
        F.sum("revenue").cast("decimal(28,2)").alias("item_revenue"),
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("delivery_us").cast(EXACT)).alias("_us"),
        F.count("delivery_us").alias("_n"),
    )
    return agg.select(
        "seller_state",
        "customer_state",
        "item_revenue",
        "lines",
        "orders",
        (mean_of_sum(F.col("_us"), F.col("_n")) / F.lit(float(MICROS_PER_DAY))).alias("avg_delivery_days"),
    )


SELLER_CUSTOMER_STATE_FLOWS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
po AS (
  SELECT s.seller_state, c.customer_state, o.order_id, sum(i.price) AS revenue, count(*) AS lines,
         max(epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) AS us
  FROM i JOIN market_orders o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN sellers s ON i.seller_id = s.seller_id
  GROUP BY 1, 2, 3)
SELECT seller_state, customer_state, sum(revenue) AS item_revenue, sum(lines) AS lines, count(*) AS orders,
       CAST(sum(us) AS DOUBLE) / nullif(count(us), 0) / 86400000000.0 AS avg_delivery_days
FROM po GROUP BY 1, 2
"""


def payment_installment_mix_by_state(t: Tables) -> DataFrame:
    """Per customer state: paid orders, their shares by instalment plan, and the mean instalment value.

    Orders of existing customers with at least one payment row count; an
    order's plan is its largest instalment count (at most 1, 2 to 5, or 6
    and more; orders whose rows carry no count are in none).  The mean
    instalment value is payment value over instalments, across payment rows
    with a positive instalment count.
    """
    inst = F.col("payment_installments")
    per_order = t.payments.groupBy("order_id").agg(
        F.max(inst).alias("plan"),
        F.sum(F.when(inst > 0, F.col("payment_value"))).alias("value"),
        F.sum(F.when(inst > 0, inst)).alias("inst"),
    )
    rows = per_order.join(t.orders.select("order_id", "customer_id"), "order_id").join(
        t.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id"
    )
    plan = F.col("plan")
    agg = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("paid_orders"),
        F.count_if(plan <= 1).alias("_one"),
        F.count_if(plan.between(2, 5)).alias("_few"),
        F.count_if(plan >= 6).alias("_many"),
        F.sum("value").alias("_value"),
        F.sum("inst").alias("_inst"),
    )
    return agg.select(
        "state",
        "paid_orders",
        (F.col("_one") / F.col("paid_orders")).alias("share_single"),
        (F.col("_few") / F.col("paid_orders")).alias("share_2_to_5"),
        (F.col("_many") / F.col("paid_orders")).alias("share_6_plus"),
        mean_of_sum(F.col("_value"), F.col("_inst")).alias("avg_installment_value"),
    )


PAYMENT_INSTALLMENT_MIX_BY_STATE_SQL = """
WITH po AS (
  SELECT order_id, max(payment_installments) AS plan,
         sum(CASE WHEN payment_installments > 0 THEN payment_value END) AS value,
         sum(CASE WHEN payment_installments > 0 THEN payment_installments END) AS inst
  FROM order_payments GROUP BY order_id),
r AS (
  SELECT c.customer_state AS state, po.*
  FROM po JOIN market_orders o ON po.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id)
SELECT state, count(*) AS paid_orders,
       count(*) FILTER (WHERE plan <= 1) / count(*) AS share_single,
       count(*) FILTER (WHERE plan BETWEEN 2 AND 5) / count(*) AS share_2_to_5,
       count(*) FILTER (WHERE plan >= 6) / count(*) AS share_6_plus,
       CAST(sum(value) AS DOUBLE) / CAST(nullif(sum(inst), 0) AS DOUBLE) AS avg_installment_value
FROM r GROUP BY state
"""


def category_delivery_delay(t: Tables) -> DataFrame:
    """Per product category and purchase month: delivered orders and the share delivered after the estimate.

    A delivered order counts once for each distinct category among its
    item lines (English name, else original, else 'Unknown'); a NULL
    estimate is not late.
    """
    cats = categorized_products(t).select("product_id", "category")
    order_cats = (
        t.lines("order_id", "product_id")
        .join(cats, "product_id", "left")
        .select("order_id", F.coalesce("category", F.lit("Unknown")).alias("category"))
        .distinct()
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    delivered = t.orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"), F.coalesce(late, F.lit(False)).alias("late")
    )
    return (
        order_cats.join(delivered, "order_id")
        .groupBy("category", "month")
        .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count_if("late").alias("late_orders"))
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


CATEGORY_DELIVERY_DELAY_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
oc AS (
  SELECT DISTINCT i.order_id, coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category
  FROM i LEFT JOIN products p ON i.product_id = p.product_id
  LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name)
SELECT oc.category, CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
       count(*) AS delivered_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) AS late_orders,
       count(*) FILTER (WHERE o.order_delivered_customer_date > o.order_estimated_delivery_date) / count(*) AS late_share
FROM oc JOIN market_orders o ON oc.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
GROUP BY 1, 2
"""


def lifetime_value_by_cohort(t: Tables, horizons: tuple[int, ...] = (30, 90, 180)) -> DataFrame:
    """Per first-purchase month: persons and mean item revenue per person within each horizon.

    A person's orders are those of their existing accounts with a purchase
    time; an order counts toward horizon ``d`` when it was placed at most
    ``d`` whole days (by wall clock) after the person's first purchase,
    the first order included.  Persons without priced items count as 0.
    A horizon is NULL until every person of the month has reached it
    before the latest purchase.
    """
    ts = F.col("order_purchase_timestamp")
    po = (
        t.orders.where(ts.isNotNull())
        .select("order_id", "customer_id", "order_purchase_timestamp")
        .join(t.customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
    )
    first = po.groupBy("customer_unique_id").agg(F.min(ts).alias("first_ts"))
    revenue = t.lines("order_id", "price").groupBy("order_id").agg(F.sum("price").alias("revenue"))
    gap = micros_between("first_ts", "order_purchase_timestamp")
    per_person = (
        po.join(first, "customer_unique_id")
        .join(revenue, "order_id", "left")
        .groupBy("customer_unique_id", "first_ts")
        .agg(
            *[
                F.coalesce(F.sum(F.when(gap <= F.lit(d * MICROS_PER_DAY), F.col("revenue"))), F.lit(0)).alias(f"_r{d}")
                for d in horizons
            ]
        )
    )
    agg = per_person.groupBy(month_start("first_ts").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("persons"), F.max("first_ts").alias("_last"), *[F.sum(f"_r{d}").alias(f"_s{d}") for d in horizons]
    )
    mean = lambda d: F.when(_passed("_last", d), mean_of_sum(F.col(f"_s{d}"), F.col("persons")))
    return agg.crossJoin(F.broadcast(_latest_purchase(t))).select(
        "cohort_month", "persons", *[mean(d).alias(f"avg_revenue_{d}d") for d in horizons]
    )


LIFETIME_VALUE_BY_COHORT_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
po AS (
  SELECT o.order_id, o.order_purchase_timestamp AS ts, c.customer_unique_id AS person
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
f AS (SELECT person, min(ts) AS first_ts FROM po GROUP BY person),
rev AS (SELECT order_id, sum(price) AS revenue FROM i GROUP BY order_id),
p AS (
  SELECT f.person, f.first_ts,
         coalesce(sum(CASE WHEN epoch_us(po.ts) - epoch_us(f.first_ts) <= 30 * 86400000000 THEN rev.revenue END), 0) AS r30,
         coalesce(sum(CASE WHEN epoch_us(po.ts) - epoch_us(f.first_ts) <= 90 * 86400000000 THEN rev.revenue END), 0) AS r90,
         coalesce(sum(CASE WHEN epoch_us(po.ts) - epoch_us(f.first_ts) <= 180 * 86400000000 THEN rev.revenue END), 0)
           AS r180
  FROM f JOIN po ON f.person = po.person LEFT JOIN rev ON po.order_id = rev.order_id
  GROUP BY f.person, f.first_ts)
SELECT CAST(date_trunc('month', first_ts) AS TIMESTAMP) AS cohort_month, count(*) AS persons,
       CASE WHEN max(first_ts) + INTERVAL 30 DAY <= last THEN CAST(sum(r30) AS DOUBLE) / count(*) END AS avg_revenue_30d,
       CASE WHEN max(first_ts) + INTERVAL 90 DAY <= last THEN CAST(sum(r90) AS DOUBLE) / count(*) END AS avg_revenue_90d,
       CASE WHEN max(first_ts) + INTERVAL 180 DAY <= last THEN CAST(sum(r180) AS DOUBLE) / count(*) END AS avg_revenue_180d
FROM p, (SELECT max(order_purchase_timestamp) AS last FROM market_orders) GROUP BY 1, last
"""


def seller_review_trend(t: Tables) -> DataFrame:
    """Per seller and review month: reviews of orders holding the seller's items, and their mean score.

    Reviews are one per review_id; a review counts once per seller of its
    order.  The month is the review's creation month.
    """
    sellers_of_orders = t.lines("order_id", "seller_id").distinct()
    reviews = t.reviews.select("order_id", "review_score", month_start("review_creation_date").alias("month"))
    return (
        reviews.join(sellers_of_orders, "order_id")
        .groupBy("seller_id", "month")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            mean_of_sum(F.sum("review_score"), F.count("review_score")).alias("avg_score"),
        )
    )


SELLER_REVIEW_TREND_SQL = """
WITH i AS (SELECT DISTINCT order_id, seller_id FROM order_items),
r AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date ASC NULLS FIRST, order_id ASC NULLS FIRST,
             review_answer_timestamp ASC NULLS FIRST, review_score ASC NULLS FIRST,
             review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1)
SELECT i.seller_id, CAST(date_trunc('month', r.review_creation_date) AS TIMESTAMP) AS month, count(*) AS reviews,
       CAST(sum(r.review_score) AS DOUBLE) / nullif(count(r.review_score), 0) AS avg_score
FROM r JOIN i ON r.order_id = i.order_id
GROUP BY 1, 2
"""
