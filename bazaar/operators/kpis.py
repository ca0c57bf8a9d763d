"""KPI and reporting queries over the marketplace tables.

Every function takes a :class:`bazaar.tables.Tables` bundle and returns a
lazy DataFrame.  Order lines are always de-duplicated (``t.lines``)
(one per ``(order_id, order_item_id)``).

Plan shape: item lines are aggregated to the order grain (map-side
partial aggregation first), then joined to orders and customers, and
grouped last.  Semi and anti joins use distinct keys on their build side.  Grouped outputs are small
(states, months, categories), so final aggregations are partial map-side
aggregations followed by a tiny shuffle.  The only explicit broadcast is
the fixed-size category translation table.

Each query with a SQL statement of the same result has it as a
``<NAME>_SQL`` constant (DuckDB dialect, tables as views under their stored
names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import display_category, mean_of_sum, month_start
from bazaar.tables import Tables, keys_of

MONEY_SUM = "decimal(28,2)"

# De-duplicated item lines, as SQL, shared by the statements below.
ITEMS_SQL = "(SELECT DISTINCT * FROM order_items)"


def _order_item_totals(t: Tables) -> DataFrame:
    """Per order with lines: price sum and line count, on the items' order_id partitioning."""
    return t.lines("order_id", "price").groupBy("order_id").agg(
        F.sum("price").alias("price_sum"), F.count(F.lit(1)).alias("lines")
    )


def categorized_products(t: Tables) -> DataFrame:
    """Products with ``english`` (translation or NULL) and ``category`` (English, original or 'Unknown').

    The translation table has a fixed, small number of rows (one per
    category name), so it is broadcast.
    """
    tr = F.broadcast(t.translation)
    return (
        t.products.select("product_id", "product_category_name")
        .join(tr, "product_category_name", "left")
        .select(
            "product_id",
            "product_category_name",
            F.col("product_category_name_english").alias("english"),
            display_category("product_category_name_english", "product_category_name").alias("category"),
        )
    )


# --- full scans and projections -------------------------------------------------


def customers_all(t: Tables) -> DataFrame:
    """The customers table as stored."""
    return t.customers


def orders_all(t: Tables) -> DataFrame:
    """The orders table as stored (wall-clock timestamps)."""
    return t.orders


def products_all(t: Tables) -> DataFrame:
    """Every product id of the catalogue."""
    return t.products.select("product_id")


CUSTOMERS_ALL_SQL = "SELECT * FROM customers"
ORDERS_ALL_SQL = "SELECT * FROM market_orders"
PRODUCTS_ALL_SQL = "SELECT product_id FROM products"


# --- customer counts ---------------------------------------------------------------


def customers_per_state(t: Tables) -> DataFrame:
    """Distinct customer accounts per stored state, NULL its own group, largest first."""
    return (
        t.customers.groupBy(F.col("customer_state").alias("state"))
        .agg(F.count_distinct("customer_id").alias("num_customers"))
        .orderBy(F.desc("num_customers"))
    )


CUSTOMERS_PER_STATE_SQL = """
SELECT customer_state AS state, count(DISTINCT customer_id) AS num_customers
FROM customers GROUP BY customer_state ORDER BY num_customers DESC
"""


def account_orders(t: Tables, items: bool = True) -> DataFrame:
    """Per customer id of the orders: their number ``n`` and latest purchase time.

    With ``items`` also how many orders have items and how many don't, and their item revenue.
    """

    def build(orders: DataFrame, *extra: Column) -> DataFrame:
        last = F.max("order_purchase_timestamp").alias("last_purchase")
        return orders.groupBy("customer_id").agg(F.count("order_id").alias("n"), last, *extra)

    if not items and not t.is_kept:
        return build(t.orders)
    filled, empty = F.count("lines").alias("filled"), F.count_if(F.col("lines").isNull()).alias("empty")
    orders = t.orders.join(_order_item_totals(t), "order_id", "left")
    return t.shared("account_orders", "customer_id", build(orders, filled, empty, F.sum("price_sum").alias("revenue")))


def buyers(t: Tables) -> DataFrame:
    """The rows of :func:`account_orders` with at least one order that has items."""
    return account_orders(t).where("filled > 0")


def customers_who_order_per_state(t: Tables) -> DataFrame:
    """Per state, distinct existing customers with at least one order that has items."""
    return (
        t.customers.join(buyers(t), "customer_id", "left_semi")
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.count_distinct("customer_id").alias("total_customers"))
        .orderBy(F.desc("total_customers"))
    )


CUSTOMERS_WHO_ORDER_PER_STATE_SQL = f"""
SELECT c.customer_state AS state, count(DISTINCT c.customer_id) AS total_customers
FROM customers c
WHERE c.customer_id IN (
  SELECT o.customer_id FROM market_orders o
  WHERE o.order_id IN (SELECT order_id FROM {ITEMS_SQL}))
GROUP BY c.customer_state ORDER BY total_customers DESC
"""


def customers_orders_with_items(t: Tables) -> DataFrame:
    """Distinct order customer ids having an order with items (customers not consulted)."""
    return buyers(t).select("customer_id")


CUSTOMERS_ORDERS_WITH_ITEMS_SQL = f"""
SELECT DISTINCT o.customer_id FROM market_orders o
WHERE o.order_id IN (SELECT order_id FROM {ITEMS_SQL})
"""


def customers_no_orders(t: Tables) -> DataFrame:
    """Customers with no order, or with at least one order that has no items.

    Not the complement of :func:`customers_orders_with_items`: a customer
    with one full and one empty order is in both.
    """
    complete = account_orders(t).where("empty = 0")
    return t.customers.select("customer_id").join(complete, "customer_id", "left_anti").distinct()


CUSTOMERS_NO_ORDERS_SQL = f"""
SELECT DISTINCT customer_id FROM (
  SELECT c.customer_id FROM customers c
  WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.customer_id = c.customer_id)
  UNION ALL
  SELECT c.customer_id FROM customers c
  WHERE EXISTS (SELECT 1 FROM market_orders o
                WHERE o.customer_id = c.customer_id
                  AND NOT EXISTS (SELECT 1 FROM {ITEMS_SQL} i WHERE i.order_id = o.order_id)))
"""


def customers_order_frequency(t: Tables) -> DataFrame:
    """Orders per existing customer, ascending; all customers without orders form one (NULL, 0) row.

    Orders are counted per customer before the join, so a customer with a
    very large share of all orders is reduced map-side.
    """
    ids, purchases = t.customers.select("customer_id"), account_orders(t, items=False).select("customer_id", "n")
    counts = ids.join(purchases, "customer_id").groupBy("customer_id").agg(F.sum("n").alias("order_count"))
    without = ids.join(purchases, "customer_id", "left_anti").limit(1)
    nobody = without.select(F.lit(None).cast("string").alias("customer_id"), F.lit(0).cast("bigint").alias("order_count"))
    return counts.unionByName(nobody).orderBy("order_count")


CUSTOMERS_ORDER_FREQUENCY_SQL = """
SELECT o.customer_id, count(o.order_id) AS order_count
FROM customers c LEFT JOIN market_orders o ON c.customer_id = o.customer_id
GROUP BY o.customer_id ORDER BY order_count
"""


def customers_aov(t: Tables) -> DataFrame:
    """Item revenue divided by distinct purchasing customers (not by orders)."""
    return buyers(t).agg(mean_of_sum(F.sum("revenue"), F.count("customer_id")).alias("aov"))


CUSTOMERS_AOV_SQL = f"""
SELECT CAST(sum(i.price) AS DOUBLE) / CAST(nullif(count(DISTINCT o.customer_id), 0) AS DOUBLE) AS aov
FROM market_orders o JOIN {ITEMS_SQL} i ON o.order_id = i.order_id
"""


# --- orders and payments -----------------------------------------------------------


def orders_per_month(t: Tables) -> DataFrame:
    """Orders per purchase month (wall clock), oldest first; empty months are not filled."""
    return (
        t.orders.groupBy(month_start("order_purchase_timestamp").alias("month"))
        .agg(F.count(F.lit(1)).alias("num_orders"))
        .orderBy("month")
    )


ORDERS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS TIMESTAMP) AS month, count(*) AS num_orders
FROM market_orders GROUP BY 1 ORDER BY 1
"""


def payments_distribution(t: Tables) -> DataFrame:
    """Payment rows per stored payment type, repeats included, largest first."""
    return (
        t.payments.groupBy("payment_type")
        .agg(F.count(F.lit(1)).alias("num_payments"))
        .orderBy(F.desc("num_payments"))
    )


PAYMENTS_DISTRIBUTION_SQL = """
SELECT payment_type, count(*) AS num_payments FROM order_payments
GROUP BY payment_type ORDER BY num_payments DESC
"""


# --- products --------------------------------------------------------------------


def products_orders_per(t: Tables) -> DataFrame:
    """Item lines per catalogued product with sales, largest first.

    Lines are counted per product before the join, so a hot product is
    reduced by the map-side partial aggregation instead of skewing a join.
    """
    lines = t.lines("product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("num_orders"))
    return (
        lines.join(keys_of(t.products, "product_id"), "product_id", "left_semi")
        .orderBy(F.desc("num_orders"))
    )


PRODUCTS_ORDERS_PER_SQL = f"""
SELECT p.product_id, count(*) AS num_orders
FROM products p JOIN {ITEMS_SQL} i ON p.product_id = i.product_id
GROUP BY p.product_id ORDER BY num_orders DESC
"""


def products_top_categories(t: Tables) -> DataFrame:
    """Item sales per category (English, else original, else 'Unknown'), unsold ones at 0."""
    sales = t.lines("product_id", "price").groupBy("product_id").agg(F.sum("price").alias("sales"))
    return (
        categorized_products(t)
        .join(sales, "product_id", "left")
        .groupBy("category")
        .agg(F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY_SUM).alias("total_sales"))
        .orderBy(F.desc("total_sales"))
    )


PRODUCTS_TOP_CATEGORIES_SQL = f"""
SELECT coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
       coalesce(sum(i.price), 0) AS total_sales
FROM products p
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
LEFT JOIN {ITEMS_SQL} i ON p.product_id = i.product_id
GROUP BY 1 ORDER BY total_sales DESC
"""


# --- revenue ---------------------------------------------------------------------


def revenue_total(t: Tables) -> DataFrame:
    """Sum of item prices, freight excluded; NULL when no item has a price."""
    return t.lines("price").agg(F.sum("price").cast(MONEY_SUM).alias("total_revenue"))


REVENUE_TOTAL_SQL = f"SELECT sum(price) AS total_revenue FROM {ITEMS_SQL}"


def _revenue_per_customer(t: Tables) -> DataFrame:
    """(customer_id, customer_state, revenue) for existing orders and customers."""
    return buyers(t).join(t.customers.select("customer_id", "customer_state"), "customer_id")


def revenue_by_customer(t: Tables) -> DataFrame:
    """Item revenue per existing purchasing customer, largest first."""
    return (
        _revenue_per_customer(t)
        .select("customer_id", F.col("revenue").cast(MONEY_SUM).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


REVENUE_BY_CUSTOMER_SQL = f"""
SELECT c.customer_id, sum(i.price) AS total_revenue
FROM {ITEMS_SQL} i
JOIN market_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_id ORDER BY total_revenue DESC
"""


def revenue_by_state(t: Tables) -> DataFrame:
    """Item revenue per customer state (NULL its own group), largest first. The flagship KPI."""
    return (
        _revenue_per_customer(t)
        .groupBy(F.col("customer_state").alias("state"))
        .agg(F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"))
        .orderBy(F.desc("total_revenue"))
    )


REVENUE_BY_STATE_SQL = f"""
SELECT c.customer_state AS state, sum(i.price) AS total_revenue
FROM {ITEMS_SQL} i
JOIN market_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY c.customer_state ORDER BY total_revenue DESC
"""


def revenue_per_capita_per_state(t: Tables) -> DataFrame:
    """State revenue divided by that state's purchasing customers; NULL states match each other."""
    rev = revenue_by_state(t).withColumnRenamed("state", "customer_state")
    counts = customers_who_order_per_state(t)
    joined = rev.join(counts, rev.customer_state.eqNullSafe(counts.state), "inner")
    return joined.select(
        "customer_state",
        mean_of_sum(F.col("total_revenue"), F.col("total_customers")).alias("revenue_per_capita"),
        "total_revenue",
        "total_customers",
    )


REVENUE_PER_CAPITA_PER_STATE_SQL = f"""
WITH rev AS ({REVENUE_BY_STATE_SQL.replace('ORDER BY total_revenue DESC', '')}),
     buy AS ({CUSTOMERS_WHO_ORDER_PER_STATE_SQL.replace('ORDER BY total_customers DESC', '')})
SELECT rev.state AS customer_state,
       CAST(rev.total_revenue AS DOUBLE) / CAST(buy.total_customers AS DOUBLE) AS revenue_per_capita,
       rev.total_revenue, buy.total_customers
FROM rev JOIN buy ON rev.state IS NOT DISTINCT FROM buy.state
"""


def revenue_by_state_month(t: Tables) -> DataFrame:
    """Item revenue, ordering orders and customers per (state, purchase month).

    Lines are summed per order first; orders are then counted per
    (state, month, customer) and finally per (state, month), so no
    distinct-count expansion is needed.
    """
    orders = t.orders.select(
        "order_id", "customer_id", month_start("order_purchase_timestamp").alias("month")
    )
    per_customer = (
        _order_item_totals(t)
        .join(orders, "order_id")
        .join(t.customers.select("customer_id", F.col("customer_state").alias("state")), "customer_id")
        .groupBy("state", "month", "customer_id")
        .agg(F.sum("price_sum").alias("revenue"), F.count(F.lit(1)).alias("orders"))
    )
    return per_customer.groupBy("state", "month").agg(
        F.sum("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.sum("orders").alias("num_orders"),
        F.count(F.lit(1)).alias("num_customers"),
    )


REVENUE_BY_STATE_MONTH_SQL = f"""
SELECT c.customer_state AS state,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
       sum(i.price) AS total_revenue,
       count(DISTINCT o.order_id) AS num_orders,
       count(DISTINCT c.customer_id) AS num_customers
FROM {ITEMS_SQL} i
JOIN market_orders o ON i.order_id = o.order_id
JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
"""


def category_sales_by_month(t: Tables) -> DataFrame:
    """Item sales and line counts per (category, purchase month); items need an existing order."""
    orders = t.orders.select("order_id", month_start("order_purchase_timestamp").alias("month"))
    per_product = (
        t.lines("order_id", "product_id", "price").join(orders, "order_id")
        .groupBy("product_id", "month")
        .agg(F.sum("price").alias("sales"), F.count(F.lit(1)).alias("lines"))
    )
    cats = categorized_products(t).select("product_id", "category")
    return (
        per_product.join(cats, "product_id", "left")
        .groupBy(F.coalesce("category", F.lit("Unknown")).alias("category"), "month")
        .agg(F.sum("sales").cast(MONEY_SUM).alias("total_sales"), F.sum("lines").alias("items"))
    )


CATEGORY_SALES_BY_MONTH_SQL = f"""
SELECT coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS TIMESTAMP) AS month,
       sum(i.price) AS total_sales, count(*) AS items
FROM {ITEMS_SQL} i
JOIN market_orders o ON i.order_id = o.order_id
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
GROUP BY 1, 2
"""


# Item revenue whose order and customer both exist: the sum of revenue_by_state.
REVENUE_BY_STATE_TOTAL_SQL = f"""
SELECT coalesce(sum(total_revenue), 0) AS total_revenue FROM ({REVENUE_BY_STATE_SQL})
"""
