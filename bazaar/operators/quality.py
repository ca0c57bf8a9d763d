"""Control totals and validation reports.

Control totals are one-row frames: one aggregate per base table, combined
by cross joins of one-row frames.  Validation reports evaluate each
result's rules in one aggregation pass (see :mod:`bazaar.functions.checks`)
against those totals and stack the per-result reports.

Some row-count rules assume every customer ordered or every product sold;
on real data they fail, and the report says so.  Revenue reconciliations
are two-sided: each result is compared with the revenue of the items that it should hold.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions import checks as C
from bazaar.functions.columns import MICROS_PER_DAY, micros_between
from bazaar.operators import churn, customers, geo, kpis, orders, products
from bazaar.tables import Tables, keys_of


def _one_row(*frames: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.crossJoin(b), frames)


def control_totals(t: Tables) -> DataFrame:
    """The nine base-table totals that the KPI checks reconcile against."""
    return _one_row(
        t.lines("price").agg(F.sum("price").cast("decimal(28,2)").alias("total_revenue")),
        t.customers.agg(
            F.count_distinct("customer_id").alias("total_customers"),
            F.count_distinct("customer_state").alias("total_states"),
        ),
        t.orders.agg(F.count(F.lit(1)).alias("total_orders")),
        t.products.agg(
            F.count(F.lit(1)).alias("total_products"),
            F.count_distinct("product_category_name").alias("total_categories"),
        ),
        kpis.customers_orders_with_items(t).agg(F.count("customer_id").alias("total_active_customers")),
        t.payments.agg(F.count(F.lit(1)).alias("total_payments")),
        kpis.customers_no_orders(t).agg(F.count(F.lit(1)).alias("total_inactive_customers")),
    ).select(
        "total_revenue",
        "total_customers",
        "total_orders",
        "total_products",
        "total_active_customers",
        "total_payments",
        "total_inactive_customers",
        "total_states",
        "total_categories",
    )


CONTROL_TOTALS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT (SELECT sum(price) FROM i) AS total_revenue,
       (SELECT count(DISTINCT customer_id) FROM customers) AS total_customers,
       (SELECT count(*) FROM market_orders) AS total_orders,
       (SELECT count(*) FROM products) AS total_products,
       (SELECT count(DISTINCT customer_id) FROM market_orders WHERE order_id IN (SELECT order_id FROM i))
         AS total_active_customers,
       (SELECT count(*) FROM order_payments) AS total_payments,
       (SELECT count(*) FROM customers c WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.customer_id = c.customer_id)
          OR EXISTS (SELECT 1 FROM market_orders o WHERE o.customer_id = c.customer_id
                     AND o.order_id NOT IN (SELECT order_id FROM i))) AS total_inactive_customers,
       (SELECT count(DISTINCT customer_state) FROM customers) AS total_states,
       (SELECT count(DISTINCT product_category_name) FROM products) AS total_categories
"""


def curated_control_totals(t: Tables) -> DataFrame:
    """The eight totals that the curated feature tables reconcile against."""
    return _one_row(
        t.customers.agg(F.count_distinct("customer_unique_id").alias("total_customers")),
        t.lines("price").agg(
            F.sum("price").cast("decimal(28,2)").alias("total_gross_revenue"),
            F.count(F.lit(1)).alias("total_order_items"),
        ),
        t.orders.agg(
            F.count(F.lit(1)).alias("total_orders"),
            (
                micros_between(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp"))
                / F.lit(float(MICROS_PER_DAY))
            ).alias("dataset_span_days"),
        ),
        t.payments.agg(F.sum("payment_value").cast("decimal(28,2)").alias("total_revenue")),
        t.products.agg(F.count_distinct("product_id").alias("total_products")),
        t.sellers.agg(F.count_distinct("seller_id").alias("total_sellers")),
    ).select(
        "total_customers",
        "total_gross_revenue",
        "total_orders",
        "total_revenue",
        "total_products",
        "total_sellers",
        "total_order_items",
        "dataset_span_days",
    )


CURATED_CONTROL_TOTALS_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items)
SELECT (SELECT count(DISTINCT customer_unique_id) FROM customers) AS total_customers,
       (SELECT sum(price) FROM i) AS total_gross_revenue,
       (SELECT count(*) FROM market_orders) AS total_orders,
       (SELECT sum(payment_value) FROM order_payments) AS total_revenue,
       (SELECT count(DISTINCT product_id) FROM products) AS total_products,
       (SELECT count(DISTINCT seller_id) FROM sellers) AS total_sellers,
       (SELECT count(*) FROM i) AS total_order_items,
       (SELECT (epoch_us(max(order_purchase_timestamp)) - epoch_us(min(order_purchase_timestamp))) / 86400000000.0
        FROM market_orders) AS dataset_span_days
"""


def result_totals(t: Tables) -> DataFrame:
    """The control totals, with the revenue of items whose customer and whose product exist."""
    money = lambda name: F.coalesce(F.sum("price"), F.lit(0)).cast("decimal(28,2)").alias(name)
    orders_of_customers = t.orders.join(keys_of(t.customers, "customer_id"), "customer_id", "left_semi")
    sold = t.lines("order_id", "price").join(keys_of(orders_of_customers, "order_id"), "order_id", "left_semi")
    # Summed per product first, so that a frequent one is a single row in the join.
    per_product = t.lines("product_id", "price").groupBy("product_id").agg(F.sum("price").alias("price"))
    catalogued = per_product.join(keys_of(t.products, "product_id"), "product_id", "left_semi")
    return _one_row(control_totals(t), sold.agg(money("customer_revenue")), catalogued.agg(money("catalogue_revenue")))


def _computed(totals: DataFrame) -> DataFrame:
    """One-row ``totals`` as values, so that many reports don't compute them again."""
    return totals.sparkSession.createDataFrame(totals.collect(), totals.schema)


def _report(name: str, df: DataFrame, rules: list, totals: DataFrame) -> DataFrame:
    return C.evaluate(df, rules, totals).select(F.lit(name).alias("query"), *C.REPORT_COLUMNS)


def _stack(reports: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), reports)


def query_rules(t: Tables) -> dict[str, tuple[DataFrame, list]]:
    """Each KPI result with its reconciliation rules (besides ``not_empty``)."""
    col = F.col
    revenue = col("total_revenue")
    return {
        "customers_all": (kpis.customers_all(t), [C.row_count(col("total_customers"))]),
        "customers_geo_location": (geo.customers_geo_location(t), [C.row_count(col("total_customers"))]),
        "orders_all": (kpis.orders_all(t), [C.row_count(col("total_orders"))]),
        "orders_geo_location": (geo.orders_geo_location(t), [C.row_count(col("total_orders"))]),
        "products_all": (kpis.products_all(t), [C.row_count(col("total_products"))]),
        "products_orders_per": (kpis.products_orders_per(t), [C.row_count(col("total_products"))]),
        "customers_per_state": (
            kpis.customers_per_state(t),
            [C.distinct_count("state", col("total_states")),
             C.sum_rule("num_customers", col("total_customers"), cents=False)],
        ),
        "customers_who_order_per_state": (
            kpis.customers_who_order_per_state(t),
            [C.distinct_count("state", col("total_states")),
             C.sum_rule("total_customers", col("total_active_customers"), cents=False)],
        ),
        "customers_orders_with_items": (
            kpis.customers_orders_with_items(t), [C.row_count(col("total_active_customers"))]
        ),
        "customers_no_orders": (kpis.customers_no_orders(t), [C.row_count(col("total_inactive_customers"))]),
        "customers_order_frequency": (
            kpis.customers_order_frequency(t),
            [C.sum_rule("order_count", col("total_orders"), cents=False),
             C.row_count(col("total_customers"))],
        ),
        "customers_aov": (
            kpis.customers_aov(t),
            [C.Rule(
                "aov_to_the_cent",
                F.bround(F.coalesce(F.max("aov"), F.lit(0.0)), 2),
                F.bround(F.coalesce(F.try_divide(revenue.cast("double"), col("total_active_customers")),
                                    F.lit(0.0)), 2),
            )],
        ),
        "orders_per_month": (kpis.orders_per_month(t), [C.sum_rule("num_orders", col("total_orders"), cents=False)]),
        "payments_distribution": (
            kpis.payments_distribution(t), [C.sum_rule("num_payments", col("total_payments"), cents=False)]
        ),
        "products_top_categories": (
            kpis.products_top_categories(t),
            [C.row_count(col("total_categories"), offset=1),
             C.sum_rule("total_sales", col("catalogue_revenue"), "eq", 1e-6)],
        ),
        "revenue_total": (kpis.revenue_total(t), [C.sum_rule("total_revenue", revenue, "eq", 1e-6)]),
        "revenue_by_customer": (kpis.revenue_by_customer(t), [C.sum_rule("total_revenue", col("customer_revenue"), "eq", 1e-6)]),
        "revenue_by_state": (
            kpis.revenue_by_state(t),
            [C.sum_rule("total_revenue", col("customer_revenue"), "eq", 1e-6), C.distinct_count("state", col("total_states"))],
        ),
    }


def validate_query_results(t: Tables, names: list[str] | None = None) -> DataFrame:
    """One report row per rule of each named KPI result: query, check, observed, expected, passed."""
    totals = _computed(result_totals(t))
    rules = query_rules(t)
    chosen = names or list(rules)
    return _stack([_report(n, rules[n][0], [C.not_empty(), *rules[n][1]], totals) for n in chosen])


def curated_rules(t: Tables, bad_share: float | None = None) -> dict[str, tuple[DataFrame, list]]:
    """The customer, order and product feature tables with their rules.

    Outlier budgets are fixed numbers of rows, made for about 100,000 orders.  With ``bad_share``,
    they are that share of each table's rows instead.
    """
    col = F.col
    budget = lambda rows: {"max_bad": rows, "max_share": bad_share}
    cc = customers.customers_curated(t)
    oc = orders.orders_curated(t)
    pc = products.products_curated(t)
    customer_rules = [
        C.has_columns(cc, customers.CUSTOMERS_CURATED_COLUMNS),
        C.row_count(col("total_customers")),
        C.sum_rule("total_orders", col("total_orders"), cents=False, name="sum_total_orders"),
        C.sum_rule("total_spent", col("total_revenue"), "eq", 1e-4, name="sum_total_spent"),
        C.ratio_identity("avg_order_value", "total_spent", "total_orders", name="order_value_identity"),
        C.Rule("tenure_within_span", F.coalesce(F.max("tenure_days"), F.lit(0.0)), col("dataset_span_days"), "le", 1e-6),
    ] + [C.negatives(c) for c in ["total_orders", "total_spent", "avg_order_value", "avg_items_per_order",
                                  "avg_installments", "tenure_days"]]
    non_flag = [c for c in orders.ORDERS_CURATED_COLUMNS if not c.startswith(("freight_ratio_outlier", "neg_"))]
    # Item value is reconciled within 10% of item revenue: the published
    # value repeats item sums once per payment row.
    order_rules = [
        C.has_columns(oc, non_flag),
        C.row_count(col("total_orders")),
        C.Rule(
            "items_value_within_10pct",
            F.coalesce(F.sum("order_items_value"), F.lit(0)),
            col("total_gross_revenue"),
            "rel",
            0.1,
        ),
        C.out_of_range(col("freight_ratio"), lo=0, hi=2, name="freight_ratio_outliers", **budget(500)),
        C.negatives("hours_to_approval", **budget(1500)),
        C.negatives("days_to_carrier", **budget(1500)),
        C.negatives("days_carrier_to_customer", **budget(1500)),
    ]
    numeric = ["avg_price", "avg_freight", "orders_per_product", "avg_review_score", "orders_fulfilled",
               "avg_ship_days"]
    product_rules = [
        C.has_columns(pc, products.PRODUCTS_CURATED_COLUMNS),
        *[C.negatives(c, **budget(1000)) for c in numeric],
        C.out_of_range(col("avg_review_score"), lo=1, hi=5, name="review_score_in_1_5"),
        C.out_of_range(col("avg_ship_days"), lo=0, hi=60, name="ship_days_in_0_60", **budget(999)),
        C.out_of_range(
            F.when(col("avg_price") > 0, col("avg_freight") / col("avg_price")),
            hi=2,
            name="freight_over_twice_price",
            **budget(999),
        ),
    ]
    return {
        "customers_curated": (cc, customer_rules),
        "orders_curated": (oc, order_rules),
        "products_curated": (pc, product_rules),
    }


def validate_curated_tables(t: Tables, bad_share: float | None = None) -> DataFrame:
    """Column lists, control totals, identities, ranges and outlier budgets of the feature tables."""
    totals = _computed(curated_control_totals(t))
    return _stack(
        [_report(name, df, [C.not_empty(), *rules], totals) for name, (df, rules) in curated_rules(t, bad_share).items()]
    )


def validate_churn_features(t: Tables, as_of=None) -> DataFrame:
    """Signs, spend bound, order-value identity, state format, labels and NULLs of the churn features."""
    feats = churn.churn_features(t, as_of)
    rules = [
        C.not_empty(),
        C.negatives("total_spent"),
        C.negatives("recency"),
        C.negatives("frequency"),
        C.negatives("distinct_products"),
        C.Rule("spend_bound", F.coalesce(F.sum("total_spent"), F.lit(0)), F.col("total_revenue"), "le", 1e-6),
        C.ratio_identity("avg_order_value", "total_spent", "total_orders", name="aov_identity"),
        C.pattern("customer_state", "[A-Z]{2}", name="state_format"),
        C.allowed_values("churned", [0, 1], name="label_values"),
        C.class_count("churned", 2, name="label_balance"),
        C.null_cells(feats),
    ]
    return C.evaluate(feats, rules, control_totals(t).select("total_revenue"))


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Rows and share of each class of ``label`` among non-NULL labels (one row per class)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(label, "rows", (F.col("rows") / F.col("_total")).alias("share"))
