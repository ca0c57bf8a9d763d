"""The named results that are published together, with their functions of a table bundle.

``churn_v2`` is published with the same rows as ``customers_all``; churn
results use the fixed reference date of the published runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from bazaar.operators import churn, customers, geo, kpis, orders, products
from bazaar.tables import Tables

REFERENCE_DATE = "2023-10-01"

PUBLISHED: dict[str, Callable[[Tables], DataFrame]] = {
    "customers_all": kpis.customers_all,
    "customers_per_state": kpis.customers_per_state,
    "customers_who_order_per_state": kpis.customers_who_order_per_state,
    "customers_orders_with_items": kpis.customers_orders_with_items,
    "customers_no_orders": kpis.customers_no_orders,
    "customers_order_frequency": kpis.customers_order_frequency,
    "customers_aov": kpis.customers_aov,
    "customers_curated": customers.customers_curated,
    "customers_geo_location": geo.customers_geo_location,
    "orders_all": kpis.orders_all,
    "orders_per_month": kpis.orders_per_month,
    "orders_curated": orders.orders_curated,
    "orders_geo_location": geo.orders_geo_location,
    "payments_distribution": kpis.payments_distribution,
    "products_all": kpis.products_all,
    "products_orders_per": kpis.products_orders_per,
    "products_top_categories": kpis.products_top_categories,
    "products_curated": products.products_curated,
    "revenue_total": kpis.revenue_total,
    "revenue_by_customer": kpis.revenue_by_customer,
    "revenue_by_state": kpis.revenue_by_state,
    "churn_label": lambda t: churn.churn_label(t, REFERENCE_DATE),
    "churn_features": lambda t: churn.churn_features(t, REFERENCE_DATE),
    "churn_v2": kpis.customers_all,
}
