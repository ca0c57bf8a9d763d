"""Declared schemas of the nine marketplace tables.

The schemas govern every load: tables are always read with
them, never with an inferred schema, so a file whose column does not fit
its declared type fails the read instead of silently changing type.
Money is ``decimal(18,2)`` (cents kept) and every timestamp is a
wall-clock ``timestamp_ntz`` with no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, D = T.StringType(), T.IntegerType(), T.DoubleType()
TS = T.TimestampNTZType()
MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CUSTOMERS = _schema(
    ("customer_id", S),
    ("customer_unique_id", S),
    ("customer_zip_code_prefix", I),
    ("customer_city", S),
    ("customer_state", S),
)

ORDERS = _schema(
    ("order_id", S),
    ("customer_id", S),
    ("order_status", S),
    ("order_purchase_timestamp", TS),
    ("order_approved_at", TS),
    ("order_delivered_carrier_date", TS),
    ("order_delivered_customer_date", TS),
    ("order_estimated_delivery_date", TS),
)

ORDER_ITEMS = _schema(
    ("order_id", S),
    ("order_item_id", I),
    ("product_id", S),
    ("seller_id", S),
    ("shipping_limit_date", TS),
    ("price", MONEY),
    ("freight_value", MONEY),
)

ORDER_PAYMENTS = _schema(
    ("order_id", S),
    ("payment_sequential", I),
    ("payment_type", S),
    ("payment_installments", I),
    ("payment_value", MONEY),
)

ORDER_REVIEWS = _schema(
    ("review_id", S),
    ("order_id", S),
    ("review_score", I),
    ("review_comment_title", S),
    ("review_comment_message", S),
    ("review_creation_date", TS),
    ("review_answer_timestamp", TS),
)

PRODUCTS = _schema(
    ("product_id", S),
    ("product_category_name", S),
    ("product_name_length", I),
    ("product_description_length", I),
    ("product_photos_qty", I),
    ("product_weight_g", I),
    ("product_length_cm", I),
    ("product_height_cm", I),
    ("product_width_cm", I),
)

SELLERS = _schema(
    ("seller_id", S),
    ("seller_zip_code_prefix", I),
    ("seller_city", S),
    ("seller_state", S),
)

GEOLOCATION = _schema(
    ("geolocation_zip_code_prefix", I),
    ("geolocation_lat", D),
    ("geolocation_lng", D),
    ("geolocation_city", S),
    ("geolocation_state", S),
)

CATEGORY_TRANSLATION = _schema(
    ("product_category_name", S),
    ("product_category_name_english", S),
)

# Table name as stored -> declared schema.  The orders table is stored as
# ``market_orders``; everything else keeps its natural name.
TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "market_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "order_payments": ORDER_PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
    "category_translation": CATEGORY_TRANSLATION,
}

# Declared keys.  Tables without a key (payments, geolocation) keep
# repeated rows; the others are reduced to one row per key on ingest.
KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "market_orders": ["order_id"],
    "order_items": ["order_id", "order_item_id"],
    "order_reviews": ["review_id"],
    "products": ["product_id"],
    "sellers": ["seller_id"],
    "category_translation": ["product_category_name"],
}
