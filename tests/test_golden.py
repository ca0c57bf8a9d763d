"""A hand-built marketplace with results worked out by hand.

The rows are made up for this test: four orders of five customer
accounts (two accounts belong to one person), with a payment tie, two
reviews on one order, an order without items, an untranslated category,
an unsold product and zips with and without coordinates.
"""

import datetime as dt
from decimal import Decimal

import pytest

from bazaar import schemas
from bazaar.operators import churn, geo, kpis
from bazaar.tables import Tables

AS_OF = "2018-05-31"


def ts(month, day, hour=0):
    return dt.datetime(2018, month, day, hour)


def money(v):
    return Decimal(v).quantize(Decimal("0.01"))


@pytest.fixture(scope="module")
def t(spark):
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    order_rows = [
        ("o1", "c1", "delivered", ts(1, 1), ts(1, 1, 12), ts(1, 3), ts(1, 8), ts(1, 10)),
        ("o2", "c2", "delivered", ts(3, 2, 12), ts(3, 4), ts(3, 3), ts(3, 13), ts(3, 10)),
        ("o3", "c3", "created", ts(3, 1), None, None, None, ts(3, 20)),
        ("o4", "c1", "created", ts(5, 31), None, None, None, ts(6, 20)),
    ]
    item_rows = [
        ("o1", 1, "p1", "s1", None, money(10), money(2)),
        ("o1", 2, "p1", "s1", None, money(20), money(2)),
        ("o2", 1, "p2", "s2", None, money(5), money(15)),
        ("o3", 1, "p1", "s2", None, money(60), money(6)),
    ]
    payment_rows = [
        ("o1", 1, "voucher", 1, money(14)),
        ("o1", 2, "credit_card", 3, money(20)),
        ("o2", 1, "boleto", 1, money(20)),
        ("o3", 1, "credit_card", 2, money(66)),
    ]
    review_rows = [
        ("r1", "o1", 5, None, None, None, None),
        ("r2", "o1", 3, None, None, None, None),
        ("r3", "o2", 1, None, None, None, None),
    ]
    return Tables(
        customers=df(
            [
                ("c1", "u1", 100, "alpha", "SP"),
                ("c2", "u1", 200, "beta", "RJ"),
                ("c3", "u2", 100, "alpha", "SP"),
                ("c4", "u3", 300, "gamma", "MG"),
                ("c5", "u4", 300, "gamma", "MG"),
            ],
            schemas.CUSTOMERS,
        ),
        orders=df(order_rows, schemas.ORDERS),
        items_raw=df(item_rows, schemas.ORDER_ITEMS),
        payments=df(payment_rows, schemas.ORDER_PAYMENTS),
        reviews_raw=df(review_rows, schemas.ORDER_REVIEWS),
        products=df([("p1", "casa") + (None,) * 7, ("p2", "raro") + (None,) * 7, ("p3",) + (None,) * 8],
                    schemas.PRODUCTS),
        sellers=df([("s1", None, None, None), ("s2", None, None, None)], schemas.SELLERS),
        geolocation=df([(100, -23.0, -46.0, None, None), (100, -24.0, -47.0, None, None),
                        (999, -5.0, -35.0, None, None)], schemas.GEOLOCATION),
        translation=df([("casa", "home")], schemas.CATEGORY_TRANSLATION),
    )


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_customer_sets_overlap(t):
    assert rows(kpis.customers_orders_with_items(t), "customer_id") == [("c1",), ("c2",), ("c3",)]
    assert rows(kpis.customers_no_orders(t), "customer_id") == [("c1",), ("c4",), ("c5",)]


def test_order_frequency_collapses_orderless_customers(t):
    got = rows(kpis.customers_order_frequency(t), "customer_id", "order_count")
    assert sorted(got, key=lambda r: (r[1], str(r[0]))) == [(None, 0), ("c2", 1), ("c3", 1), ("c1", 2)]


def test_revenue_kpis(t):
    assert kpis.customers_aov(t).first()["aov"] == pytest.approx(95 / 3)
    assert rows(kpis.products_orders_per(t), "product_id", "num_orders") == [("p1", 3), ("p2", 1)]
    assert rows(kpis.products_top_categories(t), "category", "total_sales") == [
        ("Unknown", money(0)), ("home", money(90)), ("raro", money(5))]
    assert kpis.revenue_total(t).first()["total_revenue"] == money(95)
    assert rows(kpis.revenue_by_state(t), "state", "total_revenue") == [("RJ", money(5)), ("SP", money(90))]
    per_capita = rows(kpis.revenue_per_capita_per_state(t), "customer_state", "revenue_per_capita")
    assert per_capita == [("RJ", 5.0), ("SP", 45.0)]


def test_churn_labels_and_features(t):
    labels = dict(rows(churn.churn_label(t, AS_OF), "customer_id", "churned"))
    assert labels == {"c1": 0, "c2": 0, "c3": 1, "c4": 0, "c5": 0}
    feats = {r["customer_id"]: r for r in churn.churn_features(t, AS_OF).collect()}
    c1 = feats["c1"]
    assert (c1["total_orders"], c1["total_spent"], c1["avg_order_value"], c1["frequency"], c1["recency"],
            c1["churned"]) == (2, money(30), 15.0, 2.0, 150.0, 0)
    assert (feats["c2"]["recency"], feats["c2"]["churned"]) == (89.0, 0)
    assert (feats["c3"]["recency"], feats["c3"]["churned"]) == (91.0, 1)


def test_geocoding_places_unknown_zips_at_origin(t):
    got = dict((r["customer_id"], (r["avg_lat"], r["avg_lng"])) for r in geo.customers_geo_location(t).collect())
    assert got["c1"] == got["c3"] == (-23.5, -46.5)
    assert got["c2"] == got["c4"] == got["c5"] == (0.0, 0.0)
