"""Ratings, distances and waiting times on made-up rows, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import helpers
from bazaar import schemas
from bazaar.operators import retention, sellers
from bazaar.tables import Tables


def day(n, hour=0):
    return dt.datetime(2022, 1, 1, hour) + dt.timedelta(days=n)


def test_waiting_share_with_ties_and_unfinished_waits(spark):
    # Days to the second purchase: 0, 2, 2, 5; persons e to h have waited 2, 3, 8 and 10 days so far.
    bought = {"a": (0, 0), "b": (1, 3), "c": (4, 6, 7), "d": (0, 5), "e": (8,), "f": (7,), "g": (2,), "h": (0, ), "end": (10,)}
    orders = [(f"{p}{k}", p, None, day(n), None, None, None, None) for p, days in bought.items() for k, n in enumerate(days)]
    persons = [(p, None if p == "end" else p, None, None, None) for p in bought]
    t = Tables(orders=spark.createDataFrame(orders, schemas.ORDERS), customers=spark.createDataFrame(persons, schemas.CUSTOMERS))
    found = {r.days: r for r in retention.time_to_next_purchase(t).collect()}
    assert {d: (r.at_risk, r.returned) for d, r in found.items()} == {0: (8, 1), 2: (7, 2), 5: (3, 1)}
    assert [found[d].share_waiting for d in (0, 2, 5)] == pytest.approx([7 / 8, 7 / 8 * 5 / 7, 7 / 8 * 5 / 7 * 2 / 3])


def test_a_later_review_never_changes_an_earlier_line(spark):
    t = Tables.load(spark, helpers.data_dir("sf0.001"))
    middle = F.lit("2022-06-15 12:00:00").cast("timestamp_ntz")
    early = Tables(session=spark, orders=t.orders, items_raw=t.items_raw, reviews_raw=t.reviews.where(F.col("review_creation_date") < middle))
    before = lambda tables: helpers.spark_rows(sellers.seller_rating_at_purchase(tables).where(F.col("order_purchase_timestamp") <= middle))
    assert before(t) == before(early)


def places(spark, customer_zips, seller_zips, points):
    return Tables(
        customers=spark.createDataFrame([(f"c{z}", None, z, None, None) for z in customer_zips], schemas.CUSTOMERS),
        sellers=spark.createDataFrame([(s, z, None, None) for s, z in seller_zips], schemas.SELLERS),
        geolocation=spark.createDataFrame([(z, *at, None, None) for z, at in points.items()], schemas.GEOLOCATION),
    )


def test_nearest_sellers_across_the_date_line_and_empty_land(spark):
    points = {1: (0.0, 179.9), 2: (0.0, -179.9), 3: (0.0, 170.0), 4: (89.9, 0.0), 5: (89.9, 180.0), 6: (None, 3.0)}
    t = places(spark, [1, 4, 6, 7], [("b", 2), ("a", 2), ("c", 3), ("d", 5), ("e", 6), ("f", None)], points)
    found = sellers.nearest_sellers(t, k=2)
    assert {(r.customer_zip_code_prefix, r["rank"]): r.seller_id for r in found.collect()} == {(1, 1): "a", (1, 2): "b", (4, 1): "d", (4, 2): "c"}
    near = {r.customer_zip_code_prefix: r for r in found.where("rank = 1").collect()}
    assert near[1].distance_km == pytest.approx(22.24, abs=0.01) and near[4].seller_id == "d" and set(near) == {1, 4}
    # With fewer sellers than asked for, each zip gets all of them.
    assert sellers.nearest_sellers(t, k=9).groupBy("customer_zip_code_prefix").count().where("count <> 4").count() == 0
    assert sellers.nearest_sellers(places(spark, [1], [], points)).count() == 0
