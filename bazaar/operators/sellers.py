"""Sellers as a buyer met them: their rating at the time of purchase, and who sells nearby."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.operators.reports import EARTH_RADIUS_KM, all_zip_centroids, haversine_km
from bazaar.session import run_folder
from bazaar.tables import Tables


def seller_rating_at_purchase(t: Tables) -> DataFrame:
    """Every item line with the reviews that its seller had when it was bought, and their mean score.

    Only reviews with a score that were created before the purchase count, each once per seller.
    Purchases and reviews are put in one order in time, so that running sums answer "how many
    before?" without a join on ranges.  A large seller's events are summed per day first, and a
    window never holds more than one of its days, or a row for each of them.
    """
    lines = t.lines("order_id", "order_item_id", "seller_id")
    bought = lines.join(t.orders.select("order_id", "order_purchase_timestamp"), "order_id", "left")
    purchases = bought.select("seller_id", F.col("order_purchase_timestamp").alias("at")).where("seller_id IS NOT NULL AND at IS NOT NULL").distinct()
    written = t.reviews.where("review_score IS NOT NULL AND review_creation_date IS NOT NULL")
    sold = lines.select("order_id", "seller_id").where("seller_id IS NOT NULL").distinct()
    reviews = written.join(sold, "order_id").groupBy("seller_id", F.col("review_creation_date").alias("at"))
    reviews = reviews.agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("total"))

    nothing = F.lit(0).cast("long")
    events = purchases.select("*", nothing.alias("n"), nothing.alias("total"), F.lit(True).alias("purchase"))
    events = events.union(reviews.withColumn("purchase", F.lit(False))).withColumn("day", F.col("at").cast("date"))
    # Reviews of the same moment come after the purchase.
    earlier_today = Window.partitionBy("seller_id", "day").orderBy("at", F.desc("purchase")).rowsBetween(Window.unboundedPreceding, -1)
    earlier_days = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column, window: F.coalesce(F.sum(column).over(window), nothing)
    days = events.groupBy("seller_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    days = days.select("seller_id", "day", before("n", earlier_days).alias("old_n"), before("total", earlier_days).alias("old_total"))
    rated = events.select("*", before("n", earlier_today).alias("new_n"), before("total", earlier_today).alias("new_total"))
    rated = rated.where("purchase").join(days, ["seller_id", "day"]).select(
        "seller_id",
        F.col("at").alias("order_purchase_timestamp"),
        (F.col("old_n") + F.col("new_n")).alias("reviews"),
        (F.col("old_total") + F.col("new_total")).alias("scores"),
    )
    return bought.join(rated, ["seller_id", "order_purchase_timestamp"], "left").select(
        "order_id",
        "order_item_id",
        "seller_id",
        "order_purchase_timestamp",
        F.coalesce("reviews", nothing).alias("prior_reviews"),
        F.try_divide(F.col("scores").cast("double"), F.col("reviews").cast("double")).alias("prior_score"),
    )


SELLER_RATING_AT_PURCHASE_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items),
r AS (
  SELECT * FROM order_reviews
  QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY review_creation_date ASC NULLS FIRST, order_id ASC NULLS FIRST,
             review_answer_timestamp ASC NULLS FIRST, review_score ASC NULLS FIRST,
             review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1),
s AS (
  SELECT DISTINCT i.seller_id, r.review_id, r.review_score, r.review_creation_date
  FROM r JOIN i ON r.order_id = i.order_id WHERE r.review_score IS NOT NULL)
SELECT i.order_id, i.order_item_id, i.seller_id, o.order_purchase_timestamp,
       count(s.review_score) AS prior_reviews, avg(s.review_score) AS prior_score
FROM i LEFT JOIN market_orders o ON i.order_id = o.order_id
LEFT JOIN s ON s.seller_id = i.seller_id AND s.review_creation_date < o.order_purchase_timestamp
GROUP BY ALL
"""


def _with_cell(places: DataFrame, side: float) -> DataFrame:
    """Adds the cube of ``side`` kilometres that each place lies in.

    Cubes in space, unlike squares of a map, have neighbours across the date line and at the poles.
    """
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return places.withColumns({axis: F.floor(value * EARTH_RADIUS_KM / side) for axis, value in axes.items()})


def nearest_sellers(t: Tables, k: int = 5, side: float = 50.0) -> DataFrame:
    """The ``k`` sellers nearest to every customer zip prefix, with their great-circle distance.

    Zips meet sellers in their own cube and those around it.  Everything nearer than a cube's side is
    in these, so a zip is done when its ``k`` th seller is.  The others go on with larger
    cubes, until one holds the earth.  Sellers in one zip are equally far, so only the ``k`` smallest
    ids of each zip can be among the nearest.  Ties go to the smaller seller id.
    """
    spark, points = t.spark, all_zip_centroids(t.geolocation).where("zip IS NOT NULL AND lat IS NOT NULL AND lng IS NOT NULL")

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = run_folder(spark, f"nearest-sellers-{name}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    in_zip = Window.partitionBy("zip").orderBy("seller_id")
    sellers = t.sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).where("zip IS NOT NULL")
    sellers = sellers.withColumn("place", F.row_number().over(in_zip)).where(F.col("place") <= k).drop("place")
    sellers = saved(sellers.join(points, "zip").select("seller_id", "lat", "lng"), "sellers")
    zips = t.customers.select(F.col("customer_zip_code_prefix").alias("zip")).distinct()
    left = saved(zips.join(points, "zip"), "zips")

    around = F.array(*[F.struct(*[F.lit(d).alias(a) for d, a in zip(step, ("dx", "dy", "dz"))]) for step in _steps()])
    ranked = Window.partitionBy("zip").orderBy("distance_km", "seller_id")
    done = []
    while left.take(1):
        cells = _with_cell(left, side).select("zip", "lat", "lng", "x", "y", "z", F.inline(around))
        cells = cells.select("zip", "lat", "lng", *[(F.col(axis) + F.col(f"d{axis}")).alias(axis) for axis in "xyz"])
        near = _with_cell(sellers, side).withColumnsRenamed({"lat": "s_lat", "lng": "s_lng"})
        distance = haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng"))
        found = cells.join(near, ["x", "y", "z"]).select("zip", "seller_id", distance.alias("distance_km"))
        found = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        whole_earth = side > 2 * EARTH_RADIUS_KM
        # The straight line through the earth is what cubes measure.
        line = 2 * EARTH_RADIUS_KM * F.sin(F.col("distance_km") / (2 * EARTH_RADIUS_KM))
        sure = F.lit(whole_earth) | (F.max(F.when(F.col("rank") == k, line)).over(Window.partitionBy("zip")) < side * (1 - 1e-9))
        done.append(saved(found.withColumn("sure", sure).where("sure").drop("sure"), "found"))
        if whole_earth:
            break
        left = saved(left.join(done[-1].where("rank = 1"), "zip", "left_anti"), "left")
        side *= 4
    out = done[0] if done else spark.createDataFrame([], "zip int, seller_id string, distance_km double, rank int")
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select(F.col("zip").alias("customer_zip_code_prefix"), "rank", "seller_id", "distance_km")


def _steps() -> list[tuple[int, int, int]]:
    return [(x, y, z) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)]


NEAREST_SELLERS_SQL = """
WITH p AS (
  SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
  FROM geolocation GROUP BY 1 HAVING lat IS NOT NULL AND lng IS NOT NULL),
c AS (SELECT * FROM p WHERE zip IN (SELECT customer_zip_code_prefix FROM customers)),
s AS (SELECT seller_id, lat, lng FROM sellers JOIN p ON seller_zip_code_prefix = zip),
d AS (
  SELECT zip, seller_id,
         2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((s.lat - c.lat) / 2), 2) + cos(c.lat) * cos(s.lat) * pow(sin((s.lng - c.lng) / 2), 2))))
           AS distance_km
  FROM c, s)
SELECT zip AS customer_zip_code_prefix,
       CAST(row_number() OVER (PARTITION BY zip ORDER BY distance_km, seller_id) AS INTEGER) AS rank, seller_id, distance_km
FROM d QUALIFY rank <= 5
"""
