"""Geographic operators: zip centroids, geocoded customers and orders, map layers.

Geolocation has many points per zip prefix and no key.  Only points whose
zip belongs to some customer are used (a semi join, so a zip shared by many
customers does not multiply points); repeated points keep their weight.
Customers or orders whose zip has no centroid are placed at (0, 0), and
those points stay in the map layers unless ``drop_unlocated=True``.

Map layers are aggregations over the geocoded orders: per zip, per square
grid cell, and per cell of a zoom pyramid.  The pyramid explodes each order
once per zoom level (a small, fixed list) before one grouped aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import MICROS_PER_DAY, mean_of_sum, micros_between
from bazaar.tables import Tables


def filter_geolocation(geolocation: DataFrame, customers: DataFrame) -> DataFrame:
    """Points whose zip prefix equals some customer's zip; NULL zips match nothing."""
    zips = customers.select(F.col("customer_zip_code_prefix").alias("geolocation_zip_code_prefix")).distinct()
    return geolocation.join(zips, "geolocation_zip_code_prefix", "left_semi")


def zip_centroids(t: Tables) -> DataFrame:
    """Mean non-NULL latitude and longitude per zip over the customer-zip points."""
    return (
        filter_geolocation(t.geolocation, t.customers)
        .groupBy("geolocation_zip_code_prefix")
        .agg(F.avg("geolocation_lat").alias("avg_lat"), F.avg("geolocation_lng").alias("avg_lng"))
    )


def customers_geo_location(t: Tables) -> DataFrame:
    """Every customer at its zip centroid; unknown zips (or NULL centroid values) give 0."""
    cents = zip_centroids(t).withColumnRenamed("geolocation_zip_code_prefix", "customer_zip_code_prefix")
    # A zip prefix has five digits, so there are 100,000 centroids at most.
    return t.customers.select("customer_id", "customer_zip_code_prefix").join(
        F.broadcast(cents), "customer_zip_code_prefix", "left"
    ).select(
        "customer_id",
        "customer_zip_code_prefix",
        F.coalesce("avg_lat", F.lit(0.0)).alias("avg_lat"),
        F.coalesce("avg_lng", F.lit(0.0)).alias("avg_lng"),
    )


def orders_geo_location(t: Tables) -> DataFrame:
    """Every order of an existing customer at the customer's zip centroid, (0, 0) when unknown."""
    geo = customers_geo_location(t)
    return t.orders.select("order_id", "customer_id").join(geo, "customer_id").select(
        "order_id",
        "customer_id",
        "customer_zip_code_prefix",
        F.col("avg_lat").alias("order_lat"),
        F.col("avg_lng").alias("order_lng"),
    )


def _located(points: DataFrame, drop_unlocated: bool) -> DataFrame:
    kept = points.where(F.col("order_lat").isNotNull() & F.col("order_lng").isNotNull())
    if drop_unlocated:
        kept = kept.where((F.col("order_lat") != 0) | (F.col("order_lng") != 0))
    return kept


def zip_order_density(points: DataFrame, drop_unlocated: bool = False) -> DataFrame:
    """Order count and mean location per customer zip, over points with zip and coordinates."""
    kept = _located(points, drop_unlocated).where(F.col("customer_zip_code_prefix").isNotNull())
    return kept.groupBy("customer_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("order_lat").alias("lat"),
        F.avg("order_lng").alias("lng"),
    )


def order_density_grid(points: DataFrame, cell_deg: float = 0.5, drop_unlocated: bool = False) -> DataFrame:
    """Orders per square cell and intensity relative to the busiest cell.

    The busiest count is a one-row aggregate joined back by broadcast, not
    an unpartitioned window.
    """
    size = F.lit(float(cell_deg))
    cells = (
        _located(points, drop_unlocated)
        .groupBy(
            F.floor(F.col("order_lng") / size).cast("bigint").alias("cell_x"),
            F.floor(F.col("order_lat") / size).cast("bigint").alias("cell_y"),
        )
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    peak = cells.agg(F.max("order_count").alias("_peak"))
    return cells.crossJoin(F.broadcast(peak)).select(
        "cell_x", "cell_y", "order_count", (F.col("order_count") / F.col("_peak")).alias("intensity")
    )


def order_point_clusters(
    points: DataFrame, zooms: Sequence[int] = (4, 8), drop_unlocated: bool = False
) -> DataFrame:
    """Order count, centroid and a single-order label per cell of each zoom level.

    A cell at zoom ``z`` is ``360 / 2**z`` degrees wide.  The label is only
    set where the cell holds exactly one order.
    """
    zoom_list = F.array(*[F.lit(int(z)) for z in zooms])
    size = F.lit(360.0) / F.pow(F.lit(2.0), F.col("zoom"))
    label = F.concat(
        F.lit("Order: "),
        F.coalesce("order_id", F.lit("")),
        F.lit("<br>Customer: "),
        F.coalesce("customer_id", F.lit("")),
        F.lit("<br>ZIP: "),
        F.coalesce(F.col("customer_zip_code_prefix").cast("string"), F.lit("")),
    )
    exploded = _located(points, drop_unlocated).select("*", F.explode(zoom_list).alias("zoom"))
    return (
        exploded.groupBy(
            F.col("zoom").cast("int").alias("zoom"),
            F.floor(F.col("order_lng") / size).cast("bigint").alias("cell_x"),
            F.floor(F.col("order_lat") / size).cast("bigint").alias("cell_y"),
        )
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.avg("order_lat").alias("lat"),
            F.avg("order_lng").alias("lng"),
            F.max(label).alias("_label"),
        )
        .select(
            "zoom",
            "cell_x",
            "cell_y",
            "order_count",
            "lat",
            "lng",
            F.when(F.col("order_count") == 1, F.col("_label")).alias("label"),
        )
    )


def geolocation_quality(
    t: Tables, lat_range: tuple[float, float] = (-34.0, 6.0), lng_range: tuple[float, float] = (-74.0, -34.0)
) -> DataFrame:
    """Per zip prefix: points, exact repeats, points outside the box, customer use and city spellings.

    Repeats come from a first grouping on all five columns (NULLs equal),
    which also shrinks the rows before the per-zip aggregation.
    """
    cols = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "geolocation_city", "geolocation_state"]
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    outside = lat.isNull() | lng.isNull() | ~lat.between(*lat_range) | ~lng.between(*lng_range)
    distinct_rows = t.geolocation.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_zip = distinct_rows.groupBy("geolocation_zip_code_prefix").agg(
        F.sum("n").alias("points"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.sum(F.when(outside, F.col("n")).otherwise(0)).alias("outside_box"),
        F.count_distinct("geolocation_city").alias("distinct_city_spellings"),
        F.count_distinct(F.lower(F.trim("geolocation_city"))).alias("case_insensitive_cities"),
    )
    zips = (
        t.customers.select(F.col("customer_zip_code_prefix").alias("zip"))
        .where(F.col("zip").isNotNull())
        .distinct()
        .withColumn("customer_zip", F.lit(True))
    )
    return per_zip.join(zips, per_zip.geolocation_zip_code_prefix == zips.zip, "left").select(
        "geolocation_zip_code_prefix",
        "points",
        "repeated_rows",
        "outside_box",
        F.coalesce("customer_zip", F.lit(False)).alias("customer_zip"),
        "distinct_city_spellings",
        "case_insensitive_cities",
    )


FILTERED_GEOLOCATION_SQL = """
SELECT g.* FROM geolocation g
WHERE g.geolocation_zip_code_prefix IN (SELECT customer_zip_code_prefix FROM customers)
"""

ZIP_CENTROIDS_SQL = f"""
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS avg_lat, avg(geolocation_lng) AS avg_lng
FROM ({FILTERED_GEOLOCATION_SQL}) GROUP BY 1
"""

CUSTOMERS_GEO_LOCATION_SQL = f"""
SELECT c.customer_id, c.customer_zip_code_prefix,
       coalesce(z.avg_lat, 0.0) AS avg_lat, coalesce(z.avg_lng, 0.0) AS avg_lng
FROM customers c LEFT JOIN ({ZIP_CENTROIDS_SQL}) z ON c.customer_zip_code_prefix = z.geolocation_zip_code_prefix
"""

ORDERS_GEO_LOCATION_SQL = f"""
SELECT o.order_id, o.customer_id, g.customer_zip_code_prefix, g.avg_lat AS order_lat, g.avg_lng AS order_lng
FROM market_orders o JOIN ({CUSTOMERS_GEO_LOCATION_SQL}) g ON o.customer_id = g.customer_id
"""

ZIP_ORDER_DENSITY_SQL = f"""
SELECT customer_zip_code_prefix, count(*) AS order_count, avg(order_lat) AS lat, avg(order_lng) AS lng
FROM ({ORDERS_GEO_LOCATION_SQL})
WHERE order_lat IS NOT NULL AND order_lng IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
GROUP BY 1
"""

ORDER_DENSITY_GRID_SQL = f"""
WITH c AS (
  SELECT CAST(floor(order_lng / 0.5) AS BIGINT) AS cell_x, CAST(floor(order_lat / 0.5) AS BIGINT) AS cell_y,
         count(*) AS order_count
  FROM ({ORDERS_GEO_LOCATION_SQL}) WHERE order_lat IS NOT NULL AND order_lng IS NOT NULL GROUP BY 1, 2)
SELECT cell_x, cell_y, order_count, order_count / (SELECT max(order_count) FROM c) AS intensity FROM c
"""

ORDER_POINT_CLUSTERS_SQL = f"""
WITH p AS (SELECT * FROM ({ORDERS_GEO_LOCATION_SQL}) WHERE order_lat IS NOT NULL AND order_lng IS NOT NULL),
z AS (SELECT unnest([4, 8]) AS zoom),
c AS (
  SELECT z.zoom, CAST(floor(p.order_lng / (360.0 / pow(2.0, z.zoom))) AS BIGINT) AS cell_x,
         CAST(floor(p.order_lat / (360.0 / pow(2.0, z.zoom))) AS BIGINT) AS cell_y, p.*
  FROM p, z)
SELECT CAST(zoom AS INTEGER) AS zoom, cell_x, cell_y, count(*) AS order_count,
       avg(order_lat) AS lat, avg(order_lng) AS lng,
       CASE WHEN count(*) = 1 THEN max('Order: ' || coalesce(order_id, '') || '<br>Customer: '
            || coalesce(customer_id, '') || '<br>ZIP: ' || coalesce(CAST(customer_zip_code_prefix AS VARCHAR), '')) END
         AS label
FROM c GROUP BY zoom, cell_x, cell_y
"""

GEOLOCATION_QUALITY_SQL = """
WITH d AS (
  SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
         count(*) AS n
  FROM geolocation GROUP BY ALL),
z AS (SELECT DISTINCT customer_zip_code_prefix AS zip FROM customers WHERE customer_zip_code_prefix IS NOT NULL)
SELECT d.geolocation_zip_code_prefix, sum(n) AS points, sum(n) - count(*) AS repeated_rows,
       sum(CASE WHEN geolocation_lat IS NULL OR geolocation_lng IS NULL
                  OR geolocation_lat NOT BETWEEN -34 AND 6 OR geolocation_lng NOT BETWEEN -74 AND -34
                THEN n ELSE 0 END) AS outside_box,
       bool_or(z.zip IS NOT NULL) AS customer_zip,
       count(DISTINCT geolocation_city) AS distinct_city_spellings,
       count(DISTINCT lower(trim(geolocation_city))) AS case_insensitive_cities
FROM d LEFT JOIN z ON d.geolocation_zip_code_prefix = z.zip
GROUP BY 1
"""


def zip_delivery_gap(t: Tables) -> DataFrame:
    """Per customer zip, delivered orders and their mean days from delivery to the estimated date.

    Early deliveries count as positive and late ones as negative days.  Orders are summed per
    customer before they meet the customers table, so a customer with very many orders is one row
    there.  Zips without a centroid are placed at (0, 0).
    """
    gaps = t.orders.select(
        "customer_id", micros_between("order_delivered_customer_date", "order_estimated_delivery_date").alias("gap")
    ).where("gap IS NOT NULL")
    per_customer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("gap").cast("decimal(20,0)")).alias("total")
    )
    zips = t.customers.select("customer_id", "customer_zip_code_prefix").where("customer_zip_code_prefix IS NOT NULL")
    per_zip = per_customer.join(zips, "customer_id").groupBy("customer_zip_code_prefix").agg(
        F.sum("n").alias("order_count"),
        (mean_of_sum(F.sum("total"), F.sum("n")) / F.lit(float(MICROS_PER_DAY))).alias("avg_days_est_vs_actual"),
    )
    cents = zip_centroids(t).withColumnRenamed("geolocation_zip_code_prefix", "customer_zip_code_prefix")
    return per_zip.join(cents, "customer_zip_code_prefix", "left").select(
        "customer_zip_code_prefix",
        "order_count",
        "avg_days_est_vs_actual",
        F.coalesce("avg_lat", F.lit(0.0)).alias("lat"),
        F.coalesce("avg_lng", F.lit(0.0)).alias("lng"),
    )


ZIP_DELIVERY_GAP_SQL = f"""
WITH cents AS ({ZIP_CENTROIDS_SQL})
SELECT c.customer_zip_code_prefix, count(*) AS order_count,
       avg(epoch_us(o.order_estimated_delivery_date) - epoch_us(o.order_delivered_customer_date)) / 86400000000.0
         AS avg_days_est_vs_actual,
       coalesce(any_value(cents.avg_lat), 0) AS lat, coalesce(any_value(cents.avg_lng), 0) AS lng
FROM market_orders o
JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN cents ON cents.geolocation_zip_code_prefix = c.customer_zip_code_prefix
WHERE o.order_estimated_delivery_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
  AND c.customer_zip_code_prefix IS NOT NULL
GROUP BY c.customer_zip_code_prefix
"""
