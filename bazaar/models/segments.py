"""Buyers in segments by how recently, how often and for how much they bought.

Buyers with equal figures count as one point with their number as weight, so clustering reads each
different point once, and equal buyers always share a segment.
"""

from __future__ import annotations

from itertools import count

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.models.prepare import standard_scaler
from bazaar.models.train import spread
from bazaar.session import run_folder
from bazaar.tables import Tables

FIGURES = ["recency_days", "orders", "spent"]


def buyer_figures(t: Tables) -> DataFrame:
    """Per person who bought items: days since the latest purchase, orders and item revenue.

    Days count up to the latest purchase of all orders.  Orders without a purchase time are left out.
    """
    persons = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id")
    dated = t.orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").cast("date").alias("day"))
    latest = F.broadcast(dated.agg(F.max("day").alias("latest")))  # one row
    spent = t.lines("order_id", "price").groupBy("order_id").agg(F.coalesce(F.sum("price"), F.lit(0)).alias("spent"))
    bought = spent.join(dated.where("day IS NOT NULL"), "order_id").join(persons, "customer_id")
    figures = bought.groupBy("customer_unique_id").agg(
        F.max("day").alias("day"), F.count(F.lit(1)).alias("orders"), F.sum("spent").cast("decimal(28,2)").alias("spent")
    )
    return figures.crossJoin(latest).select("customer_unique_id", F.date_diff("latest", "day").alias("recency_days"), "orders", "spent")


def _clusters(points: DataFrame, features: list[str], k: int, path: str) -> DataFrame:
    """``points`` with the number of their ``cluster``; up to ``k`` points are a cluster each."""
    if points.limit(k + 1).count() <= k:
        return points.withColumn("cluster", F.row_number().over(Window.orderBy(*features)))
    ready = VectorAssembler(inputCols=features, outputCol="features").transform(points)
    for seed in count(42):
        # Centres stand still in the end, so everyone is nearest to the mean of their own segment.
        means = KMeans(k=k, seed=seed, maxIter=1000, tol=1e-7, weightCol="persons", predictionCol="cluster")
        saved = f"{path}-{seed}"
        means.fit(spread(ready)).write().save(saved)
        # A model just fitted refers to its training session, which tasks can't take along; a loaded one doesn't.
        found = KMeansModel.load(saved).transform(ready).drop("features")
        if found.select("cluster").distinct().count() == k:  # a start may leave a cluster without points
            return found


def customer_segments(t: Tables, k: int = 5) -> DataFrame:
    """Every buyer's figures and segment, from 1 for the segment that spent the most per person.

    Segments are the clusters of the logarithms of the figures, each scaled to the same spread.
    There are fewer than ``k`` only if fewer buyers differ.
    """
    spark = t.spark
    path = run_folder(spark, "segments")
    logs = [F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")).alias(f"log_{name}") for name in FIGURES]
    buyer_figures(t).select("*", *logs).write.parquet(f"{path}-figures")
    figures = spark.read.parquet(f"{path}-figures")
    names = [f"log_{name}" for name in FIGURES]
    points = figures.groupBy(*names).agg(F.count(F.lit(1)).cast("double").alias("persons"), F.sum("spent").alias("total"))
    scaled = standard_scaler(figures, names).transform(points)
    _clusters(scaled, [f"z_{name}" for name in names], k, f"{path}-means").write.parquet(f"{path}-points")
    points = spark.read.parquet(f"{path}-points")

    mean = F.sum("total").cast("double") / F.sum("persons")
    order = Window.orderBy(F.desc("mean"), "cluster")  # of k rows
    segments = points.groupBy("cluster").agg(mean.alias("mean")).select("cluster", F.row_number().over(order).alias("segment"))
    return (
        figures.join(points.join(F.broadcast(segments), "cluster").select(*names, "segment"), names)
        .select("customer_unique_id", *FIGURES, "segment")
    )


BUYER_FIGURES_SQL = """
WITH lines AS (SELECT DISTINCT order_id, order_item_id, price FROM order_items)
SELECT customer_unique_id,
       date_diff('day', max(CAST(order_purchase_timestamp AS DATE)), (SELECT max(CAST(order_purchase_timestamp AS DATE)) FROM market_orders)) AS recency_days,
       count(DISTINCT order_id) AS orders, coalesce(sum(price), 0) AS spent
FROM lines JOIN market_orders USING (order_id) JOIN customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
GROUP BY customer_unique_id
"""
