"""When buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.tables import Tables


def waiting_times(t: Tables) -> DataFrame:
    """For every person with a purchase, the calendar days to the second one, or without it to the data's end.

    Two orders at one time are two purchases.  Orders are counted per person and day first, so a
    person with very many orders is a row for each of their days.
    """
    persons = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", F.col("customer_unique_id").alias("person"))
    dated = t.orders.select("customer_id", F.col("order_purchase_timestamp").cast("date").alias("day")).where("day IS NOT NULL")
    days = dated.join(persons, "customer_id").groupBy("person", "day").agg(F.count(F.lit(1)).alias("orders"))
    firsts = F.slice(F.sort_array(F.collect_list(F.struct("day", "orders"))), 1, 2)
    found = days.groupBy("person").agg(firsts.alias("days"))
    first = F.col("days")[0]
    second = F.when(first["orders"] > 1, first["day"]).otherwise(F.get("days", F.lit(1))["day"])
    end = dated.agg(F.max("day").alias("end"))
    return found.crossJoin(F.broadcast(end)).select(
        "person", F.date_diff(F.coalesce(second, "end"), first["day"]).alias("days"), second.isNotNull().alias("returned")
    )


def time_to_next_purchase(t: Tables) -> DataFrame:
    """The share of persons who haven't bought again after each number of days.

    This is the product-limit estimate: each day's share counts only persons who have been followed
    for that long, so those who may still come back don't make returns look rare.  There is a row for
    every number of days at which somebody came back.
    """
    ended = waiting_times(t).groupBy("days").agg(F.count(F.lit(1)).alias("persons"), F.count_if("returned").alias("returned"))
    # From here on there is a row for each number of days.
    later, so_far = Window.orderBy(F.desc("days")), Window.orderBy("days")
    at_risk = ended.withColumn("at_risk", F.sum("persons").over(later)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)
    return at_risk.select("days", "at_risk", "returned", stayed.alias("share_waiting"))


TIME_TO_NEXT_PURCHASE_SQL = """
WITH p AS (
  SELECT customer_unique_id AS person, CAST(order_purchase_timestamp AS DATE) AS day,
         row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp) AS n
  FROM market_orders JOIN customers USING (customer_id)
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
w AS (
  SELECT a.person, b.day IS NOT NULL AS returned,
         coalesce(b.day, (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM market_orders)) - a.day AS days
  FROM p a LEFT JOIN p b ON a.person = b.person AND b.n = 2 WHERE a.n = 1),
d AS (
  SELECT days, count(*) FILTER (returned) AS returned, (SELECT count(*) FROM w late WHERE late.days >= w.days) AS at_risk
  FROM w GROUP BY days HAVING count(*) FILTER (returned) > 0)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS share_waiting FROM d
"""
