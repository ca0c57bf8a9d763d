"""A small store that tells how many persons bought in any period and in any states.

It holds a sketch of the persons who bought on each day and in each month, per state.  Sketches merge
without counting anybody twice, so a period is the merged sketches of its whole months and of the days
around them.  Orders are read once, to build the store.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import join_path
from bazaar.sources.files import exists
from bazaar.tables import Tables, keys_of

# A sketch has 2 to this power cells, which gives an error of about 1 % (one deviation).
PRECISION = 14


def build_activity(t: Tables, root: str) -> None:
    """Write the store of all orders with items."""
    persons = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", "customer_unique_id", F.col("customer_state").alias("state"))
    orders = t.orders.select("order_id", "customer_id", F.col("order_purchase_timestamp").cast("date").alias("start")).where("start IS NOT NULL")
    active = orders.join(keys_of(t.items_raw, "order_id"), "order_id", "left_semi").join(persons, "customer_id")
    days = active.groupBy("start", "state").agg(F.hll_sketch_agg("customer_unique_id", PRECISION).alias("persons"))
    days.write.mode("overwrite").parquet(join_path(root, "day"))
    days = t.spark.read.parquet(join_path(root, "day"))
    months = days.groupBy(F.trunc("start", "month").alias("start"), "state").agg(F.hll_union_agg("persons").alias("persons"))
    months.write.mode("overwrite").parquet(join_path(root, "month"))


def active_customers(spark: SparkSession, root: str, periods: Iterable[tuple]) -> DataFrame:
    """Persons who bought in each of ``periods``: (first day, last day, states), both days included.

    States are separated by commas; ``all`` also counts customers without a state.  The number is an
    estimate, 0 if nobody bought.
    """
    asked = spark.createDataFrame(list(periods), "first_day date, last_day date, states string").distinct()
    month = F.explode(F.sequence(F.trunc("first_day", "month"), F.col("last_day"), F.expr("INTERVAL 1 MONTH"))).alias("month")
    months = asked.where("first_day <= last_day").select("*", month)
    whole = (F.col("month") >= F.col("first_day")) & (F.last_day("month") <= F.col("last_day"))
    day = F.explode(F.sequence(F.greatest("month", "first_day"), F.least(F.last_day("month"), "last_day")))
    wanted = {"month": months.where(whole).withColumnRenamed("month", "start"), "day": months.where(~whole).select(*asked.columns, day.alias("start"))}
    found = [spark.read.parquet(join_path(root, size)).join(F.broadcast(starts), "start") for size, starts in wanted.items()]
    chosen = found[0].unionByName(found[1]).where((F.col("states") == "all") | F.array_contains(F.split("states", ","), F.col("state")))
    counted = chosen.groupBy(*asked.columns).agg(F.hll_sketch_estimate(F.hll_union_agg("persons")).cast("double").alias("found"))
    return asked.join(counted, asked.columns, "left").select(*asked.columns, F.coalesce("found", F.lit(0.0)).alias("active_customers"))


def active_customers_any_period(t: Tables, root: str, periods: Iterable[tuple]) -> DataFrame:
    """:func:`active_customers` from the store at ``root``, which is built first if it isn't complete."""
    if not exists(t.spark, join_path(root, "month", "_SUCCESS")):
        build_activity(t, root)
    return active_customers(t.spark, root, periods)


def runs_of_quarters(year: int, count: int, states: Iterable[str]) -> list[tuple]:
    """Periods of one or more successive quarters among the ``count`` ones from ``year`` on, for each of ``states``."""
    starts = [dt.date(year + k // 4, k % 4 * 3 + 1, 1) for k in range(count + 1)]
    ends = [start - dt.timedelta(days=1) for start in starts[1:]]
    return [(starts[a], ends[b], state) for a in range(count) for b in range(a, count) for state in states]
