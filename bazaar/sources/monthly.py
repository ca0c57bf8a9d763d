"""A lasting store of orders and their items, loaded by calendar month.

The store holds ``orders`` and ``items``, partitioned by batch, and ``log``.  A batch is one month
of purchases; orders without a purchase time form the last one.  A run compares what each batch
holds with what it should hold, so it finds new, half-written and outdated batches alike, also those
that have lost all their rows, and leaves the others untouched.  All lacking batches are written by one job: a job for each month
would read all items every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import join_path
from bazaar.sources.files import exists
from bazaar.tables import Tables

BATCH = "batch"
UNDATED = "undated"  # sorts after all months


def _content(df: DataFrame) -> DataFrame:
    """Number of rows and a sum of hashes of all their columns, per batch."""
    columns = [F.col(c) for c in df.columns if c != BATCH]
    # A hash skips nulls, so it also takes where they are.
    row = F.xxhash64(*columns, *[c.isNull() for c in columns])
    return df.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows"), F.sum(row.cast("decimal(38,0)")).alias("hashes"))


def _outdated(source: DataFrame, path: str) -> tuple[set[str], set[str]]:
    """Batches whose stored rows aren't those of ``source``, and those that it no longer has.

    There are as few as there are months.
    """
    wanted = _content(source).withColumn("wanted", F.lit(True))
    if not exists(source.sparkSession, path):
        return {row[BATCH] for row in wanted.select(BATCH).collect()}, set()
    schema = source.select(*[c for c in source.columns if c != BATCH], BATCH).schema
    stored = _content(source.sparkSession.read.schema(schema).parquet(path)).withColumn("stored", F.lit(True))
    found = wanted.join(stored, [BATCH, "rows", "hashes"], "full").where("wanted IS NULL OR stored IS NULL")
    found = found.groupBy(BATCH).agg(F.max("wanted").alias("wanted")).collect()
    return {row[BATCH] for row in found if row.wanted}, {row[BATCH] for row in found if not row.wanted}


def _store(source: DataFrame, path: str, batches: set[str]) -> None:
    """Write ``batches`` of ``source`` in place of what the store holds."""
    rows = source.where(F.col(BATCH).isin(sorted(batches))).hint("rebalance", BATCH)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def _empty(source: DataFrame, path: str, batches: set[str]) -> None:
    """Replace ``batches`` in the store by no rows."""
    none = source.sparkSession.createDataFrame([], source.drop(BATCH).schema)
    for batch in sorted(batches):
        none.write.mode("overwrite").parquet(join_path(path, f"{BATCH}={batch}"))


def load_orders_by_month(t: Tables, root: str) -> DataFrame:
    """Bring the store at ``root`` up to date and return its log.

    The log has a row per batch: its month (NULL for undated orders), orders, items, revenue,
    customers who have no order in an earlier batch, and orders and revenue up to and including it.
    """
    spark = t.spark
    month = F.substring(F.col("order_purchase_timestamp").cast("string"), 1, 7)
    orders = t.orders.withColumn(BATCH, F.coalesce(month, F.lit(UNDATED)))
    items = t.items.join(orders.select("order_id", BATCH), "order_id")
    paths = {name: join_path(root, name) for name in ("orders", "items", "log")}
    changed = {name: _outdated(df, paths[name]) for name, df in (("orders", orders), ("items", items))}
    lacking = changed["orders"][0] | changed["items"][0]
    for name, df in (("items", items), ("orders", orders)):
        if lacking:
            _store(df, paths[name], lacking)
        _empty(df, paths[name], changed[name][1])
    # The log always follows the store: a run may have stopped between the two.
    stored = [spark.read.schema(df.schema).parquet(paths[name]) for name, df in (("orders", orders), ("items", items))]
    _log(*stored).coalesce(1).write.mode("overwrite").parquet(paths["log"])
    return spark.read.parquet(paths["log"])


def _log(orders: DataFrame, items: DataFrame) -> DataFrame:
    first = orders.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.min(BATCH).alias(BATCH))
    batches = (
        orders.groupBy(BATCH)
        .agg(F.count(F.lit(1)).alias("orders"))
        .join(items.groupBy(BATCH).agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")), BATCH, "left")
        .join(first.groupBy(BATCH).agg(F.count(F.lit(1)).alias("new_customers")), BATCH, "left")
    )
    money = "decimal(28,2)"
    so_far = Window.orderBy(BATCH)  # a row per month
    return (
        batches.fillna(0, ["items", "new_customers"])
        .withColumn("revenue", F.coalesce(F.col("revenue").cast(money), F.lit(0).cast(money)))
        .select(
            F.when(F.col(BATCH) != UNDATED, F.concat(BATCH, F.lit("-01 00:00:00")).cast("timestamp_ntz")).alias("month"),
            "orders",
            "items",
            "revenue",
            "new_customers",
            F.sum("orders").over(so_far).alias("orders_to_date"),
            F.sum("revenue").over(so_far).cast(money).alias("revenue_to_date"),
        )
    )


ORDERS_BY_MONTH_LOG_SQL = """
WITH o AS (SELECT *, date_trunc('month', order_purchase_timestamp) AS month FROM market_orders),
i AS (SELECT o.month, count(*) AS items, sum(price) AS revenue
      FROM (SELECT DISTINCT * FROM order_items) i JOIN o USING (order_id) GROUP BY 1),
f AS (SELECT month, count(*) AS new_customers FROM (SELECT customer_id, min(month) AS month FROM o WHERE customer_id IS NOT NULL GROUP BY 1) GROUP BY 1),
b AS (SELECT month, count(*) AS orders FROM o GROUP BY 1)
SELECT CAST(b.month AS TIMESTAMP) AS month, orders, coalesce(items, 0) AS items, coalesce(revenue, 0) AS revenue,
       coalesce(new_customers, 0) AS new_customers,
       sum(orders) OVER (ORDER BY b.month NULLS LAST) AS orders_to_date,
       sum(coalesce(revenue, 0)) OVER (ORDER BY b.month NULLS LAST) AS revenue_to_date
FROM b LEFT JOIN i ON b.month IS NOT DISTINCT FROM i.month LEFT JOIN f ON b.month IS NOT DISTINCT FROM f.month
"""
