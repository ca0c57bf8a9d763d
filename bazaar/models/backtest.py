"""Backtest of churn prediction: quarter by quarter, trained only on what was known by then.

Purchases are first summed per person and quarter; a person's features at a cutoff are sums of the
quarters before it.  The rows of all cutoffs are written once, and each cutoff's classifier reads
those of the earlier ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.functions.columns import MICROS_PER_DAY, mean_of_sum, micros_between
from bazaar.models.metrics import roc_auc
from bazaar.models.train import save_model
from bazaar.session import run_folder
from bazaar.tables import Tables

FEATURES = ["lines", "spent", "mean_price", "products", "days_since"]
DAYS = 90


def _quarter(ts: str) -> F.Column:
    return F.trunc(F.col(ts).cast("date"), "quarter")


def cutoffs(t: Tables, days: int = DAYS) -> DataFrame:
    """Starts of calendar quarters after the first purchase and at least ``days`` days before the last."""
    ends = t.orders.agg(F.min("order_purchase_timestamp").alias("low"), F.max("order_purchase_timestamp").alias("high"))
    ends = ends.where("low IS NOT NULL")
    starts = F.sequence(_quarter("low"), F.col("high").cast("date"), F.expr("INTERVAL 3 MONTHS"))
    found = ends.select("low", "high", F.explode(starts).alias("cutoff"))
    at = F.col("cutoff").cast("timestamp_ntz")
    return found.where((at > F.col("low")) & (F.date_add("cutoff", days).cast("timestamp_ntz") <= F.col("high"))).select("cutoff")


def backtest_rows(t: Tables, days: int = DAYS) -> DataFrame:
    """For each cutoff, everyone who had bought an item before it: features, and whether they stayed away.

    ``churned`` is 1 for persons without an order in the ``days`` days from the cutoff on.
    """
    persons = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", F.col("customer_unique_id").alias("person"))
    orders = t.orders.where("order_purchase_timestamp IS NOT NULL").join(persons, "customer_id")
    orders = orders.select("person", "order_id", F.col("order_purchase_timestamp").alias("ts"))
    lines = t.lines("order_id", "product_id", "price").join(orders, "order_id").withColumn("quarter", _quarter("ts"))
    # A product counts in the quarter of its first purchase.
    products = lines.where("product_id IS NOT NULL").groupBy("person", "product_id").agg(F.min("quarter").alias("quarter"))
    products = products.groupBy("person", "quarter").agg(F.count(F.lit(1)).alias("products"))
    quarters = lines.groupBy("person", "quarter").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("spent"), F.count("price").alias("priced"), F.max("ts").alias("last")
    )
    quarters = quarters.join(products, ["person", "quarter"], "left")
    dates = F.broadcast(cutoffs(t, days))  # four a year
    known = quarters.join(dates, F.col("quarter") < F.col("cutoff")).groupBy("person", "cutoff").agg(
        F.sum("lines").alias("lines"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast("decimal(28,2)").alias("spent"),
        mean_of_sum(F.sum("spent"), F.sum("priced")).alias("mean_price"),
        F.coalesce(F.sum("products"), F.lit(0)).alias("products"),
        F.max("last").alias("last"),
    )
    start, end = F.col("cutoff").cast("timestamp_ntz"), F.date_add("cutoff", days).cast("timestamp_ntz")
    back = orders.join(dates, (F.col("ts") >= start) & (F.col("ts") < end))
    back = back.select("person", "cutoff").distinct().withColumn("back", F.lit(1))
    since = micros_between("last", F.col("cutoff").cast("timestamp_ntz")) / F.lit(float(MICROS_PER_DAY))
    return known.join(back, ["person", "cutoff"], "left").select(
        "cutoff",
        "person",
        F.col("lines").cast("double"),
        F.col("spent").cast("double"),
        F.coalesce("mean_price", F.lit(0.0)).alias("mean_price"),
        F.col("products").cast("double"),
        since.alias("days_since"),
        F.when(F.col("back").isNull(), 1).otherwise(0).alias("churned"),
    )


def churn_backtest(t: Tables, days: int = DAYS) -> DataFrame:
    """Per cutoff but the first: persons, churned ones, training rows and the area under the ROC curve.

    The area is NULL unless training and scored rows each hold both classes.
    """
    spark = t.spark
    path = run_folder(spark, "churn-backtest")
    backtest_rows(t, days).write.parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.groupBy("cutoff").agg(F.count(F.lit(1)).alias("persons"), F.sum("churned").alias("churned")).orderBy("cutoff").collect()
    out, train_rows, train_churned = [], 0, 0
    for k, row in enumerate(counts):
        if k:
            area = None
            if 0 < train_churned < train_rows and 0 < row.churned < row.persons:
                known, new = (rows.where(condition) for condition in (F.col("cutoff") < F.lit(row.cutoff), F.col("cutoff") == F.lit(row.cutoff)))
                area = _area(known, new, run_folder(spark, "churn-backtest-models"))
            out.append((row.cutoff, row.persons, row.churned, train_rows, area))
        train_rows, train_churned = train_rows + row.persons, train_churned + row.churned
    found = spark.createDataFrame(out, "cutoff date, persons long, churned_persons long, train_rows long, roc_auc double")
    return found.withColumn("cutoff", F.col("cutoff").cast("timestamp_ntz"))


def _area(train: DataFrame, test: DataFrame, model_root: str) -> float:
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(labelCol="churned", maxIter=50, regParam=1e-4),
    ]
    # A model just fitted refers to its training session, which tasks can't take along; a loaded one doesn't.
    saved = save_model(Pipeline(stages=stages).fit(train), model_root, "backtest")
    scored = PipelineModel.load(saved).transform(test)
    return roc_auc(scored.withColumn("p1", vector_to_array("probability")[1]), "churned", "p1")
