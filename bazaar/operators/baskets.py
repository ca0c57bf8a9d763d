"""Products that the same persons buy.

A person's basket is the set of products in all their orders.  Pairs are counted once per
unordered pair of products and basket, with partial counts before the shuffle.  Baskets of one
product form no pair and don't enter the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.session import run_folder
from bazaar.tables import Tables, keys_of


def baskets(t: Tables) -> DataFrame:
    """(person, product_id): every catalogued product that a person has bought, once."""
    persons = t.customers.where("customer_unique_id IS NOT NULL").select("customer_id", F.col("customer_unique_id").alias("person"))
    bought = t.lines("order_id", "product_id").where("product_id IS NOT NULL").distinct()
    owned = bought.join(t.orders.select("order_id", "customer_id"), "order_id").join(persons, "customer_id")
    # Distinct pairs come first, so a frequent product is no hot key in the join to the catalogue.
    return owned.select("person", "product_id").distinct().join(keys_of(t.products, "product_id"), "product_id", "left_semi")


def joint_purchases(basket: DataFrame) -> DataFrame:
    """(one, other, persons_both): every two products that somebody bought both of, the smaller id first."""
    several = basket.groupBy("person").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = basket.join(several, "person", "left_semi")
    return (
        shared.withColumnRenamed("product_id", "one")
        .join(shared.withColumnRenamed("product_id", "other"), "person")
        .where("one < other")
        .groupBy("one", "other")
        .agg(F.count(F.lit(1)).alias("persons_both"))
    )


def both_ways(pairs: DataFrame) -> DataFrame:
    """(a, b, persons_both): each pair from either side."""
    sides = F.array(F.struct(F.col("one").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("one").alias("b")))
    return pairs.select(F.inline(sides), "persons_both")


def also_bought_products(t: Tables, k: int = 5) -> DataFrame:
    """For each product, the ``k`` others that most of its buyers also bought.

    ``confidence`` is the share of the product's buyers who bought the other one too, and ``lift``
    compares it with that share among all buyers.  Ties go to the less frequent, then to the
    smaller product id.
    """
    basket = baskets(t)
    holders = basket.groupBy("product_id").agg(F.count(F.lit(1)).alias("holders"))
    total = basket.agg(F.count_distinct("person").alias("baskets"))
    both = both_ways(joint_purchases(basket))
    both = both.join(holders.select(F.col("product_id").alias("b"), F.col("holders").alias("b_holders")), "b")
    order = Window.partitionBy("a").orderBy(F.desc("persons_both"), "b_holders", "b")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    confidence = F.col("persons_both") / F.col("holders")
    return (
        best.join(holders.withColumnRenamed("product_id", "a"), "a")
        .crossJoin(F.broadcast(total))
        .select(
            F.col("a").alias("product_id"),
            "rank",
            F.col("b").alias("other_product_id"),
            "persons_both",
            confidence.alias("confidence"),
            (confidence / (F.col("b_holders") / F.col("baskets"))).alias("lift"),
        )
    )


ALSO_BOUGHT_PRODUCTS_SQL = """
WITH basket AS (
  SELECT DISTINCT c.customer_unique_id AS person, i.product_id
  FROM order_items i JOIN market_orders o ON i.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND i.product_id IN (SELECT product_id FROM products)),
holders AS (SELECT product_id, count(*) AS n FROM basket GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
  FROM basket a JOIN basket b ON a.person = b.person AND a.product_id <> b.product_id GROUP BY ALL)
SELECT a AS product_id, CAST(row_number() OVER (PARTITION BY a ORDER BY pairs.n DESC, hb.n, b) AS INTEGER) AS rank,
       b AS other_product_id, pairs.n AS persons_both, pairs.n / ha.n AS confidence,
       (pairs.n / ha.n) / (hb.n / (SELECT count(DISTINCT person) FROM basket)) AS lift
FROM pairs JOIN holders ha ON a = ha.product_id JOIN holders hb ON b = hb.product_id
QUALIFY rank <= 5
"""


def product_influence(t: Tables, follow: float = 0.85, error: float = 5e-7, steps: int = 6) -> DataFrame:
    """Every product's place in the network of joint purchases, largest influence first.

    Influence is where somebody ends up who goes from product to product: with the chance ``follow``
    to one that was bought together with the last, the likelier the more persons bought both, else,
    or where there is none, to any product.  All products without links share the smallest influence,
    which is known in advance, and that of the others is a multiple of it.  These multiples come from
    repeated steps over the links.  Each is mixed with the one before it (Chebyshev's weights), which
    takes a quarter of the steps.  They end when no product's equation is off by more than ``error``.
    """
    spark = t.spark

    def saved(df: DataFrame, name: str) -> DataFrame:
        path = run_folder(spark, f"product-influence-{name}")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    links = saved(both_ways(joint_purchases(baskets(t))), "links")
    linked = saved(links.groupBy("a").agg(F.count(F.lit(1)).alias("linked"), F.sum("persons_both").alias("weight")), "linked")
    weights = linked.select(F.col("a").alias("b"), "weight")
    shares = saved(links.join(weights, "b").select("a", "b", (F.col("persons_both") / F.col("weight") * follow).alias("share")), "shares")

    state = linked.select("a", F.lit(1.0).alias("now"), F.lit(1.0).alias("before"), F.lit(1.0).alias("off"))
    mix, largest = 1.0, 1.0
    while largest is not None and largest > error:
        for _ in range(steps):
            passed = shares.join(state.select(F.col("a").alias("b"), "now"), "b").groupBy("a").agg((1 + F.sum(F.col("share") * F.col("now"))).alias("next"))
            mixed = F.lit(mix) * (F.col("next") - F.col("before")) + F.col("before")
            off = F.abs(F.col("next") - F.col("now"))
            state = state.join(passed, "a").select("a", mixed.alias("new"), F.col("now").alias("before"), off.alias("off")).withColumnRenamed("new", "now")
            mix = 1 / (1 - follow**2 / 2) if mix == 1.0 else 1 / (1 - follow**2 * mix / 4)
        state = saved(state, "state")
        largest = state.agg(F.max("off")).first()[0]
    products = keys_of(t.products, "product_id")
    counts = products.agg(F.count(F.lit(1)).alias("products")).crossJoin(linked.agg(F.count(F.lit(1)).alias("with_links")))
    smallest = (1 - follow) / (F.col("products") - follow * (F.col("products") - F.col("with_links")))
    found = state.join(linked, "a").select(F.col("a").alias("product_id"), F.col("linked"), F.col("now"))
    return (
        products.join(found, "product_id", "left")
        .crossJoin(F.broadcast(counts))
        .select("product_id", F.coalesce("linked", F.lit(0)).alias("linked_products"), (smallest * F.coalesce("now", F.lit(1.0))).alias("influence"))
        .orderBy(F.desc("influence"), "product_id")
    )
