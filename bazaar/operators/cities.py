"""One directory of cities over customers, sellers and geolocation.

Cities are free text, so one city is stored in several spellings.  Rows are counted per stored
spelling first; only the distinct spellings are then normalized and grouped.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import run_folder
from bazaar.tables import Tables

# Unicode's white space.
_space = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def city_key(city: str) -> str:
    """``city`` in lower case, without accents and with single spaces inside only."""
    letters = unicodedata.normalize("NFD", city.lower())
    return _space.sub(" ", "".join(c for c in letters if unicodedata.category(c)[0] != "M")).strip(" ")


def city_directory(t: Tables) -> DataFrame:
    """One row per state and city: its usual spelling, its number of spellings and its rows per table.

    Spellings that differ in capitals, accents or white space are one city.  The usual one has
    the most rows over all tables (of equal ones, the smallest).  Blank cities are left out.
    """

    @F.pandas_udf("string")
    def key(cities: pd.Series) -> pd.Series:
        return cities.map(city_key)

    sources = {
        "customers": t.customers.select(F.col("customer_state").alias("state"), F.col("customer_city").alias("city")),
        "sellers": t.sellers.select(F.col("seller_state").alias("state"), F.col("seller_city").alias("city")),
        "geo_points": t.geolocation.select(F.col("geolocation_state").alias("state"), F.col("geolocation_city").alias("city")),
    }
    rows = None
    for name, cities in sources.items():
        cities = cities.where("city IS NOT NULL").withColumn("source", F.lit(name))
        rows = cities if rows is None else rows.unionByName(cities)
    counts = [F.count_if(F.col("source") == name).alias(name) for name in sources]
    spelled = rows.groupBy("state", "city").agg(F.count(F.lit(1)).alias("n"), *counts)
    return (
        spelled.withColumn("city_key", key("city"))
        .where("city_key <> ''")
        .groupBy("state", "city_key")
        .agg(
            F.min_by("city", F.struct(-F.col("n"), F.col("city"))).alias("city_name"),
            F.count(F.lit(1)).alias("spellings"),
            *[F.sum(name).alias(name) for name in sources],
        )
    )


CITY_DIRECTORY_SQL = r"""
WITH named AS (
  SELECT customer_state AS state, customer_city AS city, 'c' AS source FROM customers
  UNION ALL SELECT seller_state, seller_city, 's' FROM sellers
  UNION ALL SELECT geolocation_state, geolocation_city, 'g' FROM geolocation),
spelled AS (
  SELECT state, city, trim(regexp_replace(strip_accents(lower(city)), '[\s\x0b\x85\p{Z}]+', ' ', 'g')) AS city_key, count(*) AS n,
         count(*) FILTER (source = 'c') AS c, count(*) FILTER (source = 's') AS s, count(*) FILTER (source = 'g') AS g
  FROM named WHERE city IS NOT NULL GROUP BY ALL)
SELECT state, city_key, first(city ORDER BY n DESC, city) AS city_name, count(*) AS spellings,
       sum(c) AS customers, sum(s) AS sellers, sum(g) AS geo_points
FROM spelled WHERE city_key <> '' GROUP BY state, city_key
"""


# Names up to the first length are found by what is left of them after two letters are taken away.
# That takes too many forms for longer ones, but those share ten letters in a row if they are similar.
DELETED, ROW, IN_ROW = 30, 10, 29


def _without_one(text: F.Column) -> F.Column:
    """``text`` without each of its letters in turn."""
    places = F.filter(F.sequence(F.lit(0), F.char_length(text)), lambda i: i > 0)
    return F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.char_length(text))))


def _forms(text: F.Column) -> F.Column:
    """Hashes of pieces of a name, of which two names have one in common if at most two edits apart."""
    once = _without_one(text)
    fewer = F.concat(F.array(text), once, F.flatten(F.transform(once, _without_one)))
    rows = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(text) - ROW + 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(ROW)))
    none = F.array().cast("array<string>")
    forms = F.concat(F.when(F.char_length(text) <= DELETED, fewer).otherwise(none), F.when(F.char_length(text) >= IN_ROW, rows).otherwise(none))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def similar_city_names(t: Tables) -> DataFrame:
    """Pairs of cities of one state whose names are one or two edits apart: likely misspellings.

    An edit inserts, deletes or replaces a letter.  The city with more rows comes first.  Names meet
    where they have a form in common (see :func:`_forms`), so they aren't all compared with each other.
    """
    path = run_folder(t.spark, "city-directory")
    directory = city_directory(t).select("state", "city_key", (F.col("customers") + F.col("sellers") + F.col("geo_points")).alias("n"))
    directory.write.parquet(path)
    names = t.spark.read.parquet(path)
    forms = names.select(F.struct("city_key", "n").alias("one"), F.struct(F.coalesce("state", F.lit("")), F.col("state").isNull()).alias("place"), "state", F.explode(_forms(F.col("city_key"))).alias("form"))
    others = forms.select(F.col("one").alias("other"), "place", "form")
    first = F.struct(-F.col("one.n"), F.col("one.city_key")) < F.struct(-F.col("other.n"), F.col("other.city_key"))
    pairs = forms.join(others, ["place", "form"]).where(first).select("state", "one", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("one.city_key", "other.city_key", 2)).where("edits > 0").select(
        "state",
        F.col("one.city_key").alias("city_key"),
        F.col("other.city_key").alias("other_city_key"),
        "edits",
        F.col("one.n").alias("city_rows"),
        F.col("other.n").alias("other_rows"),
    )


SIMILAR_CITY_NAMES_SQL = f"""
WITH d AS (SELECT state, city_key, customers + sellers + geo_points AS n FROM ({CITY_DIRECTORY_SQL}))
SELECT a.state, a.city_key, b.city_key AS other_city_key, levenshtein(a.city_key, b.city_key) AS edits, a.n AS city_rows, b.n AS other_rows
FROM d a JOIN d b ON a.state IS NOT DISTINCT FROM b.state AND (a.n > b.n OR a.n = b.n AND a.city_key < b.city_key)
WHERE edits <= 2
"""
