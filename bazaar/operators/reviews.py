"""Review de-duplication.

``review_id`` is meant to be a key but repeats: exact copies, and ids
reused by another order's review.  One row per id is kept, chosen by a
fixed total order so the result does not depend on file order or
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Preference order among rows sharing a review_id: earliest creation date,
# then smallest order_id, earliest answer time, lowest score, smallest
# title, smallest message; NULL sorts before any value in each.
REVIEW_PREFERENCE = [
    "review_creation_date",
    "order_id",
    "review_answer_timestamp",
    "review_score",
    "review_comment_title",
    "review_comment_message",
]

REVIEW_COLUMNS = [
    "review_id",
    "order_id",
    "review_score",
    "review_comment_title",
    "review_comment_message",
    "review_creation_date",
    "review_answer_timestamp",
]


def review_order() -> list:
    return [F.col(c).asc_nulls_first() for c in REVIEW_PREFERENCE]


def dedupe_reviews(reviews: DataFrame, order: list | None = None) -> DataFrame:
    """Keep the preferred row per ``review_id``.

    ``order`` (column expressions) replaces the default preference order.
    A ``row_number() == 1`` filter over a window partitioned by the key;
    Spark plans it with a per-partition group limit before the shuffle, so
    repeated ids are reduced map-side.
    """
    w = Window.partitionBy("review_id").orderBy(*(order or review_order()))
    return (
        reviews.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .select(*REVIEW_COLUMNS)
    )


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """review_id, order_id and review_score of the rows that :func:`dedupe_reviews` keeps.

    Titles and messages only decide between rows of the same order and score, so they are left out
    and never shuffled.
    """
    order = [F.col(c).asc_nulls_first() for c in REVIEW_PREFERENCE if not c.startswith("review_comment_")]
    return dedupe_reviews(reviews, order).select("review_id", "order_id", "review_score")


DEDUPE_REVIEWS_SQL = """
SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
       review_creation_date, review_answer_timestamp
FROM order_reviews
QUALIFY row_number() OVER (
  PARTITION BY review_id
  ORDER BY review_creation_date ASC NULLS FIRST, order_id ASC NULLS FIRST,
           review_answer_timestamp ASC NULLS FIRST, review_score ASC NULLS FIRST,
           review_comment_title ASC NULLS FIRST, review_comment_message ASC NULLS FIRST) = 1
"""


def review_words_by_score(reviews: DataFrame) -> DataFrame:
    """Per word of the reviews, how many use it and how much likelier low scores use it than high ones.

    Words are runs of letters and accents in the title or the message, in lower case, and count
    once per review.  Low reviews have a score of 1 or 2, high ones 4 or 5.  ``complaint_odds`` is
    the ratio of the odds that a low and that a high review uses the word; halves are added to all
    four counts, so that it is defined for words which only one side uses.
    """
    found = F.regexp_extract_all(F.concat_ws(" ", "review_comment_title", "review_comment_message"), F.lit(r"([\p{L}\p{M}]+)"))
    score = F.col("review_score")
    kept = (
        dedupe_reviews(reviews)
        .select(score, F.array_distinct(F.transform(found, F.lower)).alias("words"))
        .where(score.isNotNull() & (F.size("words") > 0))
    )
    low, high = score.between(1, 2), score.between(4, 5)
    totals = kept.agg(F.count_if(low).alias("all_low"), F.count_if(high).alias("all_high"))
    words = kept.select(score, F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(low).alias("low_reviews"),
        F.count_if(high).alias("high_reviews"),
        F.avg("review_score").alias("avg_score"),
    )
    odds = lambda used, total: (F.col(used) + 0.5) / (F.col(total) - F.col(used) + 0.5)
    return words.crossJoin(F.broadcast(totals)).select(
        "word",
        "reviews",
        "low_reviews",
        "high_reviews",
        "avg_score",
        (odds("low_reviews", "all_low") / odds("high_reviews", "all_high")).alias("complaint_odds"),
    )


REVIEW_WORDS_BY_SCORE_SQL = f"""
WITH r AS ({DEDUPE_REVIEWS_SQL}),
kept AS (
  SELECT review_score AS score, list_distinct(regexp_extract_all(
           lower(concat_ws(' ', review_comment_title, review_comment_message)), '[\\p{{L}}\\p{{M}}]+')) AS words
  FROM r WHERE review_score IS NOT NULL),
totals AS (
  SELECT count(*) FILTER (score <= 2) AS l, count(*) FILTER (score >= 4) AS h FROM kept WHERE len(words) > 0),
used AS (
  SELECT word, count(*) AS reviews, count(*) FILTER (score <= 2) AS low, count(*) FILTER (score >= 4) AS high,
         avg(score) AS avg_score
  FROM (SELECT score, unnest(words) AS word FROM kept) GROUP BY word)
SELECT word, reviews, low AS low_reviews, high AS high_reviews, avg_score,
       ((low + 0.5) / (l - low + 0.5)) / ((high + 0.5) / (h - high + 0.5)) AS complaint_odds
FROM used, totals
"""
