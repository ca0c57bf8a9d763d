"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, and is written as a table before the next
one reads it.  All but the last return documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.language import keep_known_languages, train_languages
from bazaar.llm.near_duplicates import near_duplicates
from bazaar.llm.packing import pack
from bazaar.llm.personal_data import mask_personal_data
from bazaar.llm.quality import keep_good
from bazaar.llm.queries import table, tokenizer_file
from bazaar.llm.secrets import RULES, mask_secrets
from bazaar.llm.shared import saved


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    return keep_known_languages(docs, train_languages(docs))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality."""
    return keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id.

    Rows have numbers of their own, as an id may be repeated, with the same text or another.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(rows, id=row).join(rows.select(row, "doc_id"), row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.groupBy("component_id").agg(F.min(order)[row].alias(row))
    copies = groups.join(kept, row, "left_anti").select(row)
    return rows.join(copies, row, "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data and secrets replaced by their kind.

    Long hexadecimal numbers alone stay: most are harmless, such as digests.
    """
    secret = tuple(rule for rule in RULES if rule.kind != "hex")
    masked = mask_secrets(mask_personal_data(docs), rules=secret)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_languages),
    ("quality", keep_quality),
    ("near copies", keep_one_copy),
    ("personal data", hide_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
