"""The corpus operators over a folder of tables, with results in columns of plain types."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm.archives import archive_pages
from bazaar.llm.byte_pairs import encode_and_decode
from bazaar.llm.language import predict_languages, train_languages
from bazaar.llm.near_duplicates import near_duplicates
from bazaar.llm.packing import pack
from bazaar.llm.page_text import extract_text
from bazaar.llm.personal_data import KINDS, find_personal_data
from bazaar.llm.quality import score_quality
from bazaar.llm.secrets import find_secrets
from bazaar.llm.token_alignment import align_tokenizers
from bazaar.llm.vector_search import nearest


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    documents = table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    network = train_languages(documents.where(~held_out))
    predicted = predict_languages(documents, network)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What reading back the archives of all pages gives for each page."""
    records = archive_pages(table(spark, sf_dir, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest embeddings for every hundredth one."""
    vectors = table(spark, sf_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def _joined(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _counted(found: DataFrame, kinds: tuple[str, ...], base: Column) -> DataFrame:
    """Counts per kind and a digest of the ``base`` spans, and all spans as a string."""
    digest = F.sha2(_joined(F.col("base")).cast("binary"), 256)
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in kinds]
    return found.withColumn("base", base).select("doc_id", *counts, digest.alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def secrets_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, with counts of the general kinds."""
    kinds = ("assign", "access", "hex")
    found = find_secrets(table(spark, sf_dir, "documents"))
    return _counted(found, kinds, F.filter("spans", lambda s: s["kind"].isin(*kinds)))


def personal_data_in_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document, with counts of what the patterns find."""
    found = find_personal_data(table(spark, sf_dir, "documents"))
    return _counted(found, KINDS, F.filter("spans", lambda s: s["pattern"]))


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's quality score, and whether it is good enough to keep."""
    return score_quality(table(spark, sf_dir, "documents"))


def near_copies_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their runs of three words."""
    return near_duplicates(table(spark, sf_dir, "documents"), words=3, percent=85)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 1024 tokens."""
    return pack(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids, and of the bytes that these decode to."""
    coded = encode_and_decode(table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how common their pairs of ids are."""
    documents = table(spark, sf_dir, "documents")
    return align_tokenizers(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def main_text_of_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, sf_dir, "pages"))
