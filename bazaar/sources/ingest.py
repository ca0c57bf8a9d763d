"""Loading the raw tables with their declared schemas and writing them as tables.

Raw input is Parquet or headered CSV.  CSV is read with the declared
schema (never inferred), ``FAILFAST`` so a value that does not fit its type
fails the load (as do column names in another order), and ``multiLine`` with ``"`` escapes so free-text reviews
with quotes, commas and CR LF line breaks survive.  A multi-line CSV file
cannot be split across tasks, so it is converted once and everything
downstream reads the written Parquet tables.

Declared keys are enforced on the way in: order lines keep one row per
``(order_id, order_item_id)`` (repeats are copies) and reviews one row per
``review_id`` (the preferred row); tables without a key keep repeats.
Writes replace earlier content, so running a load twice leaves the same
tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas
from bazaar.operators.geo import filter_geolocation
from bazaar.operators.reviews import dedupe_reviews
from bazaar.session import join_path
from bazaar.tables import dedupe_items, read_declared

INGEST_REPORT_SCHEMA = "table_name string, rows_read bigint, rows_written bigint"


def ingest_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """A headered CSV file or folder as one of the nine tables, with its declared schema."""
    return (
        spark.read.schema(schemas.TABLES[table])
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_raw(spark: SparkSession, source: str, table: str, fmt: str = "parquet") -> DataFrame:
    """A raw table from ``source``: ``source/<table>.parquet`` or ``source/<table>.csv``."""
    if fmt == "parquet":
        return read_declared(spark, os.path.join(source, f"{table}.parquet"), schemas.TABLES[table])
    if fmt == "csv":
        return ingest_csv(spark, table, os.path.join(source, f"{table}.csv"))
    raise ValueError(f"unknown raw format {fmt!r}")


def enforce_key(table: str, df: DataFrame) -> DataFrame:
    """One row per declared key where repeats occur in the raw data."""
    if table == "order_items":
        return dedupe_items(df)
    if table == "order_reviews":
        return dedupe_reviews(df)
    return df


def write_table(df: DataFrame, target: str) -> None:
    """Replace the table at ``target`` (a Parquet folder)."""
    df.write.mode("overwrite").parquet(target)


def ingest_base_tables(spark: SparkSession, source: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """Load the nine tables, enforce declared keys, write each under ``target_root/<table>``.

    Rows read are counted by an observation during the write (no extra
    pass); rows written are counted from the written table.  Returns one
    row per table: table_name, rows_read, rows_written.
    """
    report = []
    for table in schemas.TABLES:
        seen = Observation(f"read_{table}")
        raw = read_raw(spark, source, table, fmt).observe(seen, F.count(F.lit(1)).alias("rows"))
        target = join_path(target_root, table)
        write_table(enforce_key(table, raw), target)
        written = spark.read.parquet(target).count()
        report.append((table, int(seen.get["rows"]), int(written)))
    return spark.createDataFrame(report, INGEST_REPORT_SCHEMA)


def load_geolocation_filtered(
    spark: SparkSession, geolocation: DataFrame, customers: DataFrame, target_root: str
) -> DataFrame:
    """Write the customer-zip geolocation points as ``geolocation_filtered`` and return the written rows."""
    target = join_path(target_root, "geolocation_filtered")
    write_table(filter_geolocation(geolocation, customers), target)
    return spark.read.schema(schemas.GEOLOCATION).parquet(target)
