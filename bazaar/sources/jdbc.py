"""Publishing tables to a relational database and reading them back, over JDBC.

Writes insert in batches of 10,000 rows and replace the table.  Reads are
split across parallel readers on a numeric partition column when one is
given (each reader takes a stride of the column's range, so every stored
row is read exactly once), keep ``timestamp_ntz`` wall-clock values
(``preferTimestampNTZ``), and are cast to the declared schema so money
keeps its cents as ``decimal(18,2)``.

The driver jar of the target database must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar import schemas

INSERT_BATCH = 10_000


def write_database(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Replace ``table`` with the rows of ``df``, inserting ``INSERT_BATCH`` rows per batch."""
    (
        df.write.mode("overwrite")
        .option("batchsize", INSERT_BATCH)
        .option("truncate", False)
        .jdbc(url, table, properties=properties or {})
    )


def read_database(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    readers: int = 8,
) -> DataFrame:
    """A database table (or ``(query) alias``) as a frame cast to its declared schema when known."""
    reader = spark.read.option("preferTimestampNTZ", True)
    props = dict(properties or {})
    if partition_column is not None:
        df = reader.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                         numPartitions=readers, properties=props)
    else:
        df = reader.jdbc(url, table, properties=props)
    schema = schemas.TABLES.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_database_tables(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """Rows read back per marketplace table: table_name, rows."""
    counts = [(name, read_database(spark, url, name, properties).count()) for name in schemas.TABLES]
    return spark.createDataFrame(counts, "table_name string, rows bigint")
