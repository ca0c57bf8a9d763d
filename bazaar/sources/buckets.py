"""A store of tables in hash buckets, of which an update rewrites only some.

Each update writes its buckets to a folder of its own and then a new version: a list of where every
bucket lies and of the batches taken in so far.  Readers follow the newest complete version, so they
see the whole update or nothing of it, and an update that stopped leaves no trace in later ones.
Nothing is replaced or removed.  One update may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.session import join_path
from bazaar.sources.files import exists, list_dirs

VERSION = "kind string, name string, bucket int, place string"


class BucketStore:
    """The store in the folder ``root``.  ``count``, the number of buckets, must stay the same."""

    def __init__(self, spark: SparkSession, root: str, count: int = 32):
        self.spark, self.root, self.count = spark, root, count
        versions = join_path(root, "versions")
        complete = [v for v in list_dirs(spark, versions) if exists(spark, join_path(versions, v, "_SUCCESS"))]
        self.version = max(map(int, complete), default=0)
        self.places: dict[tuple[str, int], str] = {}
        self.batches: set[str] = set()
        if complete:
            for row in spark.read.schema(VERSION).json(join_path(versions, f"{self.version:08}")).collect():
                if row.kind == "batch":
                    self.batches.add(row.name)
                else:
                    self.places[row.name, row.bucket] = row.place
        self.run = self._new_run()

    @staticmethod
    def _new_run() -> str:
        return f"run-{uuid.uuid4().hex[:12]}"

    def bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.count)).cast("int")

    def buckets(self, keys: DataFrame, key: str) -> set[int]:
        """The buckets that ``keys`` lie in."""
        return {row[0] for row in keys.select(self.bucket(key)).distinct().collect()}

    def read(self, table: str, schema: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows of a table, or those of some buckets; written ones count before they are committed."""
        wanted = range(self.count) if buckets is None else buckets
        paths = [self.places[table, k] for k in sorted(wanted) if (table, k) in self.places]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)  # known to be empty, so that joins with it are left out
        return self.spark.read.schema(schema).parquet(*[join_path(self.root, path) for path in paths])

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` with their ``bucket``, each bucket in one partition: grouping by it and more needs no shuffle."""
        return rows.withColumn("bucket", self.bucket(key)).repartition("bucket")

    def write(self, table: str, rows: DataFrame, key: str, buckets: set[int]) -> None:
        """Put ``rows`` in place of what ``buckets`` hold.  Rows that have a ``bucket`` were dealt before."""
        path = join_path(self.root, self.run, table)
        if "bucket" not in rows.columns:
            rows = rows.withColumn("bucket", self.bucket(key)).hint("rebalance", "bucket")
        rows.write.partitionBy("bucket").parquet(path)
        found = {int(name.partition("=")[2]) for name in list_dirs(self.spark, path) if name.startswith("bucket=")}
        for k in buckets:
            self.places.pop((table, k), None)
        for k in found:
            self.places[table, k] = f"{self.run}/{table}/bucket={k}"

    def commit(self, batch: str) -> None:
        """Make what was written the newest version, with ``batch`` taken in."""
        self.batches.add(batch)
        rows = [("batch", name, None, None) for name in sorted(self.batches)]
        rows += [("bucket", name, k, place) for (name, k), place in sorted(self.places.items())]
        self.version += 1
        frame = self.spark.createDataFrame(rows, VERSION).coalesce(1)
        # Only an update that stopped can have left this version behind, and then it is incomplete.
        frame.write.mode("overwrite").json(join_path(self.root, "versions", f"{self.version:08}"))
        self.run = self._new_run()
