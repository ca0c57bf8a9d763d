"""The bundle of marketplace tables every job starts from.

``Tables`` holds the nine base tables as lazy DataFrames read with their
declared schemas.  Two derived views are shared by most jobs:

* ``items``: order lines counted once per ``(order_id, order_item_id)``.
  Repeated lines are exact copies, so any copy may be kept.
* ``reviews``: one review per ``review_id``, chosen by a fixed order
  (see :func:`bazaar.operators.reviews.dedupe_reviews`).
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bazaar import schemas


def read_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet files with their declared schema; a column that they lack is an error, not NULL."""
    missing = set(schema.names) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one base table from ``folder`` with its declared schema.

    ``fmt='parquet'`` reads ``folder/name.parquet`` (file or directory);
    ``fmt='table'`` reads a folder written by :func:`bazaar.sources.ingest.ingest_base_tables`
    (``folder/name``).
    """
    schema = schemas.TABLES[name]
    if fmt == "parquet":
        return read_declared(spark, os.path.join(folder, f"{name}.parquet"), schema)
    if fmt == "table":
        return read_declared(spark, os.path.join(folder, name), schema)
    raise ValueError(f"unknown table format {fmt!r}")


def dedupe_items(items: DataFrame) -> DataFrame:
    """One row per ``(order_id, order_item_id)``; repeated lines are copies.

    Because lines sharing the key are exact copies, a whole-row ``distinct``
    gives one row per key.  It runs as a hash aggregation with a map-side
    partial step, so copies collapse before they are shuffled and a line
    repeated very many times does not land on one task.  (Keeping one row
    per key with ``dropDuplicates`` would carry the other columns in
    ``first`` buffers, which forces a sort-based aggregation.)
    """
    return items.distinct()


def keys_of(df: DataFrame, *cols: str) -> DataFrame:
    """Distinct values of ``cols``: the build side of a semi or anti join.

    Reducing to distinct keys first (map-side) keeps a key that repeats a
    great many times from sending all its rows to one join task.
    """
    return df.select(*cols).distinct()


# Bundle field -> stored table name.
FIELDS = {
    "customers": "customers",
    "orders": "market_orders",
    "items_raw": "order_items",
    "payments": "order_payments",
    "reviews_raw": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "translation": "category_translation",
}

# Tables that grow with the orders, and the key that most jobs need them by.
KEPT_BY = {
    "customers": "customer_id",
    "market_orders": "order_id",
    "order_items": "order_id",
    "order_payments": "order_id",
}


class Tables:
    """Lazy DataFrames of the nine base tables plus the de-duplicated views.

    Frames are given directly (keyword per field) or read on first use by
    :meth:`load`, so a job only lists the files of the tables it touches.
    """

    def __init__(
        self,
        loader: Callable[[str], DataFrame] | None = None,
        session: SparkSession | None = None,
        **frames: DataFrame,
    ):
        unknown = set(frames) - set(FIELDS)
        if unknown:
            raise TypeError(f"unknown tables: {sorted(unknown)}")
        self._frames: dict[str, DataFrame] = dict(frames)
        self._loader = loader
        self._session = session
        self._cache: dict[str, DataFrame] = {}
        self.is_kept = False

    def _get(self, field: str) -> DataFrame:
        if field not in self._frames:
            if self._loader is None:
                raise KeyError(f"table {FIELDS[field]!r} was not given")
            self._frames[field] = self._loader(FIELDS[field])
        return self._frames[field]

    customers = property(lambda self: self._get("customers"))
    orders = property(lambda self: self._get("orders"))
    items_raw = property(lambda self: self._get("items_raw"))
    payments = property(lambda self: self._get("payments"))
    reviews_raw = property(lambda self: self._get("reviews_raw"))
    products = property(lambda self: self._get("products"))
    sellers = property(lambda self: self._get("sellers"))
    geolocation = property(lambda self: self._get("geolocation"))
    translation = property(lambda self: self._get("translation"))

    @property
    def spark(self) -> SparkSession:
        if self._session is not None:
            return self._session
        return next(iter(self._frames.values())).sparkSession

    @property
    def items(self) -> DataFrame:
        if "items" not in self._cache:
            self._cache["items"] = dedupe_items(self.items_raw)
        return self._cache["items"]

    def lines(self, *columns: str) -> DataFrame:
        """``columns`` of every order line, copies counted once.

        Only these columns and the key are read.  Lines are shuffled once, by order, so that
        grouping or joining them by order needs no further shuffle.
        """
        if self.is_kept:
            return self.items_raw.select(*columns)
        key = ["order_id", "order_item_id"]
        wanted = self.items_raw.select(*key, *[c for c in columns if c not in key])
        return wanted.repartition("order_id").distinct().select(*columns)

    @contextmanager
    def kept(self) -> Iterator[Tables]:
        """These tables for several jobs in a row: the large ones are shuffled once and then kept.

        Orders, their lines and payments are kept by order, customers by account, so joining or
        grouping them by these keys needs no further shuffle.  Each table is kept from its first
        use to the end of the ``with`` block; what doesn't fit in memory goes to local disks.
        """
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        held: list[DataFrame] = []

        def load(name: str) -> DataFrame:
            table = self.by_name(name)
            if name not in KEPT_BY:
                return table
            # With a fixed number of partitions, all of them stay divided alike.
            table = table.repartition(parts, KEPT_BY[name])
            held.append((table.distinct() if name == "order_items" else table).persist())
            return held[-1]

        tables = Tables(load, self.spark)
        tables.is_kept = True
        try:
            yield tables
        finally:
            for table in [*held, *tables._cache.values()]:
                table.unpersist()

    def shared(self, name: str, by: str, step: DataFrame) -> DataFrame:
        """``step``, which several jobs start from; :meth:`kept` tables compute it once and keep it divided by ``by``."""
        if not self.is_kept:
            return step
        if name not in self._cache:
            parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self._cache[name] = step.repartition(parts, by).persist()
        return self._cache[name]

    @property
    def reviews(self) -> DataFrame:
        if "reviews" not in self._cache:
            from bazaar.operators.reviews import dedupe_reviews

            self._cache["reviews"] = dedupe_reviews(self.reviews_raw)
        return self._cache["reviews"]

    @classmethod
    def load(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "Tables":
        """The nine tables of ``folder``, each read on first use; nothing is computed yet."""
        return cls(loader=lambda name: read_table(spark, folder, name, fmt), session=spark)

    def by_name(self, name: str) -> DataFrame:
        """Base table by its stored name (``market_orders`` for orders)."""
        field = {stored: f for f, stored in FIELDS.items()}[name]
        return self._get(field)
