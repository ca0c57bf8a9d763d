"""Helpers of the corpus operators: saved intermediate tables, Arrow batches and components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.session import run_folder

# Bytes of text that one step of numpy work takes at a time; a longer text is a step of its own.
STEP_BYTES = 1 << 20


# Bytes of text that Spark hands to a Python task at a time.
BATCH_BYTES = 8 << 20


def bounded(texts: DataFrame) -> DataFrame:
    """``texts`` itself; its session hands them to tasks in batches of at most :data:`BATCH_BYTES`.

    Spark's own limit counts rows first, and some texts are very long.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return texts


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read again.

    This cuts the lineage: a lost executor costs the tasks after the table, not those before it.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def steps(batches: Iterator[pa.RecordBatch], text: str, most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``most`` bytes of ``text``, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column (null: empty) and each row's start in them, with the end last."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def keep_rows(documents: DataFrame, text: str, judge, rows: int = 1 << 20) -> DataFrame:
    """The rows whose text is accepted, with all their columns and without a shuffle.

    ``judge()`` is called once in a task and gives the function that takes a column of at most
    ``rows`` texts and returns whether each is accepted.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accepts = judge()
        for batch in steps(batches, text):
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                yield part.filter(pa.array(accepts(part.column(text)), pa.bool_()))

    return bounded(documents).mapInArrow(run, documents.schema)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each value of ``key``, which arrive side by side."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1), len(values)]
        for start, stop in zip(cuts[:-1], cuts[1:]):
            if held and values[start] != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = values[start]
    if held:
        yield pa.Table.from_batches(held)


def components(links: DataFrame, job: str) -> DataFrame:
    """The connected component of every id in ``links`` (a long, b long): columns id and component.

    A component is named by its smallest id.  Rounds of two steps rehang every id's neighbours on
    the smallest id near it, until each id hangs on its component's smallest one.  A row is a pair
    of numbers and the number of rows never grows beyond that of the links, so a component may
    hold any share of all ids.
    """
    links = saved(links.where("a <> b").distinct(), f"{job}-links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        # Larger neighbours move to the smallest id around.
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        wide = wide.where("a <> b").distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("least"))
        # Smaller neighbours and the id itself move to the smallest of them.
        near = wide.join(least, "a")
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
        links = saved(moved.union(near.select("a", F.col("least").alias("b"))).distinct(), f"{job}-round")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    hung = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return hung.union(links.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` different rows of ``df``, chosen by a hash of ``key``; all of a smaller table.

    Equal rows count once, so a text with any number of copies can't fill the sample.  The same
    table gives the same rows in the same order.
    """
    share = rows / max(df.agg(F.approx_count_distinct(key)).first()[0], 1)
    chosen = df.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < int(min(share, 1) * (1 << 30)))
    return chosen.distinct().sortWithinPartitions(*df.columns)
