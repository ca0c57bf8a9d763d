"""Exact nearest vectors by inner product: MaxScore over shards of postings.

Vectors are packed into shards, which hold for each component the list of its values (postings)
and their range.  A query's component adds at most its value times the end of that range, which
bounds what the components not yet read can still add.  Components with the widest bounds are
essential: their postings are traversed for all vectors.  The others are probed only for vectors
whose partial score and bound still reach the best scores so far.  Queries come in blocks, each
block meets each shard once, and the shards' best scores are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.shared import saved

# Vectors in a shard and queries in a block, at most.
SHARD = 8192
BLOCK = 512
# Components read at a time after the essential ones.
PROBE = 8


def _packed(scale: int, most: int):
    """Rows of whole shards: ids, width and the scaled components, one component after another."""

    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        width = max(v.shape[0] for _, v in held)
        values = np.concatenate([np.pad(v, ((0, width - len(v)), (0, 0))) for _, v in held], axis=1)
        ids = np.concatenate([i for i, _ in held])
        columns = [pa.array([ids], pa.list_(pa.int64())), pa.array([width], pa.int64()), pa.array([values.tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["ids", "width", "numbers"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        rows = 0
        for batch in batches:
            ids = batch.column("id").to_numpy()
            vectors = batch.column("vector")
            sizes = np.diff(vectors.offsets.to_numpy())
            for size in np.unique(sizes):
                place = np.flatnonzero(sizes == size)
                flat = vectors.take(pa.array(place)).flatten().to_numpy().astype(np.float64)
                part = np.floor(flat.reshape(len(place), size) * scale).T
                for start in range(0, len(place), most):
                    now = ids[place[start : start + most]]
                    if rows + len(now) > most:
                        yield pack(held)
                        held, rows = [], 0
                    held.append((now, part[:, start : start + most]))
                    rows += len(now)
        if held:
            yield pack(held)

    return run


def best_scores(query: np.ndarray, shard: np.ndarray, low: np.ndarray, high: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions in ``shard`` of all scores not below the ``top`` highest's last, and these scores.

    ``shard`` has a row for each component; ``low`` and ``high`` are each row's least and greatest value.
    """
    most = np.maximum(query * low, query * high)
    order = np.argsort(np.minimum(query * low, query * high) - most, kind="stable")
    rest = np.append(np.cumsum(most[order][::-1])[::-1], 0.0)  # what components from here on can add
    if shard.shape[1] <= top:
        return np.arange(shard.shape[1]), query @ shard
    # Some vectors' full scores set a first score to beat.  Components are essential as long as those
    # after them could reach it alone.
    first = np.partition(query @ shard[:, : 8 * top], -top)[-top]
    essential = order[: max(int(np.argmax(np.append(rest[:-1], -np.inf) < first)), 1)]
    partial = query[essential] @ shard[essential]
    # Full scores of the vectors that lead so far set the score to beat.
    lead = np.argpartition(partial, -top)[-top:]
    others = order[len(essential) :]
    beat = (partial[lead] + query[others] @ shard[np.ix_(others, lead)]).min()
    keep = np.flatnonzero(partial + rest[len(essential)] >= beat)
    partial = partial[keep]
    for start in range(len(essential), len(order), PROBE):
        probed = order[start : start + PROBE]
        partial = partial + query[probed] @ shard[np.ix_(probed, keep)]
        competitive = partial + rest[min(start + PROBE, len(order))] >= beat
        keep, partial = keep[competitive], partial[competitive]
    return keep, partial


def _searched(top: int):
    def numbers(row: dict, name: str) -> np.ndarray:
        return np.frombuffer(row[name + "numbers"], np.float64).reshape(row[name + "width"], -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names if not name.endswith("ids")}
                ids, query_ids = (batch.column(name)[k].values.to_numpy() for name in ("ids", "query_ids"))
                shard, queries = numbers(row, ""), numbers(row, "query_")
                width = min(len(shard), len(queries))
                shard, queries = shard[:width], queries[:width].T
                # Beyond 2**53, sums of doubles aren't exact: Python's whole numbers are.
                largest = float(np.abs(shard).max(initial=0)) * float(np.abs(queries).max(initial=0)) * width
                if largest >= 2.0**53:
                    shard, queries = (np.vectorize(int, otypes=[object])(x) for x in (shard, queries))
                low, high = (shard.min(axis=1), shard.max(axis=1)) if width else (np.zeros(0), np.zeros(0))
                found = []
                for query_id, query in zip(query_ids.tolist(), queries):
                    # One more than wanted, as the query itself may be among them.
                    at, scores = best_scores(query, shard, low, high, top + 1)
                    near, scores = ids[at], scores.astype(np.int64)
                    other = near != query_id
                    near, scores = near[other], scores[other]
                    best = np.lexsort((near, -scores))[:top]
                    found.append((np.full(len(best), query_id), near[best], scores[best]))
                columns = [pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, id: str = "vec_id", vector: str = "embedding", top: int = 10, scale: int = 1024) -> DataFrame:
    """The ``top`` vectors with the highest inner product for each query, without the query itself.

    Components count as whole numbers, the floor of ``scale`` times their value.  Returns rows of
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.  Vectors
    that are null, or hold null or non-finite components, take no part; a shorter vector's missing
    components are 0.  Rows that repeat an id count once, with the smallest of their vectors.
    ``queries`` has the same columns as ``vectors``.
    """

    def packed(df: DataFrame, most: int, job: str) -> DataFrame:
        rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
        usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & usable)
        rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
        return saved(rows.mapInArrow(_packed(scale, most), "ids array<long>, width long, numbers binary"), job)

    shards, blocks = packed(vectors, SHARD, "shards"), packed(queries, BLOCK, "query-blocks")
    # Each shard is in one lane, and each block of queries goes to all lanes: as many as tasks run at once.
    lanes = max(min(shards.count(), vectors.sparkSession.sparkContext.defaultParallelism), 1)
    shards = shards.withColumn("lane", F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(lanes)))
    blocks = blocks.select(*[F.col(c).alias("query_" + c) for c in blocks.columns])
    blocks = blocks.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    found = shards.join(blocks, "lane").drop("lane").mapInArrow(_searched(top), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "vec_id", "score")
