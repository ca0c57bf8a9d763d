"""Hard negatives: for each anchor and positive, rows of other labels that score almost as high.

Scores are inner products of whole numbers.  Anchors come in blocks, and each block meets each shard
of rows once.  A first meeting finds every anchor's positives.  They bound the scores that matter, so
a second one passes on only each shard's highest negatives below each positive.

These pairs go through a secondary sort: a key packs the anchor, the falling score and the id, rows
are dealt out by anchor and sorted by key, and an iterator over the sorted rows opens a window at
each positive and emits the negatives that follow until the window is full.  It holds one anchor's
open windows, never its rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaar.llm.shared import saved

# Rows in a shard, anchors in a block, and blocks (about) in a group.
SHARD = 16_384
BLOCK = 512
GROUP = 128

# A key: numbers whose bytes sort like the anchor, the falling score, positives first, and the id.
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
SIGN = np.uint64(1 << 63)


def keys(anchors: np.ndarray, scores: np.ndarray, negative: bool, ids: np.ndarray) -> np.ndarray:
    out = np.empty(len(ids), KEY)
    unsigned = lambda values: np.asarray(values, np.int64).view(np.uint64) ^ SIGN
    out["anchor"], out["score"], out["id"] = unsigned(anchors), ~unsigned(scores), unsigned(ids)
    out["negative"] = negative
    return out


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers in doubles, held at the ends of the 64-bit range."""
    largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 2.0**53:
        return (left @ right.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(left) @ whole(right).T, -(2**63), 2**63 - 1).astype(np.int64)


def first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores in order, ties by smaller id."""
    near = np.arange(len(scores))
    if len(near) > count:
        near = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return near[np.lexsort((ids[near], -scores[near]))[:count]]


def _packed(most: int):
    """Rows in blocks of ``most``: ids, labels, limits and vectors of one width."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                part = batch.slice(start, most)
                vectors = part.column("vector")
                sizes = np.diff(vectors.offsets.to_numpy())
                width = int(sizes.max(initial=0))
                numbers = np.zeros((len(sizes), width))
                numbers[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
                limits = np.array(part.column("limits").to_pylist(), np.int64)
                row = {
                    "ids": part.column("id").to_numpy().tobytes(),
                    "labels": part.column("label").to_numpy().tobytes(),
                    "limits": limits.tobytes(),
                    "numbers": numbers.tobytes(),
                    "width": width,
                }
                yield pa.RecordBatch.from_pylist([row])

    return run


BLOCKS = "ids binary, labels binary, limits binary, numbers binary, width long"
FOUND = "anchor long, id long, score long, key binary"


def _met(choose: Callable[..., np.ndarray]):
    """Score a block of anchors against a shard and pass on what ``choose`` takes for each anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist()):
            whole = lambda name: np.frombuffer(row[name], np.int64)
            vectors = lambda side: np.frombuffer(row[side + "numbers"]).reshape(-1, max(row[side + "width"], 1))
            ids, labels, anchors, own = (whole(name) for name in ("ids", "labels", "anchor_ids", "anchor_labels"))
            shard, block = vectors(""), vectors("anchor_")
            width = min(shard.shape[1], block.shape[1])
            scores = products(block[:, :width], shard[:, :width]) if row["width"] and row["anchor_width"] else np.zeros((len(anchors), len(ids)), np.int64)
            limits = whole("anchor_limits").reshape(len(anchors), -1)
            found = [choose(anchors[k], own[k], limits[k], scores[k], ids, labels) for k in range(len(anchors))]
            found = np.concatenate(found).astype(KEY)  # joining arrays turns their bytes to the machine's order
            signed = lambda values: pa.array((values.astype(np.uint64) ^ SIGN).view(np.int64))
            columns = [signed(found["anchor"]), signed(found["id"]), signed(~found["score"].astype(np.uint64))]
            offsets = pa.array(np.arange(len(found) + 1, dtype=np.int32) * KEY.itemsize)
            packed = pa.Array.from_buffers(pa.binary(), len(found), [None, offsets.buffers()[1], pa.py_buffer(found.tobytes())])
            yield pa.RecordBatch.from_arrays([*columns, packed], ["anchor", "id", "score", "key"])

    return run


def _alike(count: int):
    """The shard's first ``count`` other rows of the anchor's label."""

    def choose(anchor, own, limits, scores, ids, labels):
        same = np.flatnonzero((labels == own) & (ids != anchor))
        same = same[first(scores[same], ids[same], count)]
        return keys(np.full(len(same), anchor), scores[same], False, ids[same])

    return choose


def _close(count: int, percent: int):
    """The shard's first ``count`` rows of other labels below each of the anchor's positives."""

    def choose(anchor, own, limits, scores, ids, labels):
        limits = np.unique(limits[limits >= 0])  # nothing lies between a negative score and a share of it
        taken = np.zeros(len(ids), bool)
        if len(limits):
            other = np.flatnonzero((labels != own) & (scores <= limits[-1]) & (scores >= -(-percent * int(limits[0]) // 100)))
            for limit in limits.tolist():
                below = other[(scores[other] <= limit) & (scores[other] >= -(-percent * limit // 100))]
                taken[below[first(scores[below], ids[below], count)]] = True
        return keys(np.full(taken.sum(), anchor), scores[taken], True, ids[taken])

    return choose


def _windows(positives: int, negatives: int, percent: int):
    """Emit each positive's negatives from rows that are sorted by key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, windows = None, []  # each window: positive's id, its score, and negatives found
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column("key").to_pylist()), KEY)
            whole = lambda values: (values.astype(np.uint64) ^ SIGN).view(np.int64).tolist()
            out = []
            for anchor, score, negative, id in zip(whole(rows["anchor"]), whole(~rows["score"].astype(np.uint64)), rows["negative"].tolist(), whole(rows["id"])):
                if anchor != now:
                    now, windows = anchor, []
                if not negative:
                    if len(windows) < positives:
                        windows.append([id, score, 0])
                    continue
                for window in windows:
                    if window[2] < negatives and percent * window[1] <= 100 * score:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], id, window[1], score))
            columns = zip(*out) if out else [[]] * 6
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Each anchor's hardest negatives below each of its positives.

    Components count as whole numbers, the floor of ``scale`` times their value.  An anchor's
    positives are its ``positives`` highest-scoring other rows of the same label.  For each, the
    ``negatives`` highest-scoring rows of other labels follow whose score is at most the positive's
    and at least ``percent`` % of it; ties go to the smaller id.  Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id`` and both scores.  ``anchors`` holds some of
    ``rows``, by their ``id``.  Rows without an id, label or vector, or with a null or non-finite
    component take no part; a shorter vector's missing components are 0.  Rows that repeat an id count
    once, with the smallest of their labels and vectors.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    numbers = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    taking = rows.where(F.col(id).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & usable)
    taking = taking.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), numbers.alias("vector"))
    taking = saved(taking.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "vectors")
    chosen = anchors.select(F.col(id).cast("long").alias("id")).distinct()
    chosen = saved(taking.join(chosen, "id", "left_semi"), "anchors")

    slots = rows.sparkSession.sparkContext.defaultParallelism
    most = min(max(math.ceil(taking.count() / slots), 1), SHARD)
    no_limits = F.array(*[F.lit(-1).cast("long")] * positives)
    shards = saved(taking.withColumn("limits", no_limits).mapInArrow(_packed(most), BLOCKS), "shards")
    lanes = min(shards.count(), slots) or 1

    def meet(blocks: DataFrame, choose: Callable[..., np.ndarray]) -> DataFrame:
        """What each block finds in each shard.

        A shard lies in one lane and a block in one group, and each lane meets each group.
        """
        packed = saved(blocks.mapInArrow(_packed(BLOCK), BLOCKS), "anchor-blocks")
        groups = max(math.ceil(packed.count() / GROUP), 1)
        dealt = lambda count: F.pmod(F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(count))
        every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
        left = shards.withColumn("lane", dealt(lanes)).withColumn("group", every(groups))
        right = packed.select(*[F.col(c).alias("anchor_" + c) for c in packed.columns])
        right = right.withColumn("group", dealt(groups)).withColumn("lane", every(lanes))
        return left.join(right, ["lane", "group"]).drop("lane", "group").mapInArrow(_met(choose), FOUND)

    alike = meet(chosen.withColumn("limits", no_limits), _alike(positives))
    order = Window.partitionBy("anchor").orderBy("key")
    alike = saved(alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives).drop("rank"), "positives")
    limits = alike.groupBy(F.col("anchor").alias("id")).agg(F.collect_list("score").alias("found"))
    padded = F.slice(F.concat("found", no_limits), 1, positives).alias("limits")
    close = meet(chosen.join(limits, "id").select("id", "label", "vector", padded), _close(negatives, percent))

    pairs = alike.select("anchor", "key").union(close.select("anchor", "key"))
    dealt = pairs.repartition("anchor").sortWithinPartitions("key").select("key")
    shape = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return dealt.mapInArrow(_windows(positives, negatives, percent), shape)
