"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document's set holds its distinct shingles, runs of ``words`` words.  Two documents are linked
where their sets' Jaccard similarity reaches ``percent``.  The steps:

1. Each text gives its set, a sketch of the set and a digest.  Documents with equal sets form a
   class, and only the class's smallest id takes part from there on.
2. The sketch follows fast similarity sketching: in each round every element goes to one random
   coordinate, and an earlier round's value stays.  Rounds go on until all coordinates are filled;
   after as many rounds as there are coordinates, further ones fill each coordinate from the whole
   set.  Every set thus has a full sketch whose matches concentrate around the similarity.
3. Bands of coordinates are bucket keys.  Ids that share a bucket, and whose one-bit marks don't
   rule out a similarity near the limit, go to one cluster.  Clusters may be too wide, never too narrow.
4. Inside a cluster, all texts' full sets are compared by an exact join on rare shingles.

Large clusters are cut into blocks, and every pair of blocks is compared in a task of its own.
The bands miss a pair at the limit with a probability below :data:`MISS`.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.shared import bounded, components, runs, saved, steps, text_bytes

# Coordinates in a band, and the chance at most that a pair at the limit shares no band.
BAND = 6
MISS = 1e-6
# Shingles that one comparing task holds; larger clusters are cut into blocks of about this size.
BLOCK_SHINGLES = 2_000_000
# Members of a bucket that are compared by their marks; if there are more, all are one cluster.
MARKED = 512

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_random = np.random.default_rng(7)
# A number for each byte: capitals A-Z as their small letters, white space nothing.
LETTER = _random.integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
LETTER[65:91] = LETTER[97:123]
LETTER[SPACE] = 0
PLACE = _random.integers(1, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the row that each word belongs to."""
    first = ~SPACE[data]
    fresh = np.zeros(len(data) + 1, bool)
    fresh[offsets] = True
    first[1:] &= SPACE[data[:-1]] | fresh[1:-1]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.diff(starts, append=len(data))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), BASE)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.add.reduceat(LETTER[data[starts[0] :]] * powers[within], starts - starts[0])
    return mix(sums), np.searchsorted(offsets, starts, "right") - 1


def shingle_sets(column: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes; a text of fewer words has one."""
    data, offsets = text_bytes(column)
    hashes, row = word_hashes(data, offsets)
    counts = np.bincount(row, minlength=len(column))
    ends = np.cumsum(counts)
    left = ends[row] - np.arange(len(row))  # words from here to the text's end
    total = np.zeros(len(hashes), np.uint64)
    for k in range(words):
        here = hashes[k:] * PLACE[k % 64]
        total[: len(here)] += np.where(left[: len(here)] > k, here, np.uint64(0))
    total = mix(total + np.minimum(left, words).astype(np.uint64))
    whole = (left >= words) | ((counts[row] < words) & (left == counts[row]))
    return [np.unique(total[e - c : e][whole[e - c : e]]) for e, c in zip(ends, counts)]


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """The fast similarity sketch of each set (none may be empty): ``size`` 64-bit values a row."""
    out = np.zeros((len(sets), size), np.uint64)
    filled = np.zeros((len(sets), size), bool)
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    seeds = np.arange(1, 2 * size + 1, dtype=np.uint64) * BASE
    for turn in range(size):
        if not len(elements):
            return out
        value = mix(elements + seeds[turn])
        cell = owner * size + (value % np.uint64(size)).astype(np.int64)
        open_ = ~filled.ravel()[cell]
        value, cell = mix(value[open_]), cell[open_]
        order = np.argsort(value)
        cell, where = np.unique(cell[order], return_index=True)
        out.ravel()[cell] = value[order][where]
        filled.ravel()[cell] = True
        lacking = ~filled.all(axis=1)
        keep = lacking[owner]
        elements, owner = elements[keep], owner[keep]
    for row in np.unique(owner):  # what chance has left open: the whole set decides each coordinate
        for k in np.flatnonzero(~filled[row]):
            out[row, k] = mix(sets[row] + seeds[size + k]).min()
    return out


def bands(percent: int) -> int:
    """Bands needed to miss a pair of that similarity with a chance of at most :data:`MISS`.

    There are always enough to fill the marks.
    """
    needed = math.log(MISS) / math.log1p(-((percent / 100) ** BAND)) if percent < 100 else 1
    return math.ceil(max(needed, 128 / BAND))


def _sketched(words: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            sets = shingle_sets(batch.column("text"), words)
            full = [k for k, s in enumerate(sets) if len(s)]
            sketch = sketches([sets[k] for k in full], count * BAND)
            keys = sketch.reshape(len(full), count, BAND)
            keys = mix((keys * PLACE[:BAND]).sum(axis=2, dtype=np.uint64) + np.arange(count, dtype=np.uint64) * BASE)
            marks = np.packbits((sketch[:, :128] >> np.uint64(17) & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            rows = {k: n for n, k in enumerate(full)}
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([keys[rows[k]].view(np.int64) if k in rows else None for k in range(len(sets))], pa.list_(pa.int64())),
                    pa.array([marks[rows[k]] if k in rows else None for k in range(len(sets))], pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest", "bands", "marks"],
            )

    return run


def _bucket_links(percent: int):
    # Marks agree with chance (1 + similarity) / 2 each; six deviations below the limit is out of the question.
    expected = (1 + percent / 100) / 2
    most = 128 * (1 - expected) + 6 * math.sqrt(128 * expected * (1 - expected))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links: list[tuple[int, int]] = []
        key, ids, marks, labels = None, [], np.zeros((MARKED, 2), np.uint64), np.zeros(MARKED, np.int64)
        for batch in batches:
            keys, members = batch.column("key").to_numpy(), batch.column("id").to_numpy()
            left, right = (batch.column(name).to_numpy().view(np.uint64) for name in ("left", "right"))
            alone = np.ones(len(keys), bool)
            alone[1:] &= keys[1:] != keys[:-1]
            alone[:-1] &= keys[1:] != keys[:-1]
            alone[[0, -1]] = False  # their buckets may go on in another batch
            for k in np.flatnonzero(~alone):
                if keys[k] != key:
                    key, ids = keys[k], []
                n = len(ids)
                if n == MARKED:
                    if labels.any():
                        links += [(ids[0], ids[label]) for label in np.unique(labels)]
                        labels[:] = 0
                    links.append((ids[0], members[k]))
                    continue
                marks[n] = left[k], right[k]
                labels[n] = n
                near = np.bitwise_count(marks[:n] ^ marks[n]).sum(axis=1) <= most
                for label in np.unique(labels[:n][near]):
                    links.append((ids[label], members[k]))
                    labels[:n][labels[:n] == label] = n
                ids.append(members[k])
            if links:
                a, b = zip(*set(links))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                links = []

    return run


def similar(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets that pairs of at least that similarity connect.

    Two such sets share one of their rarest shingles: if none of the first
    ``len - ceil(percent * len) + 1`` agreed, too few would remain.  Pairs that are already
    connected aren't compared again.
    """
    tokens, ranks, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(tokens), np.int64)
    place[np.argsort(counts, kind="stable")] = np.arange(len(tokens))
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    ranked = [np.sort(r) for r in np.split(place[ranks], cuts)]
    sizes = np.array([len(s) for s in sets])
    labels, own, holders, links = np.arange(len(sets)), np.zeros(len(tokens), bool), {}, []
    for k in np.argsort(sizes, kind="stable"):
        size = int(sizes[k])
        start = ranked[k][: size - -(-percent * size // 100) + 1].tolist()
        found = [holders[t] for t in start if t in holders]
        if found:
            near = np.unique(np.concatenate([np.array(f) for f in found]))
            near = near[(labels[near] != labels[k]) & (100 * sizes[near] >= percent * size)]
            if len(near):
                own[ranked[k]] = True
                starts = np.cumsum([0, *sizes[near[:-1]]])
                both = np.add.reduceat(own[np.concatenate([ranked[n] for n in near])].astype(np.int64), starts)
                own[ranked[k]] = False
                for n in near[100 * both >= percent * (size + sizes[near] - both)]:
                    if labels[n] != labels[k]:
                        links.append((int(n), int(k)))
                        labels[labels == labels[n]] = labels[k]
        for t in start:
            holders.setdefault(t, []).append(k)
    return links


def _verified(words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in runs(batches, "unit"):
            ids = unit.column("id").to_numpy()
            sets = [s for part in steps(iter(unit.to_batches()), "text") for s in shingle_sets(part.column("text"), words)]
            if links := similar(sets, percent):
                a, b = ids[np.array(links)].T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's group of near copies.

    Returns a row per document: the id, ``n_shingles`` (the size of its set), ``component_id``
    (the smallest id that links lead to, its own included) and ``kept`` (whether it is that one).
    Ids are whole numbers.  Case of A-Z and kinds of white space don't matter.  Texts that are
    null or without words have an empty set and no links; texts of fewer than ``words`` words have
    one shingle, the whole text.  Repeated rows are copies of each other; a row without an id takes
    no part and has no component.  Other columns of ``documents`` aren't read.
    """
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    shape = "id long, n_shingles long, digest binary, bands array<long>, marks array<long>"
    sketched = saved(bounded(texts).mapInArrow(_sketched(words, bands(percent)), shape), "sketches")
    first = saved(sketched.where("digest is not null").groupBy("digest").agg(F.min("id").alias("first")), "classes")
    members = sketched.select("id", "n_shingles", "digest").join(first, "digest", "left")
    members = saved(members.select("id", "n_shingles", F.coalesce("first", "id").alias("first")), "members")

    lone = sketched.join(first.select(F.col("first").alias("id")).where("id is not null"), "id", "left_semi")
    lone = lone.select("id", F.explode("bands").alias("key"), F.col("marks")[0].alias("left"), F.col("marks")[1].alias("right"))
    buckets = lone.repartition("key").sortWithinPartitions("key", "id")
    clusters = components(buckets.mapInArrow(_bucket_links(percent), "a long, b long"), "clusters")

    sizes = members.where("id = first").select("id", "n_shingles").distinct()
    clusters = saved(clusters.join(sizes, "id"), "cluster-members")
    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    clusters = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    clusters = clusters.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    unit = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    # Ids in clusters grow with the corpus, so this join never broadcasts them.
    units = clusters.select("id", unit.alias("unit")).hint("merge").join(texts, "id")
    links = units.repartition("unit").sortWithinPartitions("unit").mapInArrow(_verified(words, percent), "a long, b long")

    found = components(links, "near-copies").select(F.col("id").alias("first"), "component")
    out = members.join(found, "first", "left").withColumn("component_id", F.coalesce("component", "first"))
    return out.select(F.col("id").alias(id), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
