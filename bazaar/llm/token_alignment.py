"""How the tokens of two tokenizers lie on each other, over a whole corpus.

Tokens of a text are linked where their bytes overlap, and places where both tokenizers end a token
cut the text into groups.  A pair of ids counts as often as it is linked anywhere in the corpus.

The distinct pairs get a minimal perfect hash, which numbers them without gaps.  Counts are then
dense vectors indexed by that number: every task fills one, and a tree of sums adds them up.  A
second pass aligns the documents again and looks the counts up; as the hash gives any key some
number, the pair stored there is compared.  Pairs are handled in shares of :data:`SHARE` at most, so
that hash and counts fit into memory whatever the corpus.
"""

from __future__ import annotations

import functools
import hashlib
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.near_duplicates import mix
from bazaar.llm.shared import bounded, saved, steps
from bazaar.llm.tokenizing import byte_coder

# Distinct pairs that are counted in one go; the driver and each worker hold about 40 bytes for each.
SHARE = 2_000_000
# Counts in a row of a vector, and pairs that a task gathers before it passes them on.
CHUNK = 1 << 15
GATHERED = 1 << 21

SEED = 0x9E3779B97F4A7C15


class Tokens:
    """The bytes of a tokenizer's tokens, and their ids in decimals."""

    def __init__(self, tokens: dict[int, bytes], marks: str):
        parts = [tokens.get(k, b"") for k in range(max(tokens) + 1)]
        self.sizes = np.array([len(part) for part in parts])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.frombuffer(b"".join(parts), np.uint8)
        self.type = np.min_scalar_type(len(parts) - 1)
        # Each id as text with the mark that follows it inside a group, and with that at its end.
        self.names = np.array([[f"{k}{mark}".encode() for mark in marks] for k in range(len(parts))])

    def joined(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, one after another."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        places = np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.letters[places].tobytes()


def piece_bytes(pieces: sentencepiece.SentencePieceProcessor) -> dict[int, bytes]:
    """The bytes of every piece: a lower block is a space, and <0xHH> the byte HH."""
    out = {}
    for id in range(pieces.get_piece_size()):
        piece = pieces.id_to_piece(id)
        byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        out[id] = bytes.fromhex(byte[1]) if byte else piece.replace("▁", " ").encode()
    return out


@functools.lru_cache(maxsize=2)
def coders(byte_file: str, piece_file: str):
    """Both tokenizers and their tables; a Python worker keeps them for its next tasks."""
    coder = byte_coder(byte_file, added=False)
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
    return coder, pieces, Tokens(coder.tokens, ",|"), Tokens(piece_bytes(pieces), ",;")


@dataclass
class Alignment:
    """The links of texts' tokens, in order: places in the lists of ids, and whether a group ends."""

    left: np.ndarray
    right: np.ndarray
    ends: np.ndarray


def align(left_ends: np.ndarray, right_ends: np.ndarray) -> Alignment:
    """Link two ways to cut the same bytes.

    Between two neighbouring cuts of either kind lies exactly one pair of overlapping tokens.
    """
    cuts = np.zeros(int(left_ends[-1]) + 1 if len(left_ends) else 0, np.uint8)
    cuts[left_ends] = 1
    cuts[right_ends] |= 2
    cuts = cuts[cuts > 0]
    in_left, in_right = cuts & 1, cuts >> 1
    return Alignment(np.cumsum(in_left) - in_left, np.cumsum(in_right) - in_right, cuts == 3)


def group_texts(found: Alignment, left: np.ndarray, right: np.ndarray, names: tuple[np.ndarray, np.ndarray], ends: np.ndarray) -> list[bytes]:
    """The groups of each text, as ``a1,a2|b1;a3|b2,b3``; ``ends`` are the texts' last links plus one."""
    group = np.cumsum(found.ends) - found.ends
    # A token's last link decides its group, and whether it is the last one there.
    last_left, last_right = (np.flatnonzero(np.append(np.diff(side) > 0, True)) for side in (found.left, found.right))
    groups = int(group[-1]) + 1
    right_before = np.cumsum(np.bincount(group[last_right], minlength=groups))
    left_until = np.cumsum(np.bincount(group[last_left], minlength=groups))
    place_left = np.arange(len(left)) + np.append(0, right_before)[group[last_left]]
    place_right = np.arange(len(right)) + left_until[group[last_right]]
    out = np.empty(len(left) + len(right), np.promote_types(names[0].dtype, names[1].dtype))
    out[place_left] = names[0][left, found.ends[last_left].astype(int)]
    out[place_right] = names[1][right, found.ends[last_right].astype(int)]
    letters = out.view(np.uint8).reshape(len(out), -1)
    used = letters > 0
    sizes = np.append(0, np.cumsum(used.sum(axis=1)))
    text = letters[used].tobytes()
    stops = sizes[found.left[ends - 1] + found.right[ends - 1] + 2]
    return [text[start : stop - 1] for start, stop in zip([0, *stops[:-1].tolist()], stops.tolist())]


def _tokenized(byte_file: str, piece_file: str):
    """Both tokenizers' ids of each text, and what its alignment alone tells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, pieces, left_tokens, right_tokens = coders(byte_file, piece_file)
        for batch in steps(batches, "text"):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            # Rows whose tokens, joined, are the text with a space before it.
            rows, lefts, rights = [], [], []
            for row, (text, right) in enumerate(zip(texts, pieces.encode(texts, num_threads=1))):
                if text:
                    spaced = " " + text
                    left, right = coder.encode(spaced), np.array(right, np.int64)
                    if left_tokens.joined(left) == right_tokens.joined(right) == spaced.encode():
                        rows.append(row)
                        lefts.append(left)
                        rights.append(right)
            counts = np.zeros((4, len(texts)), np.int64)
            digests, ids = [""] * len(texts), [[b""] * len(texts), [b""] * len(texts)]
            if rows:
                counts[0, rows], counts[1, rows] = [len(k) for k in lefts], [len(k) for k in rights]
                for side, found, tokens in ((0, lefts, left_tokens), (1, rights, right_tokens)):
                    for row, values in zip(rows, found):
                        ids[side][row] = values.astype(tokens.type).tobytes()
                left, right = np.concatenate(lefts), np.concatenate(rights)
                found = align(np.cumsum(left_tokens.sizes[left]) - 1, np.cumsum(right_tokens.sizes[right]) - 1)
                ends = np.searchsorted(found.left, np.cumsum(counts[0, rows]) - 1, "right")
                counts[2, rows] = np.diff(np.cumsum(found.ends)[ends - 1], prepend=0)
                counts[3, rows] = np.diff(ends, prepend=0)
                for row, text in zip(rows, group_texts(found, left, right, (left_tokens.names, right_tokens.names), ends)):
                    digests[row] = hashlib.sha256(text).hexdigest()
            columns = [batch.column("id"), *map(pa.array, counts), pa.array(digests), *[pa.array(side, pa.binary()) for side in ids]]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "a", "b"])

    return run


def _links(batch: pa.RecordBatch, left_tokens: Tokens, right_tokens: Tokens) -> np.ndarray:
    """The linked pairs of a batch's texts in order, each as one number."""
    ids = lambda name, tokens: np.frombuffer(b"".join(batch.column(name).to_pylist()), tokens.type).astype(np.int64)
    left, right = ids("a", left_tokens), ids("b", right_tokens)
    found = align(np.cumsum(left_tokens.sizes[left]) - 1, np.cumsum(right_tokens.sizes[right]) - 1)
    return left[found.left] * len(right_tokens.sizes) + right[found.right]


def _distinct_pairs(byte_file: str, piece_file: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = coders(byte_file, piece_file)[2:]
        held = np.zeros(0, np.int64)
        for batch in steps(batches, "a"):
            held = np.union1d(held, _links(batch, *tables))
            if len(held) > GATHERED:
                yield pa.RecordBatch.from_arrays([pa.array(held)], ["pair"])
                held = held[:0]
        yield pa.RecordBatch.from_arrays([pa.array(held)], ["pair"])

    return run


class PerfectHash:
    """Numbers the distinct ``keys`` from 0 on, without gaps.

    On each level, keys that fall on a place of their own get the next numbers, and the others go on
    to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []  # the number of the key at each place, or -1
        self.keys = np.empty(len(keys), np.int64)
        left, done = keys, 0
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            numbers = np.where(alone, np.cumsum(alone) - 1 + done, -1).astype(np.int32)
            self.levels.append(numbers)
            placed = alone[place]
            self.keys[numbers[place[placed]]] = left[placed]
            done += int(placed.sum())
            left = left[~placed]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((level + 1) * SEED % 2**64)
        return (mix(keys.view(np.uint64) + seed) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 if it isn't among the hash's own."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            found = numbers[self._places(keys[left], level, len(numbers))]
            out[left] = found
            left = left[found < 0]
        own = out >= 0
        own[own] = self.keys[out[own]] == keys[own]
        return np.where(own, out, -1)


def _counted(byte_file: str, piece_file: str, share: PerfectHash):
    """A task's counts of the pairs in ``share``, in rows of :data:`CHUNK`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tables = coders(byte_file, piece_file)[2:]
        counts = np.zeros(len(share.keys), np.int64)
        for batch in steps(batches, "a"):
            numbers = share.find(_links(batch, *tables))
            counts += np.bincount(numbers[numbers >= 0], minlength=len(counts))
        part = TaskContext.get().partitionId()
        for chunk, start in enumerate(range(0, len(counts), CHUNK)):
            row = counts[start : start + CHUNK]
            if row.any():
                yield _counts_row(chunk, part, row)

    return run


def _counts_row(chunk: int, part: int, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([chunk], pa.int64()), pa.array([part], pa.int64()), pa.array([counts.tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["chunk", "part", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of neighbouring rows that have the same chunk and part."""
    key, total = None, None
    for batch in batches:
        for chunk, part, counts in zip(*(batch.column(name).to_pylist() for name in ("chunk", "part", "counts"))):
            counts = np.frombuffer(counts, np.int64)
            if (chunk, part) == key:
                total = total + counts
            else:
                if key:
                    yield _counts_row(*key, total)
                key, total = (chunk, part), counts
    if key:
        yield _counts_row(*key, total)


def tree_sum(vectors: DataFrame, tasks: int) -> DataFrame:
    """The sum of each chunk over all parts: first of about the square root of ``tasks`` each, then of those."""
    for parts in (math.isqrt(tasks) + 1, 1):
        dealt = vectors.withColumn("part", F.pmod("part", F.lit(parts))).repartition("chunk", "part")
        vectors = dealt.sortWithinPartitions("chunk", "part").mapInArrow(_summed, vectors.schema)
    return vectors


def _looked_up(byte_file: str, piece_file: str, share: PerfectHash, counts: np.ndarray, best: np.ndarray):
    """Adds what the links in ``share`` contribute to each text's ``n_best`` and ``count_sum``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = coders(byte_file, piece_file)[2:]
        for batch in steps(batches, "a"):
            pairs = _links(batch, *tables)
            numbers = share.find(pairs)
            count = np.where(numbers >= 0, counts[numbers], 0)
            is_best = (count > 0) & (count == best[pairs % len(tables[1].sizes)])
            ends = np.cumsum(batch.column("n_links").to_numpy())
            for name, values in (("n_best", is_best), ("count_sum", count)):
                sums = np.append(0, np.cumsum(values, dtype=np.int64))[ends]
                added = np.diff(sums, prepend=0) + batch.column(name).to_numpy()
                batch = batch.set_column(batch.schema.get_field_index(name), name, pa.array(added, pa.int64()))
            yield batch

    return run


def align_tokenizers(documents: DataFrame, byte_file: str, piece_file: str, id: str = "doc_id", text: str = "text", share: int = SHARE) -> DataFrame:
    """How the tokens of each text by two tokenizers lie on each other.

    ``byte_file`` is the JSON file of a byte-level BPE, which reads a space before the text, and
    ``piece_file`` a sentencepiece model, which adds that space itself; every executor can read both.
    Returns a row per document: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair is the commonest one of its second id in the corpus, ties included),
    ``count_sum`` (of all links' counts) and ``groups_sha256``, a digest of the groups' ids.  Special
    tokens' names are plain text.  Null and empty texts, and those whose tokens don't add up to the
    text, have zeros and an empty digest.  Repeated rows count as often as they occur.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    files = (byte_file, piece_file)
    shape = f"id {texts.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"
    tokens = saved(bounded(texts).mapInArrow(_tokenized(*files), shape), "token-ids")
    pairs = saved(tokens.select("a", "b").mapInArrow(_distinct_pairs(*files), "pair long").distinct(), "token-pairs")

    shares = max(math.ceil(pairs.count() / share), 1)
    tasks = tokens.rdd.getNumPartitions()
    ids_b = len(coders(*files)[3].sizes)

    def numbered(k: int) -> PerfectHash:
        mine = pairs.where(F.pmod(F.xxhash64("pair"), F.lit(shares)) == k)
        return PerfectHash(mine.toArrow().column("pair").to_numpy())

    def filled(vectors: DataFrame, size: int) -> np.ndarray:
        counts = np.zeros(size, np.int64)
        for row in vectors.collect():
            counts[row.chunk * CHUNK :][:CHUNK] = np.frombuffer(row.counts, np.int64)
        return counts

    sums, best = [], np.zeros(ids_b, np.int64)
    for k in range(shares):
        hashed = numbered(k)
        vectors = tokens.select("a", "b").mapInArrow(_counted(*files, hashed), "chunk long, part long, counts binary")
        sums.append(saved(tree_sum(vectors, tasks), "pair-counts"))
        np.maximum.at(best, hashed.keys % ids_b, filled(sums[k], len(hashed.keys)))

    rows = tokens.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for k in range(shares):
        hashed = numbered(k)
        rows = rows.mapInArrow(_looked_up(*files, hashed, filled(sums[k], len(hashed.keys)), best), rows.schema)
        if k + 1 < shares:
            rows = saved(rows, "aligned")
    return rows.select(F.col("id").alias(id), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
