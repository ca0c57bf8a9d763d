"""Packing of tokenized documents into training sequences of a fixed length.

Documents keep their order.  Each partition's tokens form one stream, and dynamic programming
chooses where sequences end: at a document's end for free, at a sentence's end or, where no
sentence ends nearby, inside it for a penalty.  A sequence is padded to the full length unless its
own length is a smaller power of two, which batches take as it is.  The cost of a cut is the least cost of
the cuts within a sequence's reach before it plus the padding between, so a monotone queue of
those cuts gives each transition in constant time.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.shared import bounded, steps
from bazaar.llm.tokenizing import byte_coder

# What a cut costs, in tokens of padding, at a sentence's end and inside a sentence.
SENTENCE_PENALTY = 1
INNER_PENALTY = 8
# Where no sentence ends, cuts are possible at every so many tokens.
INNER_STEP = 64
# Lengths below the full one that a sequence may have without padding.
SHORT = (64, 128, 256, 512)
# Of the sentences that end within so many tokens, the first gives a cut.
SENTENCE_STEP = 16
# Tokens that are cut in one go; the last sequence's tokens go on into the next go.
STREAM = 1 << 19


def choose_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest ends of sequences from token 0 to the last of ``places``.

    ``places`` ascend, start at 0 and are at most ``length`` apart.
    """
    short: dict[int, list[int]] = {}  # cuts before a cut, at a distance that needs no padding
    for size in SHORT:
        if size < length:
            found = np.minimum(np.searchsorted(places, places - size), len(places) - 1)
            for k in np.flatnonzero(places[found] == places - size).tolist():
                short.setdefault(k, []).append(int(found[k]))
    at, penalties = places.tolist(), penalties.tolist()
    cost, before = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int, int]] = deque([(0, 0, 0)])  # cost plus place (ascending), place, cut
    for k in range(1, len(at)):
        here = at[k]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, best = queue[0]
        least += length - here
        for j in short.get(k, ()):
            if cost[j] < least:
                least, best = cost[j], j
        least += penalties[k]
        cost[k], before[k] = least, best
        total = least + here
        while queue and queue[-1][0] >= total:
            queue.pop()
        queue.append((total, here, k))
    cuts, k = [], len(at) - 1
    while k:
        cuts.append(at[k])
        k = before[k]
    return cuts[::-1]


def possible_cuts(ids: np.ndarray, doc_ends: np.ndarray, sentence_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, and what each costs."""
    sentences = np.flatnonzero(sentence_end[ids]) + 1
    sentences = sentences[np.diff(sentences // SENTENCE_STEP, prepend=-1) > 0]
    cut = np.zeros(len(ids) + 1, bool)
    cut[sentences] = cut[doc_ends] = cut[[0, -1]] = True
    ends = np.flatnonzero(cut)
    gaps = np.diff(ends)
    wide = np.flatnonzero(gaps > INNER_STEP)
    inner = [np.arange(ends[k] + INNER_STEP, ends[k + 1], INNER_STEP) for k in wide]
    places = np.union1d(ends, np.concatenate(inner)) if inner else ends
    penalties = np.full(len(places), INNER_PENALTY)
    penalties[np.searchsorted(places, ends)] = SENTENCE_PENALTY
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places, penalties


def _packed(vocabulary: str, length: int, end_id: int, part_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder = byte_coder(vocabulary)
        sentence_end = np.zeros(max(*coder.tokens, end_id) + 1, bool)
        sentence_end[[id for id, token in coder.tokens.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
        sequence = TaskContext.get().partitionId() << part_bits
        # Documents whose tokens wait: id, tokens with the closing id, and how many are packed.
        held: list[list] = []

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal sequence, held
            ids = np.concatenate([tokens[done:] for _, tokens, done in held])
            ends = np.cumsum([len(tokens) - done for _, tokens, done in held])
            cuts = choose_cuts(*possible_cuts(ids, ends, sentence_end), length)
            if not last:
                cuts = cuts[:-1] or cuts
            rows, start, cut = [], 0, 0
            for doc in held:
                while doc[2] < len(doc[1]) and cut < len(cuts):
                    first = start - (cuts[cut - 1] if cut else 0)
                    size = min(len(doc[1]) - doc[2], cuts[cut] - start)
                    piece = doc[1][doc[2] : doc[2] + size]
                    rows.append((doc[0], doc[2], size, zlib.crc32(piece.tobytes()), len(doc[1]), sequence, first))
                    doc[2] += size
                    start += size
                    if start == cuts[cut]:
                        cut += 1
                        sequence += 1
            held = [doc for doc in held if doc[2] < len(doc[1])]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        waiting = 0
        for batch in steps(batches, "text"):
            for doc_id, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                tokens = np.append(coder.encode(text or ""), end_id).astype("<u4")
                held.append([doc_id, tokens, 0])
                waiting += len(tokens)
            if waiting > STREAM:
                yield flush(last=False)
                waiting = sum(len(tokens) - done for _, tokens, done in held)
        if held:
            yield flush(last=True)

    return run


def pack(documents: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text", length: int = 1024, end_id: int = 0) -> DataFrame:
    """Where each piece of each document goes.

    ``vocabulary`` is the JSON file of a byte-level tokenizer that every executor can read.  A document
    is its tokens, added ones that it names included, and then ``end_id``.  Returns a row per piece: the id, ``start`` and ``length`` in the document's
    tokens, ``ids_crc32`` (of the piece's ids as little-endian 32-bit numbers), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there.  Null and empty texts are the end id alone.  Repeated
    rows are packed as often as they occur.  Documents are read in place, without a shuffle, and
    a task holds about :data:`STREAM` tokens and its longest document.
    """
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    shape = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return bounded(texts).mapInArrow(_packed(vocabulary, length, end_id, 40), shape).withColumnRenamed("id", id)
