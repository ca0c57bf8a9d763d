"""Byte-level BPE: texts to token ids and back, by recursive queries in DuckDB.

A split pattern cuts each text into pieces, which are encoded on their own.  Each task keeps the
merge table in a DuckDB database of its own and encodes every piece that it hasn't met yet: in
each round of a recursive query, rows of tokens and positions join the merge table, and every
unfinished piece contracts its leftmost pair of lowest rank, until none has a pair left.  Decoding joins ids with the
vocabulary and gathers their bytes in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.shared import bounded, steps
from bazaar.llm.tokenizing import PATTERN, read_ranks

# Stretches of text whose ids a task remembers; it forgets them all when there are more.
REMEMBERED = 700_000
# Longer stretches rarely come again, so their ids aren't remembered.
LONG_STRETCH = 100
# From so many characters on, a piece's equal pairs are contracted together, not one in a round.
LONG_PIECE = 500
# Bytes of text whose new pieces are encoded together: each query has a fixed cost.
TOGETHER = 4 << 20

# Tables: bytes (piece, pos, token) with a row per byte, and merges (a, b, merged), where a lower
# merged id is a better rank.  best holds a piece's lowest rank and its leftmost position in one number.
ENCODE_SQL = """
WITH RECURSIVE state AS (
    SELECT piece, list(token ORDER BY pos) AS tokens, true AS open FROM bytes GROUP BY piece
    UNION ALL
    SELECT
        state.piece,
        CASE WHEN best IS NULL THEN tokens
        ELSE list_concat(tokens[:(best & 4294967295) - 1], [(best >> 32)::INTEGER], tokens[(best & 4294967295) + 2:]) END,
        best IS NOT NULL
    FROM state LEFT JOIN (
        SELECT piece, min(merged::BIGINT << 32 | pos) AS best
        FROM (
            SELECT piece, unnest(range(1, len(tokens))) AS pos, unnest(tokens[:-2]) AS token, unnest(tokens[2:]) AS right_token
            FROM state WHERE open
        ) pairs JOIN merges ON a = token AND b = right_token
        GROUP BY piece
    ) USING (piece)
    WHERE open
)
SELECT piece, tokens FROM state WHERE NOT open
"""

# The same for long pieces, where one contraction a round would take the square of their length.  A
# round contracts all pairs of a piece's lowest rank, from left to right.  The ids are the same: no
# contraction gives rise to a pair of a lower rank, as each token's own letters merge to that token.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(piece, tokens, open) USING KEY (piece) AS (
    SELECT piece, list(token ORDER BY pos), true FROM bytes GROUP BY piece
    UNION ALL
    (
    WITH pairs AS (
        SELECT piece, unnest(range(1, len(tokens) + 1)) AS pos, unnest(tokens) AS a, unnest(tokens[2:] || [NULL]) AS b
        FROM state WHERE open
    ), lowest AS (
        SELECT piece, pos, merged FROM pairs JOIN merges USING (a, b)
        QUALIFY merged = min(merged) OVER (PARTITION BY piece)
    ), overlapping AS (
        SELECT *, pos - row_number() OVER (PARTITION BY piece ORDER BY pos) AS run FROM lowest
    ), contracted AS (
        SELECT piece, pos, merged FROM overlapping
        QUALIFY row_number() OVER (PARTITION BY piece, run ORDER BY pos) % 2 = 1
    ), gone AS (
        SELECT piece, pos + 1 AS pos, true AS gone FROM contracted
    )
    SELECT piece, list(coalesce(merged, a) ORDER BY pos) FILTER (gone IS NULL), count(merged) > 0
    FROM pairs LEFT JOIN contracted USING (piece, pos) LEFT JOIN gone USING (piece, pos)
    GROUP BY piece
    )
)
SELECT piece, tokens FROM state
"""

# Tables: ids (row, pos, token) and vocabulary (token, letters), where a byte is the letter of that
# code.  One thread gathers the letters in the order in which they come.
DECODE_SQL = """
SELECT row, string_agg(letters, '')
FROM (SELECT row, letters FROM ids JOIN vocabulary USING (token) ORDER BY pos)
GROUP BY row
"""


_cut = re.compile(r" (?=\S)").split


def stretches(text: str) -> list[str]:
    """``text`` cut before each space that a word follows.

    No match of :data:`PATTERN` crosses such a place, so stretches are encoded on their own, and
    frequent ones only once.
    """
    first, *others = _cut(text)
    return [first, *[" " + s for s in others]]


class BytePairs:
    """Encodes and decodes with one vocabulary, in a DuckDB database of its own."""

    def __init__(self, ranks: dict[bytes, int], memory: str = "300MB"):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": memory})
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([k])] for k in range(256)], np.int32)
        self.known: dict[str, bytes] = {}
        self.split = regex.compile(PATTERN).findall
        merges = [(ranks[t[:k]], ranks[t[k:]], r) for t, r in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        self._store("merges", dict(zip(("a", "b", "merged"), np.array(merges, np.int32).reshape(-1, 3).T)))
        letters = [token.decode("latin-1") for token in ranks]
        self._store("vocabulary", {"token": np.array(list(ranks.values()), np.int32), "letters": letters})

    def _store(self, name: str, columns: dict) -> None:
        self.db.register("given", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM given")
        self.db.unregister("given")

    def _merged(self, pieces: list[str], sql: str) -> dict[str, bytes]:
        """Each piece's ids, by one of the recursive queries."""
        if not pieces:
            return {}
        coded = [p.encode() for p in pieces]
        sizes = np.array([len(c) for c in coded])
        token = self.bytes[np.frombuffer(b"".join(coded), np.uint8)]
        piece = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        pos = (np.arange(len(token)) - np.repeat(np.cumsum(sizes) - sizes, sizes)).astype(np.int32)
        self.db.register("bytes", pa.table({"piece": piece, "pos": pos, "token": token}))
        done = self.db.sql(sql).to_arrow_table().combine_chunks()
        self.db.unregister("bytes")
        ids = done.column("tokens").combine_chunks()
        ids = ids.chunk(0) if isinstance(ids, pa.ChunkedArray) else ids
        offsets, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        return {pieces[piece]: flat[offsets[k] : offsets[k + 1]].tobytes() for k, piece in enumerate(done.column("piece").to_pylist())}

    def _learn(self, stretches: set[str]) -> None:
        """Encode the pieces of new stretches and remember each stretch's ids."""
        pieces = {s: self.split(s) for s in stretches}
        found: dict[str, bytes] = {}
        fresh = []
        for piece in {p for parts in pieces.values() for p in parts}:
            rank = self.ranks.get(piece.encode())
            if rank is None:
                fresh.append(piece)
            else:
                found[piece] = np.uint32(rank).tobytes()
        found |= self._merged([p for p in fresh if len(p) < LONG_PIECE], ENCODE_SQL)
        found |= self._merged([p for p in fresh if len(p) >= LONG_PIECE], ENCODE_LONG_SQL)
        for stretch, parts in pieces.items():
            self.known[stretch] = b"".join([found[p] for p in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = [stretches(text) for text in texts]
        if new := set().union(*cut) - self.known.keys():
            self._learn(new)
        coded = [b"".join([self.known[s] for s in parts]) for parts in cut]
        for stretch in new:
            if len(stretch) > LONG_STRETCH:
                del self.known[stretch]
        return coded

    def decode(self, coded: list[bytes]) -> list[bytes]:
        """The bytes that each text's ids stand for."""
        ids = [np.frombuffer(c, "<u4") for c in coded]
        sizes = np.array([len(i) for i in ids], np.int64)
        out = [b""] * len(coded)
        if sizes.sum():
            row = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
            flat = np.concatenate(ids).astype(np.int32)
            self.db.register("ids", pa.table({"row": row, "pos": np.arange(len(flat)), "token": flat}))
            for k, letters in self.db.sql(DECODE_SQL).fetchall():
                out[k] = letters.encode("latin-1")
            self.db.unregister("ids")
        return out


def _coded(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(read_ranks(vocabulary))
        for batch in steps(batches, "text", TOGETHER):
            ids = pairs.encode([text or "" for text in batch.column("text").to_pylist()])
            columns = [batch.column("id"), pa.array(ids, pa.binary()), pa.array(pairs.decode(ids), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"])

    return run


def encode_and_decode(documents: DataFrame, vocabulary: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's token ids, and the bytes that these decode to.

    ``vocabulary`` is a rank file that every executor can read.  Returns a row per document: the
    id, ``ids`` (binary: little-endian 32-bit numbers) and ``decoded`` (binary).  Null and empty
    texts give empty values; repeated rows stay.  No row is shuffled.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, ids binary, decoded binary"
    return bounded(texts).mapInArrow(_coded(vocabulary), shape).withColumnRenamed("id", id)
