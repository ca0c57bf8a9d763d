"""Language identification by a small convolutional network over bytes, trained here in numpy.

A text's UTF-8 bytes are cut into windows of a fixed length.  Filters of several widths slide over
each window, the largest response of each filter is kept, and a softmax layer turns these into
language probabilities.  A document's probabilities are the mean over all its windows.

A filter's response is a sum of one weight for each byte under it.  For prediction, weights of
neighbouring bytes are added in advance, in a table over byte pairs, which gives the same
responses with a single look-up for each position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.shared import bounded, keep_rows, sample, steps, text_bytes

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 8
# Rows (about) that a network is trained on, and windows that each of them gives at most, by default.
TRAINING_ROWS = 6_000
ROW_WINDOWS = 3
EPOCHS = 6

# Below this probability, a text's language counts as unknown.
KNOWN = 0.4

# Capitals count as small letters.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' windows, each one's row and its number of bytes; the last is filled up with spaces."""
    data, offsets = text_bytes(column)
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    row = np.repeat(np.arange(len(sizes)), counts)
    first = np.cumsum(counts) - counts
    out = np.full(int(counts.sum()) * WINDOW, 32, np.uint8)
    out[np.arange(len(data)) + np.repeat(first * WINDOW - offsets[:-1], sizes)] = LOWER[data]
    nth = np.arange(len(row)) - np.repeat(first, counts)
    return out.reshape(-1, WINDOW), row, np.minimum(sizes[row] - nth * WINDOW, WINDOW)


@dataclass
class Network:
    """Filters (for each width: place, byte, filter) and the softmax layer over their best responses."""

    labels: list[str]
    filters: list[np.ndarray]
    layer: np.ndarray
    bias: np.ndarray

    def tables(self) -> np.ndarray:
        """What a byte pair adds: to width 2; to width 3 as its start and as its end; to width 4 likewise."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None]).reshape(65536, -1)
        parts = [pair(*two), pair(three[0], three[1]), pair(0 * three[2], three[2]), pair(four[0], four[1]), pair(four[2], four[3])]
        return np.concatenate(parts, axis=1).astype(np.float32)

    def predict(self, cut: np.ndarray, tables: np.ndarray) -> np.ndarray:
        """Each window's probabilities, 256 windows at a time."""
        out = np.empty((len(cut), len(self.labels)))
        for start in range(0, len(cut), 256):
            part = cut[start : start + 256].astype(np.int32)
            seen = tables[(part[:, :-1] << 8) | part[:, 1:]]
            two, three, end_three, four, end_four = np.split(seen, 5, axis=2)
            responses = [two, three[:, :-1] + end_three[:, 1:], four[:, :-2] + end_four[:, 2:]]
            out[start : start + 256] = softmax(np.concatenate([r.max(axis=1) for r in responses], axis=1) @ self.layer + self.bias)
        return out


def text_chances(network: Network, tables: np.ndarray, column: pa.Array) -> np.ndarray:
    """Each text's probabilities: the mean over its windows, by their number of bytes."""
    cut, row, sizes = windows(column)
    chances = network.predict(cut, tables) * sizes[:, None]
    total = np.stack([np.bincount(row, c, len(column)) for c in chances.T], axis=1)
    return np.minimum(total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9), 1.0)


def softmax(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(axis=1, keepdims=True))
    return score / score.sum(axis=1, keepdims=True)


def train(cut: np.ndarray, labels: list[str], seed: int = 1) -> Network:
    """Fit a network to labelled windows by stochastic gradient descent (Adam)."""
    names = sorted(set(labels))
    truth = np.eye(len(names))[[names.index(label) for label in labels]]
    random = np.random.default_rng(seed)
    weights = [random.normal(0, 0.1, (width, 256, FILTERS)) for width in WIDTHS]
    weights += [random.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))), np.zeros(len(names))]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    turn = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(cut))
        for start in range(0, len(cut), 128):
            batch = order[start : start + 128]
            x, turn = cut[batch], turn + 1
            best, places = [], []
            for width, filters in zip(WIDTHS, weights):
                responses = sum(filters[k][x[:, k : WINDOW - width + 1 + k]] for k in range(width))
                place = responses.argmax(axis=1)
                places.append(place)
                best.append(np.take_along_axis(responses, place[:, None], axis=1)[:, 0])
            pooled = np.concatenate(best, axis=1)
            error = (softmax(pooled @ weights[-2] + weights[-1]) - truth[batch]) / len(batch)
            back = np.split(error @ weights[-2].T, len(WIDTHS), axis=1)
            slopes = []
            for width, place, down in zip(WIDTHS, places, back):
                slope = np.zeros((width, 256, FILTERS))
                for k in range(width):  # only the best response's bytes share the blame
                    np.add.at(slope[k], (np.take_along_axis(x, place + k, axis=1), np.arange(FILTERS)), down)
                slopes.append(slope)
            slopes += [pooled.T @ error, error.sum(axis=0)]
            for w, slope, m, s in zip(weights, slopes, mean, square):
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                w -= 0.01 * (m / (1 - 0.9**turn)) / (np.sqrt(s / (1 - 0.999**turn)) + 1e-8)
    return Network(names, weights[:-2], weights[-2], weights[-1])


def _examples(most: int):
    """Up to ``most`` windows of each text, spread over its whole length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            cut, row, _ = windows(batch.column("text"))
            counts = np.bincount(row, minlength=batch.num_rows)
            first = np.cumsum(counts) - counts
            picked = [f + np.unique(np.linspace(0, c - 1, min(c, most)).astype(int)) for f, c in zip(first, counts) if c]
            if picked:
                picked = np.concatenate(picked)
                columns = [batch.column("label").take(pa.array(row[picked])), pa.array([w.tobytes() for w in cut[picked]], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["label", "cut"])

    return run


def train_languages(
    labelled: DataFrame, text: str = "text", label: str = "lang", rows: int = TRAINING_ROWS, row_windows: int = ROW_WINDOWS
) -> Network | None:
    """A network trained on about ``rows`` rows with a text and a label; None without any.

    Each of these texts gives at most ``row_windows`` windows, which lie evenly over its whole length,
    so that a few long texts don't outweigh the others.
    """
    texts = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text <> '' AND label IS NOT NULL")
    found = sample(bounded(texts), "text", rows).mapInArrow(_examples(row_windows), "label string, cut binary").collect()
    if not found:
        return None
    return train(np.frombuffer(b"".join(row.cut for row in found), np.uint8).reshape(-1, WINDOW), [row.label for row in found])


def _predicted(network: Network | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = network.tables() if network else None
        for batch in steps(batches, "text"):
            names, scores = ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            if network:
                total = text_chances(network, tables, batch.column("text"))
                lettered = batch.column("lettered").to_pylist()
                names = [network.labels[k] if ok else "und" for k, ok in zip(total.argmax(axis=1), lettered)]
                scores = np.where(lettered, total.max(axis=1), 0.0)
            columns = [batch.column("id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    return run


def predict_languages(documents: DataFrame, network: Network | None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's language: its id, ``lang_pred`` and ``score``, the language's probability.

    Null texts and those without a letter are ``und`` with score 0, as are all without a
    ``network``.  There is a row for every row of ``documents``, without a shuffle.
    """
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), lettered.alias("lettered"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return bounded(texts).mapInArrow(_predicted(network), shape).withColumnRenamed("id", id)


def keep_known_languages(documents: DataFrame, network: Network | None, text: str = "text", least: float = KNOWN) -> DataFrame:
    """The documents whose language is known with a probability of at least ``least``.

    Texts without a letter go.  Without a ``network``, all others stay.
    """
    lettered = documents.where(F.col(text).rlike(r"\p{L}"))
    if network is None:
        return lettered

    def judge():
        tables = network.tables()
        return lambda column: text_chances(network, tables, column).max(axis=1) >= least

    return keep_rows(lettered, text, judge)
