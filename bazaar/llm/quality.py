"""Text quality without labels: a weak-label model and a hashed linear scorer.

Several heuristics vote on each document: good, bad or no opinion.  Expectation-maximisation
estimates how accurate each one is from how they agree, and turns each pattern of votes into a
probability that the text is good.  These probabilities train a linear scorer over hashed byte
trigrams, which generalises beyond the heuristics and scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.near_duplicates import word_hashes
from bazaar.llm.shared import bounded, keep_rows, sample, steps, text_bytes

# Documents (about) that the scorer is trained on, and its number of features.
TRAINING_ROWS = 6_000
FEATURES = 2048
# Trigrams that a short text seems to have besides its own: a few letters tell little.
FEW = 100
# Texts that one step of numpy work holds features of.
TOGETHER = 1024

# (measure, bad from, good up to): a heuristic votes by one measure of a text; a measure between
# the bounds is no opinion.
VOTERS = (
    ("capitals", 0.5, 0.2),  # share of capital letters among A-Z and a-z
    ("symbols", 0.06, 0.03),  # share of marks that aren't usual punctuation
    ("doubled", 0.02, 0.005),  # share of marks that repeat the one before
    ("wordless", 0.2, 0.05),  # share of words without a letter or digit
    ("stuttered", 0.2, 0.05),  # share of words that repeat the one before
    ("endless", 0.5, 0.3),  # words for each end of a sentence, in hundreds
)

# Each vote of each heuristic seems to have occurred so often before any is counted, in texts.
PRIOR = 1.0

_code = np.arange(256)
CAPITAL = (_code >= 65) & (_code <= 90)
SMALL = (_code >= 97) & (_code <= 122)
MARK = (_code > 32) & (_code < 127) & ~CAPITAL & ~SMALL & ~((_code >= 48) & (_code <= 57))
USUAL = np.isin(_code, list(b".,;:'\"()-?!"))
SENTENCE = np.isin(_code, list(b".?!\n"))


def measures(column: pa.Array) -> np.ndarray:
    """The measures of :data:`VOTERS` for each text."""
    data, offsets = text_bytes(column)
    rows = len(column)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    count = lambda where: np.bincount(row[where], minlength=rows).astype(float)
    share = lambda some, all_: some / np.maximum(all_, 1)
    capital, mark = count(CAPITAL[data]), MARK[data]
    doubled = mark.copy()
    doubled[1:] &= (data[1:] == data[:-1]) & (row[1:] == row[:-1])
    doubled[:1] = False
    hashes, owner = word_hashes(data, offsets)
    words = np.bincount(owner, minlength=rows).astype(float)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))[: len(hashes)]
    # A word without a letter or digit: as many of its bytes are marks as it has bytes.
    solid = np.append(0, np.cumsum(~mark & (data > 32)))
    starts = np.flatnonzero((data > 32) & np.append(True, (data[:-1] <= 32) | (row[1:] != row[:-1]))[: len(data)])
    ends = np.append(starts[1:], len(data))
    wordless = np.bincount(row[starts[solid[ends] == solid[starts]]], minlength=rows)
    length = np.diff(offsets)
    return np.column_stack(
        [
            share(capital, capital + count(SMALL[data])),
            share(count(mark & ~USUAL[data]), length),
            share(count(doubled), length),
            share(wordless, words),
            share(np.bincount(owner[again], minlength=rows), words),
            share(words / 100, count(SENTENCE[data])),
        ]
    )


def votes(column: pa.Array) -> np.ndarray:
    """A vote of each heuristic on each text: 0 bad, 1 no opinion, 2 good."""
    found = measures(column)
    bad, good = (np.array([v[k] for v in VOTERS]) for k in (1, 2))
    return np.where(found >= bad, 0, np.where(found <= good, 2, 1))


@dataclass
class Labellers:
    """How the heuristics vote: ``table`` (kind of text, heuristic, vote) and each kind's ``share``.

    The last kind is good texts.  The others are ways to be bad, one for each heuristic at first.
    """

    table: np.ndarray
    share: np.ndarray

    def bad(self) -> np.ndarray:
        """Each heuristic's chances of each vote on bad texts of any kind."""
        return np.einsum("k,khv->hv", self.share[:-1] / self.share[:-1].sum(), self.table[:-1])

    def kinds(self, patterns: np.ndarray) -> np.ndarray:
        """The probability of each kind for texts with these votes."""
        log = np.log(self.table)[:, np.arange(patterns.shape[1]), patterns].sum(axis=2).T + np.log(self.share)
        chance = np.exp(log - log.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)


def accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> Labellers:
    """Estimate from patterns of votes, and how often each occurs, how the heuristics vote.

    Expectation-maximisation.  A text is usually bad in one way, which few heuristics notice, so their
    bad votes rarely agree.  With a single kind of bad texts, the estimate would take a heuristic that
    stands alone for a bad one.  It starts from the view that a bad vote is right.
    """
    bad = (patterns == 0).astype(float)
    votes_bad, total = bad.sum(axis=1, keepdims=True), max(bad.shape[1], 1)
    chance = np.hstack([np.where(votes_bad > 0, 0.9 * bad / np.maximum(votes_bad, 1), 0.05 / total), np.where(votes_bad > 0, 0.1, 0.95)])
    is_vote = (patterns[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        weight = chance.T * counts
        table = np.einsum("kp,phv->khv", weight, is_vote) + PRIOR / 3
        share = weight.sum(axis=1) + PRIOR
        found = Labellers(table / table.sum(axis=2, keepdims=True), share / share.sum())
        chance = found.kinds(patterns)
    return found


def features(column: pa.Array) -> np.ndarray:
    """Each text's hashed byte trigrams: the square root of each one's share, less in short texts."""
    data, offsets = text_bytes(column)
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    if len(data) < 3:
        return np.zeros((len(column), FEATURES), np.float32)
    code = data.astype(np.uint32)
    code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761) >> np.uint32(32 - 11)
    whole = row[2:] == row[:-2]
    found = np.bincount((row[2:] * FEATURES + code)[whole], minlength=len(column) * FEATURES).reshape(-1, FEATURES)
    return np.sqrt(found / (found.sum(axis=1, keepdims=True) + FEW)).astype(np.float32)


@dataclass
class Scorer:
    """Weights of the hashed features."""

    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features(column) @ self.weights + self.bias, -50, 50)))


def train(x: np.ndarray, good: np.ndarray, rounds: int = 300) -> Scorer:
    """Logistic regression on probabilities, by gradient descent with a step for each feature."""
    weights, speed = np.zeros(x.shape[1] + 1), np.full(x.shape[1] + 1, 1e-9)
    for _ in range(rounds if len(x) else 0):
        error = (1 / (1 + np.exp(-np.clip(x @ weights[:-1].astype(np.float32) + weights[-1], -50, 50))) - good) / len(x)
        slope = np.append(error.astype(np.float32) @ x, error.sum()) + 1e-6 * weights
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed)
    return Scorer(weights[:-1].astype(np.float32), float(weights[-1]))


def _voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the patterns of votes in each step's texts."""
    for batch in steps(batches, "text"):
        found, counts = np.unique(votes(batch.column("text")), axis=0, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.list_(pa.int64())), pa.array(counts, pa.int64())], ["votes", "n"])


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in steps(batches, "text"):
        for start in range(0, batch.num_rows, TOGETHER):
            yield batch.slice(start, TOGETHER)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _small(batches):
        x, found = features(batch.column("text")), votes(batch.column("text"))
        columns = [pa.array([row.astype(np.float16).tobytes() for row in x], pa.binary()), pa.array(list(found), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["features", "votes"])


def train_scorer(documents: DataFrame, text: str = "text", rows: int = TRAINING_ROWS) -> Scorer:
    """A scorer for ``documents``.

    The heuristics' accuracies come from the votes on all texts, of which only counts of the
    possible patterns are gathered; the weights come from a sample of about ``rows`` texts.
    """
    texts = documents.select(F.col(text).alias("text")).where(F.col(text).rlike(r"\S"))
    counted = bounded(texts).mapInArrow(_voted, "votes array<long>, n long").groupBy("votes").agg(F.sum("n")).collect()
    if not counted:
        return Scorer(np.zeros(FEATURES, np.float32), 0.0)
    labellers = accuracies(np.array([row[0] for row in counted]), np.array([row[1] for row in counted], float))
    found = sample(bounded(texts), "text", rows).mapInArrow(_examples, "features binary, votes array<long>").collect()
    x = np.frombuffer(b"".join(row[0] for row in found), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return train(x, labellers.kinds(np.array([row[1] for row in found], np.int64).reshape(len(found), len(VOTERS)))[:, -1])


def _scored(scorer: Scorer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small(batches):
            scores = np.where(batch.column("worded").to_numpy(zero_copy_only=False), scorer.score(batch.column("text")), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return run


def score_quality(documents: DataFrame, scorer: Scorer | None = None, id: str = "doc_id", text: str = "text", least: float = 0.5) -> DataFrame:
    """Each document's quality: its id, ``score`` (the probability of a good text) and ``good``.

    A text is good from a score of ``least`` on.  Null texts and those without words score 0.
    There is a row for every row of ``documents``.  Without a ``scorer``, one is trained on them.
    """
    scorer = scorer or train_scorer(documents, text)
    worded = F.coalesce(F.col(text).rlike(r"\S"), F.lit(False))
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"), worded.alias("worded"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, score double"
    scored = bounded(texts).mapInArrow(_scored(scorer), shape).withColumnRenamed("id", id)
    return scored.withColumn("good", F.col("score") >= least)


def keep_good(documents: DataFrame, scorer: Scorer | None = None, text: str = "text", least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``; texts that are null or without words go."""
    scorer = scorer or train_scorer(documents, text)
    worded = documents.where(F.col(text).rlike(r"\S"))
    return keep_rows(worded, text, lambda: lambda column: scorer.score(column) >= least, TOGETHER)
