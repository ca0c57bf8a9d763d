"""Personal data in texts: patterns, and a skip-chain conditional random field around them.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  They miss the same
data written in another way, such as a phone number that appears once with and later without its
country code.  So every mention (a longer number or a word with an at sign) becomes a node of a
random field over its document.  Neighbouring mentions share a potential, and so do distant ones
with the same ending digits or the same letters.  Loopy message passing then gives each mention
its label: what a pattern found stays fixed, and its distant repetitions follow it.  Each of them
is tied to the nearest such mention, so it doesn't matter how many others lie between.

The field's weights come from mentions in a bounded sample of the documents, with the patterns'
findings as labels.  Its features leave out what the patterns test (the plus sign and the check
digit), so that they can recognise other forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.secrets import SPAN_LIST, SPANS, masked
from bazaar.llm.shared import bounded, sample, steps

KINDS = ("email", "ip", "card", "phone")
# Rows (about) whose mentions the field is fitted to, and mentions at most, by default.
SAMPLE_ROWS = 20_000
SAMPLE_MENTIONS = 50_000
# Messages are passed until none changes by more than this.  Where ties form rings, they may never
# settle, and end after so many rounds.  A mention gets a label above the last probability.
SETTLED = 1e-3
ROUNDS = 1_000
CERTAIN = 0.6

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
_ip = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++").finditer
_card = re.compile(r"[0-9](?:[ -]?[0-9])++").finditer
_phone = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_digits = re.compile(r"[^0-9]+").sub
_number = re.compile(r"\+?\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}").finditer
_word = re.compile(r"\S++").finditer


def passes_check(digits: str) -> bool:
    """Whether the last digit fits the others (Luhn's formula)."""
    total = sum(map(int, digits[::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in order."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := _domain(text, at + 1)):
            free = domain.end()
            found.append((start, 0, free))
        at = text.find("@", at + 1)
    for m in _ip(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _card(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := _digits("", m[0])) <= 19 and passes_check(digits):
            found.append((m.start(), 2, m.end()))
    for m in _phone(text):
        if 9 <= len(_digits("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@dataclass
class Mentions:
    """The nodes of one document's field: spans, features, fixed labels (-1: open) and ties."""

    spans: list[tuple[int, int]]
    features: list[list[str]]
    labels: list[int]
    ties: list[tuple[int, int, int]]  # (0 for neighbours or 1 for repetitions, mention, mention)
    # (mention, fixed label of its nearest repetition that has one), where ``ties`` don't join the two.
    # The field isn't fitted to these: in a sample, all that the patterns miss counts as no personal data.
    echoes: list[tuple[int, int]]


def mentions(text: str, known: list[tuple[int, int, int]]) -> Mentions:
    """Every mention in ``text``; ``known`` are the patterns' spans."""
    spans = {(start, end): kind + 1 for start, kind, end in known}
    ends = sorted(spans)
    k = 0
    others = [(m.start(), m.end()) for m in _number(text)]
    if "@" in text:
        others += [(m.start(), m.end()) for m in _word(text) if "@" in m[0]]
    for start, end in sorted(others):
        while k < len(ends) and ends[k][1] <= start:
            k += 1
        if k == len(ends) or ends[k][0] >= end:
            spans.setdefault((start, end), -1)
    out = Mentions(sorted(spans), [], [], [], [])
    same: dict[str, list[int]] = {}
    for n, (start, end) in enumerate(out.spans):
        words = text[start:end]
        digits = _digits("", words)
        key = words.lower() if "@" in words else digits[-7:]
        groups = [str(min(len(g), 20)) for g in re.findall("[0-9]+", words)][:6]
        before = text[max(0, start - 24) : start].split()
        out.features.append(
            [
                f"digits {min(len(digits), 20)}",
                "groups " + " ".join(groups),
                "marks " + "".join(sorted(set(re.sub(r"[\w+]", "", words)))[:4]),
                "before " + (before[-1].lower() if before else ""),
            ]
        )
        out.labels.append(spans[start, end])
        if n and start - out.spans[n - 1][1] <= 60:
            out.ties.append((0, n - 1, n))
        if key in same:
            out.ties.append((1, same[key][-1], n))
        same.setdefault(key, []).append(n)
    for group in same.values():
        fixed = [k for k, n in enumerate(group) if out.labels[n] > 0]
        after = 0
        for k, n in enumerate(group if fixed else []):
            while after < len(fixed) and fixed[after] < k:
                after += 1
            nearest = min(fixed[max(after - 1, 0) : after + 1], key=lambda f: abs(group[f] - n))
            if out.labels[n] < 0 and abs(nearest - k) > 1:
                out.echoes.append((n, out.labels[group[nearest]]))
    return out


class Field:
    """Weights of features and of ties between mentions; label 0 is no personal data."""

    def __init__(self) -> None:
        self.names: dict[str, int] = {}
        self.unary = np.zeros((1, len(KINDS) + 1))
        self.pairs = np.zeros((2, len(KINDS) + 1, len(KINDS) + 1))

    def fit(self, rows: list[tuple[list[str], int, list[int], list[int]]], rounds: int = 300) -> Field:
        """Fit to (features, label, neighbours' labels, repetitions' labels) by pseudo-likelihood.

        Repeated mentions count once more without their features: ties must also hold for forms
        that the sample doesn't have.
        """
        rows = [*rows, *[([], *row[1:]) for row in rows if len(row[3])]]
        count, labels = len(KINDS) + 1, np.array([row[1] for row in rows], np.int64)
        seen: dict[str, int] = {}
        for features, *_ in rows:
            for name in features:
                seen[name] = seen.get(name, 0) + 1
        self.names = {name: k + 1 for k, name in enumerate(sorted(n for n, times in seen.items() if times >= 5))}
        row, column = [], []
        base = len(self.names) + 1
        for k, (features, _, near, far) in enumerate(rows):
            found = [0, *[self.names[f] for f in features if f in self.names]]
            found += [base + label for label in near] + [base + count + label for label in far]
            row += [k] * len(found)
            column += found
        row, column = np.array(row, np.int64), np.array(column, np.int64)
        weights, speed = np.zeros((base + 2 * count, count)), np.zeros((base + 2 * count, count))
        truth = np.eye(count)[labels]
        for _ in range(rounds if len(rows) else 0):
            score = np.zeros((len(rows), count))
            np.add.at(score, row, weights[column])
            score = np.exp(score - score.max(axis=1, keepdims=True))
            slope = np.zeros_like(weights)
            np.add.at(slope, column, (truth - score / score.sum(axis=1, keepdims=True))[row])
            slope -= 0.01 * weights
            speed += slope**2
            weights += 0.5 * slope / np.sqrt(speed + 1e-9)
        self.unary = weights[:base]
        # A tie counts alike from both ends.
        pairs = weights[base:].reshape(2, count, count)
        self.pairs = (pairs + pairs.transpose(0, 2, 1)) / 2
        return self

    def label(self, found: Mentions) -> list[int]:
        """Each mention's label after loopy message passing."""
        count = len(KINDS) + 1
        own = np.array([self.unary[[0, *[self.names[f] for f in names if f in self.names]]].sum(axis=0) for names in found.features])
        for k, label in enumerate(found.labels):
            if label > 0:
                own[k] = np.where(np.arange(count) == label, 0.0, -1e3)
        for k, label in found.echoes:  # the message of a mention whose label is fixed
            own[k] += self.pairs[1, label]
        if found.ties:
            kind, a, b = np.array(found.ties).T
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            tie = self.pairs[np.concatenate([kind, kind])]
            back = np.roll(np.arange(len(source)), len(a))
            sent = np.zeros((len(source), count))
            for _ in range(ROUNDS):
                belief = own.copy()
                np.add.at(belief, target, sent)
                given = (belief[source] - sent[back])[:, :, None] + tie
                top = given.max(axis=1, keepdims=True)
                old, sent = sent, np.log(np.exp(given - top).sum(axis=1)) + top[:, 0]
                sent -= sent.max(axis=1, keepdims=True)
                if np.abs(sent - old).max() < SETTLED:
                    break
            np.add.at(own, target, sent)
        chance = np.exp(own - own.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        return np.where(chance[np.arange(len(best)), best] > CERTAIN, best, 0).tolist()


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each mention of the sample, with its label and those of its ties."""
    for batch in steps(batches, "text"):
        rows: list[tuple] = []
        for text in batch.column("text").to_pylist():
            found = mentions(text or "", pattern_spans(text or ""))
            labels = [max(label, 0) for label in found.labels]
            ties: list[tuple[list[int], list[int]]] = [([], []) for _ in labels]
            for kind, a, b in found.ties:
                ties[a][kind].append(labels[b])
                ties[b][kind].append(labels[a])
            rows += [(names, label, *tie) for names, label, tie in zip(found.features, labels, ties)]
        if rows:
            kinds = [pa.list_(pa.string()), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["features", "label", "near", "far"])


def _found(field: Field):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text"):
            out = []
            for text in batch.column("text").to_pylist():
                spans = known = pattern_spans(text or "")
                found = mentions(text, known) if text else None
                if found and -1 in found.labels:
                    new = [(s, label - 1, e) for (s, e), old, label in zip(found.spans, found.labels, field.label(found)) if old < 0 < label]
                    spans = sorted([*known, *new])
                out.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans])
                known = set(known)
                for span, (start, kind, end) in zip(out[-1], spans):
                    span["pattern"] = (start, kind, end) in known
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, FOUND_LIST)], ["id", "spans"])

    return run


FOUND = SPANS.replace("end:long", "end:long,pattern:boolean")
FOUND_LIST = pa.list_(pa.struct([*SPAN_LIST.value_type, ("pattern", pa.bool_())]))


def fit_field(documents: DataFrame, text: str = "text", rows: int = SAMPLE_ROWS, mentions: int = SAMPLE_MENTIONS) -> Field:
    """A field fitted to mentions in a sample of about ``rows`` documents.

    If these hold more than ``mentions`` mentions, a hash chooses that many of them.
    """
    texts = sample(documents.select(F.col(text).alias("text")), "text", rows)
    shape = "features array<string>, label long, near array<long>, far array<long>"
    found = bounded(texts).mapInArrow(_examples, shape)
    chosen = found.orderBy(F.xxhash64(*found.columns), *found.columns).limit(mentions)
    return Field().fit([tuple(row) for row in chosen.collect()])


def find_personal_data(documents: DataFrame, field: Field | None = None, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The personal data of each document: its id and ``spans``.

    A span has its kind, start and end (exclusive) in code points, and whether a pattern found it;
    the others are the field's.  Spans come by start, then in the order of :data:`KINDS`.  Null and
    empty texts have none.  There is a row for every row of ``documents``, without a shuffle.
    Without a ``field``, one is fitted to a sample of ``documents``.
    """
    field = field or fit_field(documents, text)
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, spans {FOUND}"
    return bounded(texts).mapInArrow(_found(field), shape).withColumnRenamed("id", id)


def mask_personal_data(documents: DataFrame, field: Field | None = None, text: str = "text") -> DataFrame:
    """``documents`` with all personal data in ``text`` replaced by its kind, such as ``[email]``.

    All rows and other columns stay as they are.
    """
    field = field or fit_field(documents, text)
    return bounded(documents).mapInArrow(masked(_found(field), text), documents.schema)
