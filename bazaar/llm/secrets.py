"""Secrets in texts: one automaton reads each text once for all rules.

Matches of a rule are leftmost, as long as possible and don't overlap.  Every rule ends in a run
of tail characters, so the run's last character ends the match; an automaton of the rule read
backwards then finds the leftmost start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.automaton import Automaton, parse, reverse
from bazaar.llm.shared import bounded, steps

SPANS = "array<struct<kind:string,start:long,end:long>>"
SPAN_LIST = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


@dataclass(frozen=True)
class Rule:
    """``head`` and then at least ``shortest`` characters of the class ``tail``.

    Of these matches, those with fewer than ``least`` tail characters aren't secrets; they use up
    their text all the same.
    """

    kind: str
    head: str
    tail: str
    shortest: int = 1
    least: int = 0
    any_case: bool = False


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", "[A-Za-z0-9+/_.=-]", least=12, any_case=True),
    Rule("access", "AKIA", "[A-Z0-9]", least=14),
    Rule("hex", "", "[0-9a-f]", shortest=16),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]", least=36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]", least=10),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY", "-", least=5),
)


class Scanner:
    """The compiled automata of some rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        trees = [parse(f"{r.head}{r.tail}{{{r.shortest},}}", r.any_case) for r in rules]
        self.all = Automaton(trees, search=True)
        self.back = [Automaton([reverse(tree)], search=False) for tree in trees]
        self.head = [Automaton([parse(r.head, r.any_case)], search=False) for r in rules]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule, end) of every secret in code points, in order."""
        data = text.encode()
        last: dict[int, int] = {}
        stops: dict[int, list[int]] = {}
        for at, state in self.all.ends(data):
            for rule in self.all.matched[state]:
                ends = stops.setdefault(rule, [])
                if last.get(rule) == at - 1:
                    ends[-1] = at
                else:
                    ends.append(at)
                last[rule] = at
        found = []
        for rule, ends in stops.items():
            free = 0
            for end in ends:
                size = self.back[rule].longest_before(data, free, end)
                if size:
                    start, free = end - size, end
                    if end - start - self.head[rule].longest(data[start:end]) >= self.rules[rule].least:
                        found.append((start, rule, end))
        if found and len(data) != len(text):
            points = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            place = lambda at: int(points[at - 1]) if at else 0
            found = [(place(start), rule, place(end)) for start, rule, end in found]
        return sorted(found)


def _scanned(rules: tuple[Rule, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in steps(batches, "text"):
            spans = [
                [{"kind": rules[rule].kind, "start": start, "end": end} for start, rule, end in scanner.spans(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, SPAN_LIST)], ["id", "spans"])

    return run


def find_secrets(documents: DataFrame, id: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of each document: its id and ``spans`` (kind, start, end in code points).

    Spans come by start, then in the order of ``rules``; ends are exclusive.  Null and empty texts
    have none.  There is a row for every row of ``documents``, without a shuffle.
    """
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    shape = f"id {texts.schema['id'].dataType.simpleString()}, spans {SPANS}"
    return bounded(texts).mapInArrow(_scanned(rules), shape).withColumnRenamed("id", id)


def mask(text: str, spans: list[dict]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, by the first's."""
    parts, free = [], 0
    for span in spans:
        if span["start"] >= free:
            parts += [text[free : span["start"]], f"[{span['kind']}]"]
        free = max(free, span["end"])
    return "".join([*parts, text[free:]])


def masked(find, text: str):
    """Replace what ``find`` finds in the column ``text``; it takes batches of id and text and gives spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts() -> Iterator[pa.RecordBatch]:
            for batch in steps(batches, text):
                waiting.append(batch)
                yield pa.RecordBatch.from_arrays([pa.array(range(batch.num_rows)), batch.column(text)], ["id", "text"])

        waiting: list[pa.RecordBatch] = []
        for found in find(parts()):
            batch = waiting.pop()
            texts = [mask(value, spans) if spans else value for value, spans in zip(batch.column(text).to_pylist(), found.column("spans").to_pylist())]
            place = batch.schema.get_field_index(text)
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return run


def mask_secrets(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with all secrets in ``text`` replaced by their kind, such as ``[github]``.

    All rows and other columns stay as they are.
    """
    return bounded(documents).mapInArrow(masked(_scanned(rules), text), documents.schema)
