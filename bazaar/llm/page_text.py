"""The main text of web pages: a linear-chain conditional random field over blocks.

A page is cut into its leaf blocks, the stretches of text that no block-level element divides.  Each
block has features: the elements around it, the words in their class names and ids, and the shape of
its own text.  The field weighs these features and how blocks follow each other, and the Viterbi
algorithm gives each page's likeliest labels.  Weights are learned from labelled pages.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaar.llm.page_layouts import labelled_pages
from bazaar.llm.shared import bounded, steps

# A comment, an element whose content isn't text, a tag, or a declaration.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|title|textarea|iframe|noframes|noembed)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^<>"']|"[^"]*"|'[^']*')*+)>
    |<[!?/][^>]*+(?:>|\Z)""",
    re.S | re.I | re.X,
)
# Elements that end the block before them and start a new one.
BLOCK = frozenset(
    """address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hr html ins label legend li main menu nav noscript object ol optgroup option p pre
    section select summary svg table tbody td template tfoot th thead tr ul""".split()
)
# Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that an element of the same group ends, unless one of the last column lies between.
ENDED = {"p": ({"p"}, ()), "li": ({"li"}, ("ul", "ol", "menu")), "dt": ({"dt", "dd"}, ("dl",)), "dd": ({"dt", "dd"}, ("dl",))}
ENDED |= {"td": ({"td", "th"}, ("table",)), "th": ({"td", "th"}, ("table",)), "tr": ({"tr", "td", "th"}, ("table",)), "option": ({"option"}, ("select",))}
# Block-level elements that end an open paragraph.
AFTER_P = BLOCK - {"button", "label", "ins", "object", "svg", "noscript", "template", "option", "select", "p"}

# Elements that say nothing about their purpose.
PLAIN = frozenset("body center dd div dl dt h1 h2 h3 h4 h5 h6 html li ol p pre section table tbody td th thead tr ul blockquote".split())

_naming = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I).finditer
_words = re.compile(r"[A-Z]?[a-z]+|[A-Z]+").findall


@functools.lru_cache(maxsize=10_000)
def element_features(tag: str, attributes: str) -> frozenset[str]:
    names = {word.lower() for found in _naming(attributes) for word in _words(found[found.lastindex])}
    return frozenset({f"in {tag}", *(f"named {name}" for name in names)})


def innermost(around: list[tuple[str, frozenset[str]]]) -> set[str]:
    """Features of the innermost element that tells its purpose: it counts more than those around it."""
    for tag, features in reversed(around):
        if features and (tag not in PLAIN or len(features) > 1):
            return {f"innermost {feature}" for feature in features}
    return {"innermost none"}


def text_features(text: str, linked: float, parent: str) -> set[str]:
    """Features of a block's own text; ``linked`` is the share of it inside links."""
    words = text.count(" ") + 1
    return {
        "any",
        f"directly in {parent}",
        f"words {min(words.bit_length(), 6)}",
        f"linked {0 if not linked else 1 if linked < 0.4 else 2 if linked < 0.8 else 3}",
        f"sentence {text[-1] in '.!?:\"”'}",
        f"commas {min(text.count(',') * 10 // words, 2)}",
        f"mark {text[0] if text[0] in '©|»«•·' else ''}",
    }


def blocks(html: str) -> list[tuple[str, set[str]]]:
    """The leaf blocks of a page that hold text, in order, each with its features.

    Character references are decoded, and white space inside a block is one space.
    """
    out: list[tuple[str, set[str]]] = []
    around: list[tuple[str, frozenset[str]]] = []  # open elements
    parts, size, linked, in_link = [], 0, 0, 0

    def close_block() -> None:
        nonlocal parts, size, linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            parent = next((tag for tag, _ in reversed(around) if tag in BLOCK), "")
            out.append((text, text_features(text, linked / size, parent).union(innermost(around), *(features for _, features in around))))
        parts, size, linked = [], 0, 0

    def close_element(tags: set[str], barriers: Iterable[str]) -> None:
        """Close the innermost open element of ``tags``, with all inside it."""
        nonlocal in_link
        for k in range(len(around) - 1, -1, -1):
            if around[k][0] in tags:
                in_link -= sum(tag == "a" for tag, _ in around[k:])
                del around[k:]
                return
            if around[k][0] in barriers:
                return

    def add(text: str) -> None:
        nonlocal size, linked
        if text:
            parts.append(text)
            size += len(text)
            linked += len(text) if in_link else 0

    at = 0
    for found in MARKUP.finditer(html):
        add(html[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag in BLOCK:
            close_block()
        elif tag in ("br", "img", "input"):
            add(" ")
        if found["end"]:
            # An inline element's end doesn't close blocks around it.
            close_element({tag}, () if tag in BLOCK else BLOCK)
        elif tag not in EMPTY:
            if tag in AFTER_P:
                close_element({"p"}, BLOCK - {"p"})
            if tag in ENDED:
                close_element(*ENDED[tag])
            in_link += tag == "a"
            around.append((tag, element_features(tag, found["attributes"]) if tag in BLOCK else frozenset()))
    add(html[at:])
    close_block()
    return out


@dataclass
class Field:
    """Weights for main text: of features, and of moves from a label (0 other, 1 main text) to the next."""

    weights: dict[str, float]
    moves: np.ndarray

    def labels(self, features: list[set[str]]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        weight = self.weights.get
        (stay_out, enter), (leave, stay_in) = self.moves.tolist()
        out, inside, steps_back = 0.0, 0.0, []
        for block in features:
            from_out, from_in = inside + leave > out + stay_out, inside + stay_in > out + enter
            steps_back.append((from_out, from_in))
            out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + sum(weight(name, 0.0) for name in block)
        label, found = inside > out, []
        for step in reversed(steps_back):
            found.append(label)
            label = step[label]
        return found[::-1]

    def text(self, html: str) -> str:
        """The main text of a page, a line for each block."""
        found = blocks(html)
        return "\n".join(text for (text, _), main in zip(found, self.labels([features for _, features in found])) if main)


def marginals(scores: np.ndarray, sizes: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance of main text at each block, and the expected number of each move.

    ``scores`` has a row for each page, padded behind its ``sizes`` blocks.  Before its first block a
    page is outside the main text.
    """
    pages, longest = scores.shape
    live = (np.arange(longest)[:, None] < sizes)[:, :, None]
    weigh, move = np.ones((longest, pages, 2)), np.exp(moves)
    weigh[:, :, 1] = np.exp(np.clip(scores.T, -50, 50))
    # Both passes keep numbers near 1; only their ratios matter.
    forward, backward = np.ones((longest + 1, pages, 2)), np.ones((longest + 1, pages, 2))
    forward[0, :, 1] = 0
    for t in range(longest):
        after = forward[t] @ move * weigh[t]
        forward[t + 1] = after / after.sum(axis=1, keepdims=True)
    for t in range(longest - 1, -1, -1):
        before = (weigh[t] * backward[t + 1]) @ move.T
        backward[t] = np.where(live[t], before / before.sum(axis=1, keepdims=True), 1.0)
    pairs = forward[:-1, :, :, None] * move * (weigh * backward[1:])[:, :, None, :]
    pairs *= live[:, :, :, None] / pairs.sum(axis=(2, 3), keepdims=True)
    return pairs[:, :, :, 1].sum(axis=2).T, pairs.sum(axis=(0, 1))


def train(pages: Iterable[tuple[str, str]], rounds: int = 250) -> Field:
    """Learn from pages and their main texts, which have a line for each block."""
    features, labels = [], []
    for html, text in pages:
        found = blocks(html)
        label = np.zeros(len(found), bool)
        for match in SequenceMatcher(None, [text for text, _ in found], text.split("\n"), autojunk=False).get_matching_blocks():
            label[match.a : match.a + match.size] = True
        if found:
            features.append([names for _, names in found])
            labels.append(label)
    names = sorted({name for page in features for block in page for name in block})
    place = {name: k for k, name in enumerate(names)}
    sizes = np.array([len(page) for page in features])
    row, column = np.nonzero(np.arange(sizes.max()) < sizes[:, None])
    x = np.zeros((len(row), len(names)), np.float32)
    for k, block in enumerate(block for page in features for block in page):
        x[k, [place[name] for name in block]] = 1
    y = np.concatenate(labels)
    before = np.concatenate([np.append(False, label[:-1]) for label in labels])
    seen = np.array([[np.sum((before == a) & (y == b)) for b in (0, 1)] for a in (0, 1)])

    weights, moves = np.zeros(len(names)), np.zeros((2, 2))
    speeds = [np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)]
    scores = np.zeros((len(sizes), sizes.max()))
    for _ in range(rounds):
        scores[row, column] = x @ weights.astype(np.float32)
        chance, expected = marginals(scores, sizes, moves)
        slopes = [((chance[row, column] - y).astype(np.float32) @ x) / len(y) + 1e-5 * weights, (expected - seen) / len(y) + 1e-5 * moves]
        for values, slope, speed in zip((weights, moves), slopes, speeds):
            speed += slope**2
            values -= 0.5 * slope / np.sqrt(speed)
    return Field(dict(zip(names, weights.tolist())), moves)


@functools.lru_cache(maxsize=1)
def usual_field() -> Field:
    """A field for the usual layouts of sites."""
    return train(labelled_pages())


def _extracted(text: Callable[[str], str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "html"):
            found = [text(html or "") for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(found, pa.string())], ["id", "url", "text"])

    return run


def extract_text(pages: DataFrame, field: Field | None = None, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Each page's main text: its id, url, ``text`` and ``n_chars``.

    ``text`` has a line for each block and is empty for pages without main text, null and empty ones.
    There is a row for every row of ``pages``, without a shuffle.  Without a ``field``, one for the
    usual layouts is trained; :func:`train` makes one from a site's own labelled pages.
    """
    field = field or usual_field()
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    shape = f"id {rows.schema['id'].dataType.simpleString()}, url {rows.schema['url'].dataType.simpleString()}, text string"
    found = bounded(rows).mapInArrow(_extracted(field.text), shape)
    return found.select(F.col("id").alias(id), F.col("url").alias(url), "text", F.char_length("text").cast("long").alias("n_chars"))
