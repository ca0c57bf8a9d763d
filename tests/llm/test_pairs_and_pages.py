"""Aligned tokenizers, hard negatives and page texts, against brute-force versions on made-up rows."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import helpers
from bazaar.llm import hard_negatives as mining
from bazaar.llm.hard_negatives import hard_negatives
from bazaar.llm.page_layouts import labelled_pages
from bazaar.llm.page_text import blocks, extract_text, usual_field
from bazaar.llm.token_alignment import PerfectHash, align_tokenizers, piece_bytes
from bazaar.llm.tokenizing import byte_letters


def plain_alignment(texts, byte_file, piece_file):
    """The same result, one pair of tokens after another."""
    coder, pieces = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    coder.encode_special_tokens = True
    letters, bytes_of = byte_letters(), piece_bytes(pieces)
    counts, found = Counter(), []
    for id, text in texts:
        spaced = " " + text if text else ""
        left = [(k, len(bytes(letters[c] for c in coder.id_to_token(k)))) for k in coder.encode(spaced, add_special_tokens=False).ids]
        right = [(k, len(bytes_of[k])) for k in pieces.encode(text or "")]
        if b"".join(bytes_of[k] for k, _ in right) != spaced.encode():
            left, right = [], []
        ends = [np.cumsum([size for _, size in side]).tolist() for side in (left, right)]
        links = [
            (a, b)
            for (a, m), to_a in zip(left, ends[0])
            for (b, n), to_b in zip(right, ends[1])
            if max(to_a - m, to_b - n) < min(to_a, to_b)
        ]
        groups = defaultdict(lambda: ([], []))
        common = sorted(set(ends[0]) & set(ends[1]))
        for side, tokens in enumerate((left, right)):
            for (token, _), end in zip(tokens, ends[side]):
                groups[min(c for c in common if c >= end)][side].append(str(token))
        counts.update(links)
        written = ";".join("|".join(map(",".join, groups[end])) for end in common)
        digest = hashlib.sha256(written.encode()).hexdigest() if left else ""
        found.append((id, len(left), len(right), len(common), links, digest))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return sorted((id, a, b, g, len(links), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), digest) for id, a, b, g, links, digest in found)


def test_alignment_equals_all_overlaps(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    random.seed(2)
    parts = ["the ", "token", "izer", " ", "é", "中文", "🎉", "\n", "\t", "\x00", "▁", "<|endoftext|>", "</s>", "12", "'s", "Straße "]
    rows = [(k, "".join(random.choices(parts, k=random.randint(1, 25)))) for k in range(150)] + [(900, None), (901, ""), (902, "same"), (902, "same")]
    docs = spark.createDataFrame([(*row, 7) for row in rows], "doc_id long, text string, n_a int").repartition(3)
    expected = plain_alignment(rows, *files)
    assert sorted(map(tuple, align_tokenizers(docs, *files).collect())) == expected
    # Pairs in several shares give the same.
    assert sorted(map(tuple, align_tokenizers(docs, *files, share=150).collect())) == expected
    assert align_tokenizers(docs.limit(0), *files).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.unique(np.random.default_rng(1).integers(0, 10**9, 20_000))
    hashed = PerfectHash(keys)
    assert sorted(hashed.find(keys)) == list(range(len(keys)))
    assert (hashed.find(np.setdiff1d(np.arange(20_000), keys)) == -1).all()
    assert PerfectHash(keys[:0]).find(keys[:3]).tolist() == [-1] * 3


def plain_negatives(rows):
    usable = sorted((id, label, np.floor(np.array(v, float) * 256).astype(int)) for id, v, label in rows if v and label is not None and np.isfinite(np.array(v, float)).all())
    out = []
    for anchor, own, vector in usable:
        if anchor % 10 == 0:
            near = sorted((-int(v @ vector), id, label) for id, label, v in usable if id != anchor)
            for score, positive, _ in [row for row in near if row[2] == own][:5]:
                hard = [row for row in near if row[2] != own and 80 * -score <= 100 * -row[0] <= 100 * -score][:5]
                out += [(anchor, positive, rank + 1, id, -score, -n) for rank, (n, id, _) in enumerate(hard)]
    return sorted(out)


def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch):
    monkeypatch.setattr(mining, "SHARD", 60)
    monkeypatch.setattr(mining, "BLOCK", 7)
    monkeypatch.setattr(mining, "GROUP", 2)
    chance = np.random.default_rng(5)
    vectors = chance.normal(0.1, 0.3, (300, 8)).round(2)
    vectors[40:120] = vectors[40]  # many ties
    rows = [(k, v.tolist(), int(chance.integers(0, 3))) for k, v in enumerate(vectors)]
    rows += [(1000, None, 1), (1010, [float("nan")] * 8, 1), (1020, [None] * 8, 1), (1030, [0.5] * 8, None), (1040, [-0.5] * 8, 2), (1050, [0.0] * 8, 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4)
    found = sorted(map(tuple, hard_negatives(frame, frame.where("vec_id % 10 = 0")).collect()))
    assert found == plain_negatives([(k, v if v and None not in v else None, label) for k, v, label in rows])
    twice = frame.union(frame.where("vec_id % 3 = 0"))
    assert sorted(map(tuple, hard_negatives(twice, twice.where("vec_id % 10 = 0")).collect())) == found
    assert hard_negatives(frame.limit(0), frame.limit(0)).count() == 0


def test_blocks_follow_the_page():
    html = """<p>One <b>bold</b>&amp; <a href="x>y">link</a>&nbsp;here<p>Two<br>lines<!-- <p>no</p> --><ul><li>a<li>b</ul>
    <script>var t = "</p><p>no";</script>tail &lt;p&gt; 1 < 2 <style>p{}</style></b></div>end"""
    assert [text for text, _ in blocks(html)] == ["One bold& link here", "Two lines", "a", "b", "tail <p> 1 < 2", "end"]
    assert blocks("") == blocks("<p> </p>") == blocks("<!-- open") == []
    assert len(blocks("<p>x" * 50_000)) == 50_000


def test_main_text_of_unseen_layouts():
    field, blocks_right, blocks_all, pages_right = usual_field(), 0, 0, 0
    pages = list(labelled_pages(300, seed=77))
    for html, text in pages:
        found, expected = Counter(field.text(html).split("\n")), Counter(text.split("\n"))
        blocks_right += (found & expected).total()
        blocks_all += (found | expected).total()
        pages_right += found == expected
    assert blocks_right > 0.97 * blocks_all and pages_right > 0.88 * len(pages)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_main_text_of_stored_pages_is_their_article(spark, folder):
    pages = spark.read.parquet(os.path.join(helpers.data_dir(folder), "pages.parquet"))
    expected = Counter()
    for row in pages.collect():
        article = (row.html or "").partition("<article>")[2].partition("</article>")[0]
        expected[row.page_id, row.url, "\n".join(text for text, _ in blocks(article))] += 1
    found = extract_text(pages.withColumn("text", pages.url)).collect()
    assert Counter((row.page_id, row.url, row.text) for row in found) == expected
    assert all(row.n_chars == len(row.text) for row in found)
    assert extract_text(pages.limit(0)).count() == 0
