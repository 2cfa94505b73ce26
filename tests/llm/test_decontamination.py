"""Benchmark leaks against a plain BM25 scoring of all passages and items."""

import math
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import decontamination as d


@pytest.fixture(scope="module")
def corpus():
    """Items and texts made up for the test; some texts hold an item, whole or with few changes."""
    rng = np.random.default_rng(4)
    common, rare = [f"w{i}" for i in range(30)], [f"rare{i}" for i in range(900)]
    draw = lambda n: [str(rng.choice(rare if rng.random() < 0.4 else common)) for _ in range(n)]
    items = [(i, " ".join(draw(int(rng.integers(12, 30)))), " ".join(draw(int(rng.integers(0, 6)))))
             for i in range(70)]
    texts = []
    for k in range(300):
        text = draw(int(rng.integers(0, 400)))
        if k % 3 == 0:
            item = items[int(rng.integers(70))]
            leak = f"{item[1]}! {item[2]}".upper().split(" ")
            if k % 6 == 0:
                leak[3] = "edited"
            at = int(rng.integers(len(text) + 1))
            text[at:at] = leak
        texts.append(" ".join(text))
    return items, [*texts, None, "", "w1", texts[0]]


def brute_force(items, texts, threshold, overlap):
    bags = [Counter(d.words(q) + d.words(a)) for _, q, a in items]
    holders = Counter(w for bag in bags for w in bag)
    mean = sum(sum(b.values()) for b in bags) / len(bags)
    impact = lambda w, b: math.log1p((len(bags) - holders[w] + .5) / (holders[w] + .5)) * b[w] * 2.2 / (
        b[w] + 1.2 * (.25 + .75 * sum(b.values()) / mean))
    segment = max(16, max(sum(b.values()) for b in bags))
    found = set()
    for doc, text in enumerate(texts):
        text = d.words(text)
        for at in range(0, len(text), segment):
            passage = text[at:at + 2 * segment]
            for (item, q, a), bag in zip(items, bags):
                if sum(impact(w, bag) for w in bag if w in set(passage)) < (threshold - 1e-9) * sum(impact(w, bag) for w in bag):
                    continue
                width = 2 * max(16, sum(bag.values()))
                for start in range(max(1, len(passage) - width + 1)):
                    part = passage[start:start + width]
                    near = set(zip(part, part[1:])) | set(part)
                    own = sum(impact(w, bag) for w in bag if w in near) / sum(impact(w, bag) for w in bag)
                    share = [len(p & near) / len(p) if p else 1 for p in (d._adjacent(d.words(q)), d._adjacent(d.words(a)))]
                    if own >= threshold and min(share) >= overlap:
                        found.add((doc, item))
    return found


def test_search_equals_scoring_everything(spark, corpus, monkeypatch):
    items, texts = corpus
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([*items, (99, None, ""), (98, None, None)],
                                      "item_id long, question string, answer string")
    want = brute_force(items, texts, 0.6, 0.6)
    assert len({doc for doc, _ in want}) >= 95
    got = d.find_leaks(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want and len(got) == len(want)
    kept = d.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(len(texts))) - {doc for doc, _ in want}
    monkeypatch.setattr(d, "INDEX_ITEMS", 30)
    parts = {(r.doc_id, r.item_id): r.score for r in d.find_leaks(docs, benchmark).collect()}
    assert parts == pytest.approx({(r.doc_id, r.item_id): r.score for r in got})


def test_question_and_answer(spark):
    rows = [(1, "What flows? Water does."), (2, "One sentence only."), (3, "Q line\nanswer"), (4, ""), (5, None)]
    got = d.questions_and_answers(spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert [(r.question, r.answer) for r in got][:4] == [
        ("What flows?", "Water does."), ("One sentence only.", ""), ("Q line\n", "answer"), ("", "")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "text", "")], "item_id long, question string, answer string")
    assert d.find_leaks(docs, benchmark.where("false")).count() == 0
    assert d.drop_leaks(docs, benchmark.where("false")).count() == 1
    assert d.find_leaks(docs.where("false"), benchmark).count() == 0


def test_long_item_does_not_loosen_short_ones():
    # items and text made up for the test; the text has the short item's word pairs, but far apart
    short = "which river carries more water than any other on earth"
    pairs = list(zip(short.split(), short.split()[1:]))
    scattered = " ".join(" ".join(p) + " " + " ".join(f"filler{i}x{k}" for k in range(40)) for i, p in enumerate(pairs))
    long = " ".join(f"reading{i}" for i in range(900))
    index = d.BlockMaxIndex([(1, short, ""), (2, long, "")], 0.6, 0.6)
    found = index.search([scattered, f"{scattered} {short} {scattered}", long])
    assert [[hit["item_id"] for hit in hits] for hits in found] == [[], [1], [2]]
