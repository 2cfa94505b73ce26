"""Spelling variants against comparing every word with every other one."""

import itertools
import random
import re
from collections import Counter
from zlib import crc32

from tidewater.llm import pairing
from tidewater.llm.spelling import count_words, near_words, spelling_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)):] == b[at + 1:]


def plain_variants(counts):
    near = {w: [] for w in counts}
    for a, b in itertools.combinations(counts, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    best = {w: min(own, key=lambda x: (-counts[x], x)) for w, own in near.items() if own}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return sorted(out)


def made_up_words(seed, size):
    """Words of few letters, so that many are near each other, ties and repeated letters included."""
    pick = random.Random(seed)
    words = {"".join(pick.choice("abé") for _ in range(pick.randint(5, 9))) for _ in range(size)}
    return {w: int(2 ** pick.uniform(1.6, 12)) for w in words} | {"x" * 40: 3, "x" * 41: 6, "z" * 5: 9}


def as_rows(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def test_variants_equal_comparing_all_pairs(spark):
    counts = made_up_words(3, 1500)
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(6)
    assert as_rows(spelling_variants(words)) == plain_variants(counts)


def test_large_groups_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(pairing, "BLOCK_ROWS", 16)
    counts = {"commonstart" + w: n for w, n in made_up_words(4, 150).items()}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert as_rows(spelling_variants(words)) == plain_variants(counts)


def test_no_words_and_words_without_neighbours(spark):
    assert as_rows(spelling_variants(spark.createDataFrame([], "word string, n long"))) == []
    alone = spark.createDataFrame([("alone", 5), ("other", 9)], "word string, n long")
    assert near_words(alone).count() == 0
    assert as_rows(spelling_variants(alone)) == [("alone", None, "alone", 5, 0, None), ("other", None, "other", 9, 0, None)]


def test_words_and_their_noise(spark):
    texts = ["Straße STRASSE École école abcde-abcdé 12345 x×÷éÉ", None, "", "word " * 3000, "ab" * 40_000]
    rows = [(d, texts[d % 5] and f"{texts[d % 5]} number{'abcdefgh'[d % 8]}", "x", 1) for d in range(400)]
    docs = spark.createDataFrame(rows + rows[:10], "doc_id long, text string, word string, n int")
    for noise in (None, 7):
        counts = Counter()
        for doc_id, text, *_ in rows + rows[:10]:
            for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
                run = "".join(c.lower() if c.isascii() else c for c in run)
                h = crc32(f"{doc_id}:{run}".encode())
                if noise and h % noise == 0:
                    run = run[:h % len(run)] + run[h % len(run) + 1:]
                counts[run] += 1
        got = {r.word: r.n for r in count_words(docs, 5, noise).collect()}
        assert got == {w: n for w, n in counts.items() if len(w) >= 5}
