"""Language-model scores: exact base scores, a proper distribution and held-out likelihood."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.llm import language_model as lm

LEARNED = "crc32(cast(doc_id AS string)) % 7 <> 2"


def plain_tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in lower).split(" ") if w] + [None]


def check_base(rows, got):
    learned = [t for i, t in rows if i is None or crc32(str(i).encode()) % 7 != 2]
    counts = Counter(w for t in learned for w in plain_tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    want = sorted((str(i), i is not None and crc32(str(i).encode()) % 7 == 2, len(w := plain_tokens(t)),
                   sum(counts[x] > 0 for x in w), total,
                   round(sum(math.log10((counts[x] + 1) / (total + distinct + 1)) for x in w), 6)) for i, t in rows)
    assert sorted((str(r.doc_id), r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                  for r in got) == want


def check_scores(spark, docs, monkeypatch, *sizes):
    """Scores equal those of plain counts under the same mixture weights."""
    monkeypatch.setattr(lm, "CHUNK_TOKENS", sizes[0])
    monkeypatch.setattr(lm, "GROUP_KEYS", sizes[1])
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    learned = [(i is None or crc32(str(i).encode()) % 7 != 2, plain_tokens(t)) for i, t in rows]
    words = Counter(w for known, t in learned if known for w in t)
    pairs = Counter(p for known, t in learned if known for p in zip([None, *t], t))
    chunks = lm.gather_chunks(docs.select("doc_id", "text", (~F.coalesce(F.expr(LEARNED), F.lit(True))).alias("held_out"))).checkpoint()
    model = lm.fit(chunks, lm.count_ngrams(chunks))
    assert (model.tokens, model.distinct) == (sum(words.values()), len(words))

    def chances(context, following):
        return model.chance(*(np.array(x) for x in ([pairs[context, w] for w in following],
                                                    [words[context]] * len(following), [words[w] for w in following])))

    for context in [*list(words)[:20], "a word of no text"]:
        assert math.isclose(chances(context, [*words, "a word of no text"]).sum(), 1)
    want = sorted((str(i), round(sum(float(np.log10(chances(c, [w])[0])) for c, w in zip([None, *t], t)), 6))
                  for (i, _), (_, t) in zip(rows, learned))
    got = lm.score_texts(docs, F.expr(LEARNED)).collect()
    for (doc_id, score), (want_id, want_score) in zip(sorted((str(r.doc_id), r.score) for r in got), want, strict=True):
        assert doc_id == want_id and math.isclose(score, want_score, abs_tol=1e-5)
    check_base(rows, got)
    return got


@pytest.mark.parametrize("sizes", [(1 << 20, 1 << 21), (500, 300)])
def test_documents(spark, data_dir, monkeypatch, sizes):
    """Whole tables and many small chunks and groups give the same; held-out texts gain by the model."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(300)
    check_scores(spark, docs, monkeypatch, *sizes)


def test_held_out_texts_are_likelier_than_by_single_words(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    got = lm.score_texts(docs, F.expr(LEARNED)).collect()
    check_base([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()], got)
    held_out = [r for r in got if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_odd_rows(spark):
    rows = [(1, "A b a B c"), (1, "A b a B c"), (2, None), (3, ""), (None, "a b"), (4, "new words ONLY"), (9, "été b\x0bc")]
    rows += [(10 + i, "a b c d") for i in range(20)] + [(50, "b " * 100_000)]
    docs = spark.createDataFrame([(*r, 0.0) for r in rows], "doc_id long, text string, score double")
    check_base(rows, lm.score_texts(docs, F.expr(LEARNED)).collect())
    got = lm.score_texts(docs, F.lit(False)).collect()
    assert len(got) == len(rows) and all(r.n_known == 0 and r.score <= 0 for r in got)
    assert lm.score_texts(docs.where("false"), F.expr(LEARNED)).count() == 0
