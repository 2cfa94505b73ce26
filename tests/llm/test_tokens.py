"""Token ids, decoded texts and token counts against the tokenizer libraries."""

import hashlib
import os

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import bpe, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")

#: Odd texts made up for the test.
ODD = ["", None, " ", "  two  spaces ", "It's WE'LL they'D 12345 ½ x²", "a\tb\r\n\nc\x00\x1fd", "aaaaaaaaaaa" * 30,
       "<|startoftext|>Hi<|endoftext|> <|ENDOFTEXT|>", "ΟΔΟΣ ΣΑΣ İstanbul", "été ﬁ Ａ", "水位计测量水位", "😀👨‍👩‍👧 🇫🇷",
       "▁mark ▁▁ x", " 　wide line", "<s>x</s><unk><0x41>", "abababab cdcdcd 'll's",
       "word " * 20000, "</w>", "q" * 3000, "﻿bom ​‍", " " * 37 + "x" + " " * 21]


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").select("text").collect()
    rng = np.random.default_rng(1)
    letters = list("aabbcdeé theTHing'0 \n.,;水Σ")
    return ODD + ["".join(rng.choice(letters, 60)) for _ in range(400)] + [r.text for r in rows]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, ids int")


def test_encoding_and_decoding(docs, texts):
    library = Tokenizer.from_file(WORDS)
    coded = docs.select("doc_id", bpe.encode("text", WORDS).alias("ids"))
    got = coded.select("*", bpe.decode("ids", WORDS).alias("plain"), bpe.ids_digest("ids").alias("digest")).collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, texts[row.doc_id]
        assert row.plain == library.decode(ids, skip_special_tokens=False)
        assert row.digest == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()


def test_texts_are_encoded_once_for_all_columns(docs):
    coded = docs.select(bpe.encode("text", WORDS).alias("ids"))
    both = coded.select(bpe.decode("ids", WORDS), bpe.ids_digest("ids"))
    plan = both._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ids(text#") == 1, plan


def test_automaton_accepts_only_the_encoding():
    vocabulary = {t: i for i, t in enumerate(["a", "b", "aa", "ab", "aab", "ba"])}
    merges = [("a", "a"), ("a", "b"), ("a", "ab"), ("b", "a")]
    automaton = bpe.MergeAutomaton(vocabulary, merges, "")

    def merge_in_order(word):
        parts = list(word)
        for a, b in merges:
            at = 0
            while at < len(parts) - 1:
                if (parts[at], parts[at + 1]) == (a, b):
                    parts[at:at + 2] = [a + b]
                at += 1
        return [vocabulary[p] for p in parts]

    for size in range(1, 10):
        for bits in range(1 << size):
            word = "".join("ab"[bits >> k & 1] for k in range(size))
            assert automaton.encode(word) == merge_in_order(word), word


def test_token_counts(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    got = docs.select("doc_id", token_counts.count_tokens("text", PIECES).alias("n")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.n == len(library.encode(texts[row.doc_id] or "")), texts[row.doc_id]


def test_empty_table(docs):
    none = docs.where("doc_id < 0")
    assert none.select(bpe.decode(bpe.encode("text", WORDS), WORDS)).count() == 0
    assert none.select(token_counts.count_tokens("text", PIECES)).count() == 0
