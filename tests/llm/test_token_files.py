"""Token files: exact round trips, single documents and damage."""

import glob
import os

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from tidewater.llm import token_files
from tidewater.llm.token_files import TokenFile, TokenFileReader, read_token_files, with_starts, write_token_files
from tidewater.session import scratch_path

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, ids string, file int"


def local(path):
    return path.removeprefix("file:")


def test_documents_come_back_in_order(spark):
    texts = ["", None, "Two  words\tand a tab", "ΣΑΣ É é don't <|endoftext|>x", "一" * 3000, "a" * 5000,
             "word " * 4000, "\n \n", "nul\0 \U0001f600!!"]
    rows = [(d, texts[d % len(texts)], "x", 1) for d in range(-20, 40)]
    path = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(7), path, WORDS, end_id=2)
    stored = with_starts(read_token_files(spark, path).checkpoint()).orderBy("doc_id").collect()
    library = Tokenizer.from_file(WORDS)
    library.no_truncation(), library.no_padding()
    start = 0
    for row, (doc_id, text, *_) in zip(stored, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    # the files are plain zstandard streams of all ids
    files = sorted(glob.glob(local(path) + "/part-*"))
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(open(f, "rb"), read_across_frames=True).read()
                     for f in files)
    assert plain == b"".join(bytes(r.ids) for r in stored)
    some = read_token_files(spark, path, [3, -7, 999]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {r.doc_id: bytes(r.ids) for r in stored if r.doc_id in (3, -7)}


def test_repeated_and_missing_ids_and_no_documents(spark):
    path = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame([(None, "a", "", 1), (5, "b", "", 1), (5, "b", "", 1)], SCHEMA), path, WORDS)
    found = with_starts(read_token_files(spark, path).checkpoint()).collect()
    assert sorted((r.start, r.doc_id, r.n_tokens) for r in found) == [(0, None, 1), (1, 5, 1), (2, 5, 1)]
    path = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame([], SCHEMA), path, WORDS)
    assert with_starts(read_token_files(spark, path)).count() == 0


def test_long_documents_span_frames_and_others_are_not_unpacked(monkeypatch):
    monkeypatch.setattr(token_files, "FRAME_BYTES", 64)
    file = TokenFile(0, 0)
    documents = [np.arange(n, dtype="<u4").tobytes() for n in (3, 0, 100, 16, 13, 5)]
    for number, ids in enumerate(documents):
        file.add(number, ids)
    content = file.content()
    reader = TokenFileReader(content)
    assert [reader.ids(i) for i in range(6)] == documents
    # a damaged frame harms only the documents in it
    damaged = bytearray(content)
    damaged[int(reader.packed[3]) + 12] ^= 1
    reader = TokenFileReader(bytes(damaged))
    assert reader.ids(0) == documents[0] and reader.ids(5) == documents[5]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        reader.ids(2)
    with pytest.raises(ValueError, match="seek table"):
        TokenFileReader(content[:-1])
