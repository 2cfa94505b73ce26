"""Scores texts with a bigram model smoothed by deleted interpolation.

Texts are gathered into chunks of many tokens.  A chunk asks for the counts of
the distinct words and word pairs that it holds, once each, so frequent words
cost no more than rare ones; the counts come back to the chunk in the order in
which it asked.  No task ever needs the whole table of words or pairs.  Long
lists of numbers are stored and shuffled compressed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

#: Tokens in one chunk; a longer text has a chunk of its own.
CHUNK_TOKENS = 1 << 22
#: Words or pairs whose counts are added up in one group, on average.
GROUP_KEYS = 1 << 22
#: Buckets of context frequency, one for each power of two.
BUCKETS = 48
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_END = b""
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ROUNDS = 100


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes before all second ones: high bytes are mostly zero."""
    return zstandard.compress(numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes(), 1)


def _unpack(packed: pa.Scalar, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def text_tokens(text: str | None) -> list[bytes]:
    """Words of a text, with A-Z lower-cased, and one end."""
    found = (text or "").encode().translate(_LOWER).split()
    found.append(_END)
    return found


class LanguageModel:
    """Totals of the learned texts and one set of mixture weights for each bucket.

    The chance of a word after a context is ``w2 * pair / context + w1 * word
    / tokens + w0 * base``: the maximum-likelihood estimates of both orders,
    and an add-one estimate that leaves something for unknown words.
    """

    def __init__(self, tokens: int, distinct: int):
        self.tokens, self.distinct = tokens, distinct
        self.weights = np.full((BUCKETS, 3), 1 / 3) if tokens else np.tile([0.0, 0.0, 1.0], (BUCKETS, 1))

    @staticmethod
    def bucket(context: np.ndarray) -> np.ndarray:
        """Bucket of each context's count; unknown contexts have the first for themselves."""
        return np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1).astype(np.int64)

    def base(self, count: np.ndarray) -> np.ndarray:
        """Add-one estimate for a word with this count."""
        return (count + 1) / (self.tokens + self.distinct + 1)

    def chance(self, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Chance of words from the counts of the pair, the context and the word."""
        second, first, base = self.weights[self.bucket(context)].T
        return (second * pair / np.maximum(context, 1) + first * word / max(self.tokens, 1)
                + base * self.base(word))

    def fit_weights(self, bucket: np.ndarray, second: np.ndarray, first: np.ndarray, events: np.ndarray) -> None:
        """Expectation-maximisation for each bucket on deleted estimates.

        ``second`` and ``first`` hold the estimates of both orders relative to
        the base estimate, for groups of ``events`` equal events.
        """
        ratios = np.stack([second, first, np.ones(len(first))], axis=1)
        for _ in range(_ROUNDS):
            share = self.weights[bucket] * ratios
            share *= (events / share.sum(axis=1))[:, None]
            total = np.stack([np.bincount(bucket, s, BUCKETS) for s in share.T], axis=1) + 1e-3
            self.weights = total / total.sum(axis=1, keepdims=True)
        # after an unknown word only the lower orders say anything
        self.weights[0] = self.weights[1] * [0, 1, 1] / self.weights[1, 1:].sum()


def gather_chunks(docs: DataFrame) -> DataFrame:
    """Chunks of ``docs(doc_id, text, held_out)``: ``(chunk, doc_id, held_out, size, words, tokens)``.

    ``doc_id``, ``held_out`` and ``size`` (in tokens) are lists over the texts,
    ``words`` has the hashes of the distinct words as they first come, and
    ``tokens`` the place of each token in them, one text after the other; both
    are packed.
    """
    kind = pa.schema([("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())),
                      ("size", pa.list_(pa.int32())), ("words", pa.binary()), ("tokens", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
            return pa.RecordBatch.from_pydict({
                "doc_id": [ids], "held_out": [held_out], "size": [[len(t) for t in texts]],
                "words": [_pack(hashes)], "tokens": [_pack(np.concatenate(texts))]}, kind)

        places: dict[bytes, int] = defaultdict(lambda: len(places))
        ids, held_out, texts, held = [], [], [], 0
        for batch in batches:
            for doc_id, text, out in zip(*(batch[c] for c in ("doc_id", "text", "held_out"))):
                found = text_tokens(text.as_py())
                if texts and held + len(found) > CHUNK_TOKENS:
                    yield chunk()
                    places.clear()
                    ids, held_out, texts, held = [], [], [], 0
                texts.append(np.fromiter(map(places.__getitem__, found), np.int32, len(found)))
                ids.append(doc_id.as_py())
                held_out.append(out.as_py())
                held += len(found)
        if texts:
            yield chunk()

    columns = "doc_id array<long>, held_out array<boolean>, size array<int>, words binary, tokens binary"
    return (docs.select(F.col("doc_id").cast("long"), "text", "held_out").mapInArrow(gather, columns)
            .select(F.monotonically_increasing_id().alias("chunk"), "*"))


def _read_chunk(chunk: pa.Table | pa.RecordBatch, row: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of a chunk's words, the place of each token in them, and whether it is learned."""
    held_out, size = (chunk[c][row].values.to_numpy(zero_copy_only=False) for c in ("held_out", "size"))
    words, place = np.unique(_unpack(chunk["words"][row], np.uint64), return_inverse=True)
    return words, place[_unpack(chunk["tokens"][row], np.int32)], np.repeat(~held_out, size)


def _pairs(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a chunk's distinct pairs, and the place of each token's pair in them.

    Every text ends with an end, which thereby is also the context of the
    next text's first word and stands for the start of a text.
    """
    return np.unique(words[np.roll(tokens, 1)] * _MIX + words[tokens], return_inverse=True)


def count_ngrams(chunks: DataFrame) -> DataFrame:
    """Counts in all learned texts of what each chunk holds: ``(chunk, length, part, counts, total, distinct)``.

    ``length`` is 1 for words and 2 for pairs.  The ``counts`` of a chunk,
    put together by ``part``, are in the order of its sorted hashes.  ``total``
    and ``distinct`` tell how many n-grams were learned in this part.
    """
    tokens = chunks.agg(F.sum(F.aggregate("size", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    parts = tokens // GROUP_KEYS + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                words, tokens, learned = _read_chunk(batch, row)
                for length, (keys, place) in enumerate([(words, tokens), _pairs(words, tokens)], 1):
                    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                    starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
                    slices = list(zip(starts, [*starts[1:], len(keys)]))
                    counts = np.bincount(place[learned], minlength=len(keys))
                    yield pa.RecordBatch.from_pydict({
                        "chunk": np.full(len(starts), batch["chunk"][row].as_py()),
                        "length": np.full(len(starts), length), "part": part[starts],
                        "keys": [_pack(np.diff(keys[i:j], prepend=np.uint64(0))) for i, j in slices],
                        "counts": [_pack(counts[i:j]) for i, j in slices]})

    def add_up(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(k, np.uint64), dtype=np.uint64) for k in asked["keys"]]
        ends = np.cumsum([len(k) for k in keys])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate([_unpack(c) for c in asked["counts"]])).astype(np.int64)
        return pa.table({
            "chunk": asked["chunk"], "length": asked["length"], "part": asked["part"],
            "counts": [_pack(c) for c in np.split(total[place], ends[:-1])],
            "total": np.full(len(asked), total.sum()), "distinct": np.full(len(asked), np.count_nonzero(total))})

    return (chunks.mapInArrow(ask, "chunk long, length long, part long, keys binary, counts binary")
            .groupBy("length", "part")
            .applyInArrow(add_up, "chunk long, length long, part long, counts binary, total long, distinct long"))


def _token_counts(words: np.ndarray, tokens: np.ndarray, counts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each token's pair, context and word."""
    counts = counts.sort_by([("length", "ascending"), ("part", "ascending")])
    found = np.concatenate([_unpack(c) for c in counts["counts"]])
    word = found[tokens]
    return found[len(words):][_pairs(words, tokens)[1]], np.roll(word, 1), word


def fit(chunks: DataFrame, counts: DataFrame) -> LanguageModel:
    """Learns the mixture weights from every learned token.

    Each token is held out in turn: its estimates come from the counts of all
    others.  Only a histogram of these estimates, rounded on a logarithmic
    scale, reaches the driver; its size does not depend on the texts.
    """
    total, distinct = (counts.where("length = 1").select("part", "total", "distinct").distinct()
                       .agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first())
    model = LanguageModel(total, distinct)
    if not total:
        return model

    def steps(estimate: np.ndarray, base: np.ndarray) -> np.ndarray:
        rounded = np.clip(np.round(4 * np.log2(np.maximum(estimate, 1e-300) / base)), -199, 200).astype(np.int64) + 200
        return np.where(estimate > 0, rounded, 0)

    def delete_one(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        words, tokens, learned = _read_chunk(chunk)
        pair, context, word = (x[learned] - 1 for x in _token_counts(words, tokens, counts))
        base = model.base(word)
        second, first = steps(pair / np.maximum(context, 1), base), steps(word / max(total - 1, 1), base)
        bins, events = np.unique((model.bucket(context + 1) * 401 + second) * 401 + first, return_counts=True)
        return pa.table({"bin": bins, "n": events})

    bins = (chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(delete_one, "bin long, n long")
            .groupBy("bin").agg(F.sum("n").alias("n")).toArrow())
    rest, first = np.divmod(bins["bin"].to_numpy(), 401)
    bucket, second = np.divmod(rest, 401)
    ratio = lambda step: np.where(step > 0, 2.0 ** ((step - 200) / 4), 0.0)
    model.fit_weights(bucket, ratio(second), ratio(first), bins["n"].to_numpy())
    return model


def score_texts(docs: DataFrame, learned: Column) -> DataFrame:
    """Log10 probability of every text, from a model of those for which ``learned`` holds.

    Takes ``docs(doc_id, text)`` and returns, for each row, ``(doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score)``.  A null
    or empty text is one end; a null condition counts as learned.  Without any
    text to learn from, all words are unknown and equally likely.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    chunks = gather_chunks(docs.select("doc_id", "text", F.coalesce(~learned, F.lit(False)).alias("held_out"))).checkpoint()
    counts = count_ngrams(chunks).checkpoint()
    model = fit(chunks, counts)

    def score(chunk: pa.Table, counts: pa.Table) -> pa.Table:
        words, tokens, _ = _read_chunk(chunk)
        pair, context, word = _token_counts(words, tokens, counts)
        size = chunk["size"][0].values.to_numpy()
        starts = np.cumsum(size) - size
        return pa.table({
            "doc_id": chunk["doc_id"][0].values, "held_out": chunk["held_out"][0].values,
            "n_tokens": size.astype(np.int64), "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
            "train_tokens": np.full(len(size), model.tokens),
            "base_score": np.add.reduceat(np.log10(model.base(word)), starts),
            "score": np.add.reduceat(np.log10(model.chance(pair, context, word)), starts)})

    return chunks.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double")
