"""Finds benchmark items inside training texts with a block-max BM25 index."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

#: Items in one index at most.  Larger benchmarks are searched in parts, one
#: after the other, with the word statistics of the whole.
INDEX_ITEMS = 50_000
#: Items in one block of the index.
BLOCK_ITEMS = 16
K1, B = 1.2, 0.75
_WORD = re.compile(r"\w+")
_LEAKS = ("array<struct<item_id: long, score: double, question_overlap: double, "
          "answer_overlap: double>>")


def words(text: str | None) -> list[str]:
    """Lower-cased words of a text, without punctuation."""
    return _WORD.findall((text or "").lower())


def _adjacent(found: list[str]) -> set:
    """Pairs of neighbouring words; the word itself where there is just one."""
    return set(zip(found, found[1:])) if len(found) > 1 else set(found)


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all ranges one after the other, and the range that each is from."""
    sizes = ends - starts
    of = np.repeat(np.arange(len(starts)), sizes)
    return np.arange(len(of)) + (starts - np.cumsum(sizes) + sizes)[of], of


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted distinct keys; for long arrays much faster than a hash table."""
    keys = np.sort(keys)
    return keys[np.r_[True, keys[1:] != keys[:-1]][:len(keys)]]


@dataclass
class WordStatistics:
    """What the weights and passages of an index depend on beside its own items."""

    items: int
    mean_length: float
    longest: int
    holders: dict[str, int]


class BlockMaxIndex:
    """Inverted index of benchmark items with the largest impact per term and block.

    A passage is the query.  Its score for an item is the BM25 sum over the
    words they share, divided by the item's score for its own text, so 1 means
    that the passage has all of the item's words.  An index of a part of the
    benchmark takes the word statistics of the whole.
    """

    def __init__(self, items: list[tuple[int, str | None, str | None]], threshold: float, overlap: float,
                 whole: WordStatistics | None = None):
        items = [(i, words(q), words(a)) for i, q, a in items]
        items = [x for x in items if x[1] or x[2]]
        self.items = [(i, _adjacent(q), _adjacent(a), 2 * max(16, len(q) + len(a))) for i, q, a in items]
        self.threshold, self.overlap = threshold, overlap
        self.terms: dict[str, int] = {}
        of = [[self.terms.setdefault(w, len(self.terms)) for w in q + a] for _, q, a in items]
        #: A passage is two neighbouring segments, so every item lies whole in one.
        self.segment = max([16, whole.longest if whole else 0, *map(len, of)])
        self.blocks = -(-len(items) // BLOCK_ITEMS)
        item = np.repeat(np.arange(len(of)), [len(x) for x in of])
        pairs, counts = np.unique(np.concatenate([*of, []]).astype(np.int64) * max(len(of), 1) + item,
                                  return_counts=True)
        term, item = np.divmod(pairs, max(len(of), 1))
        holders = np.bincount(term, minlength=len(self.terms))
        length = np.bincount(item, counts, minlength=len(of))
        size, mean = len(of), length.mean() if len(of) else 1
        if whole:
            holders = np.array([whole.holders[word] for word in self.terms], dtype=np.int64)
            size, mean = whole.items, whole.mean_length
        idf = np.log1p((size - holders + 0.5) / (holders + 0.5))
        impact = idf[term] * counts * (K1 + 1) / (
            counts + K1 * (1 - B + B * length[item] / max(mean, 1)))
        self.item, self.impact = item, impact / np.bincount(item, impact, minlength=len(of))[item]
        self.postings = np.searchsorted(term, np.arange(len(self.terms) + 1))
        # postings are sorted by term and item, so blocks are runs of postings
        key = term * max(self.blocks, 1) + item // BLOCK_ITEMS
        first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, dtype=np.int64)
        self.block = item[first] // BLOCK_ITEMS
        self.block_max = np.maximum.reduceat(self.impact, first) if len(first) else self.impact
        self.block_lists = np.searchsorted(term[first], np.arange(len(self.terms) + 1))
        self.term_max = np.maximum.reduceat(self.impact, self.postings[:-1]) if len(key) else self.impact

    def search(self, texts: list[str | None]) -> Iterator[list[dict]]:
        """Verified items of each text, the best passage for each item."""
        found = [words(t) for t in texts]
        hits: list[dict[int, dict]] = [{} for _ in texts]
        for doc, start, item, score in self._passages(found) if self.items else ():
            item_id, question, answer, width = self.items[item]
            passage = found[doc][start:start + 2 * self.segment]
            pairs = _adjacent(passage) | set(passage)
            parts = [len(part & pairs) / len(part) if part else 1.0 for part in (question, answer)]
            if min(parts) < self.overlap:
                continue
            if len(passage) > width:
                score, *parts = self._closest(passage, item)
            if score > hits[doc].get(item, {"score": 0.0})["score"]:
                hits[doc][item] = {"item_id": item_id, "score": float(score),
                                   "question_overlap": parts[0], "answer_overlap": parts[1]}
        return (list(h.values()) for h in hits)

    def _closest(self, passage: list[str], item: int) -> tuple[float, float, float]:
        """Score and overlaps of the best part of a passage that is twice as long as the item.

        Passages are as long as the longest item needs; what a short item
        shares with one must stand close together.  The score is 0 where no
        part reaches the threshold and both overlaps.
        """
        _, question, answer, width = self.items[item]
        impacts: dict[str, float] = {}
        for word in set(passage) & self.terms.keys():
            first, end = self.postings[self.terms[word]:self.terms[word] + 2]
            at = first + np.searchsorted(self.item[first:end], item)
            if at < end and self.item[at] == item:
                impacts[word] = float(self.impact[at])
        pairs = [None, *zip(passage, passage[1:])]
        inside: dict = {}
        shared, best = [0, 0], (0.0, 0.0, 0.0)

        def count(key, change: int) -> None:
            before = inside.get(key, 0)
            inside[key] = before + change
            if before == 0 or inside[key] == 0:
                for k, part in enumerate((question, answer)):
                    shared[k] += change * (key in part)

        for end, word in enumerate(passage):
            count(word, 1)
            if end:
                count(pairs[end], 1)
            if end >= width:
                count(passage[end - width], -1)
                count(pairs[end - width + 1], -1)
            if end < width - 1:
                continue
            parts = [n / len(part) if part else 1.0 for n, part in zip(shared, (question, answer))]
            if min(parts) >= self.overlap:
                score = sum(impact for w, impact in impacts.items() if inside.get(w))
                if score >= self.threshold and score > best[0]:
                    best = score, *parts
        return best

    def _passages(self, texts: list[list[str]]) -> Iterator[tuple[int, int, int, float]]:
        """Every passage and item at or above the threshold, as (text, first word, item, score)."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        ids = np.concatenate([np.fromiter(map(self.terms.get, t, repeat(-1)), np.int64, len(t))
                              for t in texts] + [np.empty(0, dtype=np.int64)])
        segments = -(-sizes // self.segment)
        base = np.cumsum(segments) - segments
        place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        segment = np.repeat(base, sizes) + place // self.segment
        known = ids >= 0
        keys = _distinct(segment[known] * len(self.terms) + ids[known])
        segment, term = np.divmod(keys, len(self.terms))
        total = int(segments.sum())
        bounds = np.searchsorted(segment, np.arange(total + 2))
        doc = np.repeat(np.arange(len(texts)), segments)
        # a passage's largest possible score is that of its terms' best items
        reach = np.bincount(segment, self.term_max[term], minlength=total + 1)
        follows = np.r_[doc[1:] == doc[:-1], np.zeros(min(total, 1), dtype=bool)]
        hopeful = np.flatnonzero(reach[:-1] + reach[1:] * follows >= self.threshold)
        step = max(1, 4_000_000 // max(len(self.items), 1))
        for at in range(0, len(hopeful), step):
            part = hopeful[at:at + step]
            spots, of = _spread(bounds[part], bounds[part + 1 + follows[part]])
            pairs = _distinct(of * len(self.terms) + term[spots])
            of, terms = np.divmod(pairs, len(self.terms))
            # then that of the best item in each block
            spots, by = _spread(self.block_lists[terms], self.block_lists[terms + 1])
            open_blocks = np.bincount(of[by] * self.blocks + self.block[spots], self.block_max[spots],
                                      minlength=len(part) * self.blocks) >= self.threshold
            # and only items in blocks still open are scored
            alive = open_blocks.reshape(len(part), -1).any(axis=1)[of]
            of, terms = of[alive], terms[alive]
            spots, by = _spread(self.postings[terms], self.postings[terms + 1])
            item, of = self.item[spots], of[by]
            alive = open_blocks[of * self.blocks + item // BLOCK_ITEMS]
            scores = np.bincount((of * len(self.items) + item)[alive], self.impact[spots][alive])
            for hit in np.flatnonzero(scores >= self.threshold):
                passage, number = divmod(int(hit), len(self.items))
                where = part[passage]
                yield int(doc[where]), int(where - base[doc[where]]) * self.segment, number, scores[hit]


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Splits ``benchmark(item_id, text)`` into question and answer.

    The answer is the last sentence or line; a text of one sentence is a
    question without an answer.
    """
    last = r"(?s)^(.*[.!?\n])\s*([^.!?\n]*[^.!?\s][^.!?\n]*[.!?]*\s*)$"
    answer = F.regexp_extract("text", last, 2)
    return benchmark.select("item_id", F.when(answer == "", F.col("text")).otherwise(
        F.regexp_extract("text", last, 1)).alias("question"), answer.alias("answer"))


def part_statistics(items: DataFrame) -> Callable[[DataFrame], WordStatistics]:
    """Counts the words of all ``items`` once; gives the statistics that a part of them needs."""
    @F.arrow_udf("array<string>")
    def item_words(questions: pa.Array, answers: pa.Array) -> pa.Array:
        return pa.array([words(q) + words(a) for q, a in zip(questions.to_pylist(), answers.to_pylist())],
                        pa.list_(pa.string()))

    def told(of: DataFrame) -> DataFrame:
        return of.select(item_words("question", "answer").alias("words")).where("size(words) > 0")

    ensure_checkpoint_dir(items.sparkSession)
    count, mean, longest = told(items).agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
    holders = told(items).select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count().checkpoint()

    def of_part(part: DataFrame) -> WordStatistics:
        own = told(part).select(F.explode("words").alias("word")).distinct()
        return WordStatistics(count, mean or 1, longest or 0, dict(map(tuple, holders.join(own, "word").collect())))

    return of_part


def leak_searches(benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.6) -> Iterator:
    """Functions from a text column to its leaked items, one for each part of the benchmark.

    ``benchmark`` has ``item_id``, ``question`` and ``answer``; items without
    words are never found.  An item is found where a passage reaches
    ``threshold`` and has the share ``overlap`` of the neighbouring words of
    both question and answer, all within twice the item's own length (32 words
    at least).  A part has :data:`INDEX_ITEMS` items or fewer
    on average, which bounds what is sent to the tasks; how the benchmark is
    cut changes no result.
    """
    items = benchmark.select("item_id", "question", "answer")
    parts = -(-items.count() // INDEX_ITEMS)
    statistics = part_statistics(items) if parts > 1 else None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part)
        index = BlockMaxIndex([tuple(r) for r in own.collect()], threshold, overlap,
                              statistics(own) if statistics else None)

        def leaks(text: Column | str, index: BlockMaxIndex = index) -> Column:
            @F.arrow_udf(_LEAKS)
            def search(texts: pa.Array) -> pa.Array:
                kind = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()),
                                           ("question_overlap", pa.float64()), ("answer_overlap", pa.float64())]))
                found = [hits for at in range(0, len(texts), 1000)
                         for hits in index.search(texts[at:at + 1000].to_pylist())]
                return pa.array(found, kind)
            return search(text)

        yield leaks


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in ``docs(doc_id, text)``, one row for each text and item.

    Returns ``(doc_id, item_id, score, question_overlap, answer_overlap)``.
    Null and empty texts hold no item; a repeated row repeats its result.
    """
    columns = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], columns)
    for leaks in leak_searches(benchmark):
        found = found.union(docs.select("doc_id", F.explode(leaks("text")).alias("leak")).select("doc_id", "leak.*"))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``text`` holds no benchmark item, with all columns."""
    for part, leaks in enumerate(leak_searches(benchmark)):
        docs = (docs.checkpoint() if part else docs).where(F.size(leaks("text")) == 0)
    return docs
