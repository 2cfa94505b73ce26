"""Groups spelling variants: words one edit apart, each led to its most frequent neighbour."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.pairing import deal_pairs, meetings
from tidewater.session import ensure_checkpoint_dir

#: Distinct words that a task counts before it passes them on.
WORDS_AT_ONCE = 300_000
#: Steps of queries and ranges that a task works on at a time.
STEPS_AT_ONCE = 1_000_000
LETTERS = r"[a-zÀ-ÿ]"


def count_words(documents: DataFrame, least_letters: int = 5, noise: int | None = None) -> DataFrame:
    """Runs of Latin letters in ``documents(doc_id, text)`` and how often they occur: ``(word, n)``.

    Only A-Z are lower-cased, and words below ``least_letters`` letters are
    left out.  With ``noise``, about one in that many pairs of document and
    word loses a letter, always the same one: a known share of misspellings,
    by which the grouping can be judged.  A null text has no words.
    """
    runs = re.compile(f"{LETTERS}{{{least_letters},}}")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if not text.is_valid:
                    continue
                found = Counter(runs.findall(text.as_buffer().to_pybytes().lower().decode()))
                if noise:
                    start = crc32(f"{doc_id}:".encode())
                    spoiled = [(w, h) for w in found if (h := crc32(w.encode(), start)) % noise == 0]
                    for word, h in spoiled:
                        n, at = found.pop(word), h % len(word)
                        # counted at once, since it may be a word of the text, too
                        counts[word[:at] + word[at + 1:]] += n
                counts.update(found)
                if len(counts) > WORDS_AT_ONCE:
                    yield _counted(counts)
                    counts.clear()
        yield _counted(counts)

    return (documents.select("doc_id", "text").mapInArrow(words, "word string, n long")
            .where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")))


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                      names=["word", "n"])


def near_in_sorted(letters: np.ndarray, shared: int, low: np.ndarray, high: np.ndarray,
                   query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, word)`` of rows exactly one edit apart.

    ``letters`` holds code points, a word in each row, filled up with zeros.
    Query ``i`` is row ``query[i]`` and is compared with rows ``low[i]`` to
    ``high[i]``, which are sorted and begin with the query's first ``shared``
    letters.

    The edit matrix of a query and a word has one row for each letter of the
    word, and only three cells of it can hold one edit or less.  Neighbours in
    the sorted list share the rows of their common beginning, so a range of
    words with one beginning is a single step.  It is cut at the places where
    the common beginnings of neighbours end, and skipped as soon as all three
    cells exceed one edit.
    """
    size, width = letters.shape
    lengths = (letters != 0).sum(axis=1)
    # common beginning of each row and the one before it
    differs = letters[1:] != letters[:-1]
    common = np.r_[0, np.where(differs.any(axis=1), differs.argmax(axis=1), width)] if size else np.zeros(0, int)
    padded = np.c_[letters, np.zeros((size, 2), letters.dtype)]
    before, on, after = (np.full(len(query), v, dtype=np.int8) for v in (1 if shared else 9, 0, 1))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for depth in range(shared, width + 1):
        if not len(query):
            break
        # words that end here stand first in their range
        ends = lengths[low] == depth
        if ends.any():
            gap = lengths[query[ends]] - depth
            edits = np.select([gap == -1, gap == 0, gap == 1], [before[ends], on[ends], after[ends]], 9)
            found.append((query[ends][edits == 1], low[ends][edits == 1]))
            low = low + ends
            alive = low < high
            query, low, high, before, on, after = (x[alive] for x in (query, low, high, before, on, after))
        if depth == width or not len(query):
            break
        # cut the ranges by their next letter
        cuts = np.flatnonzero(common <= depth)
        first = np.searchsorted(cuts, low, side="right")
        pieces = np.searchsorted(cuts, high, side="left") - first + 1
        of = np.repeat(np.arange(len(query)), pieces)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = np.where(nth == 0, low[of], cuts[np.minimum(first[of] + nth - 1, len(cuts) - 1)])
        end = np.where(nth == pieces[of] - 1, high[of], cuts[np.minimum(first[of] + nth, len(cuts) - 1)])
        query, before, on, after, letter = query[of], before[of], on[of], after[of], letters[start, depth]
        new_before = np.minimum(on + 1, before + (letter != padded[query, depth - 1]))
        new_on = np.minimum(np.minimum(after + 1, on + (letter != padded[query, depth])), new_before + 1)
        new_after = np.minimum(after + (letter != padded[query, depth + 1]), new_on + 1)
        alive = np.minimum(np.minimum(new_before, new_on), new_after) <= 1
        query, low, high = query[alive], start[alive], end[alive]
        before, on, after = (x[alive].astype(np.int8) for x in (new_before, new_on, new_after))
    if not found:
        return np.zeros(0, int), np.zeros(0, int)
    return tuple(np.concatenate(x) for x in zip(*found))


def _near_words(batch: pa.Table) -> pa.Table:
    """For the words of a batch, how many near words they meet there and the most frequent one."""
    out = []
    classes = batch["length"].to_numpy() * 2 + batch["backwards"].to_numpy(zero_copy_only=False)
    for own in np.unique(classes):
        rows = batch.filter(pa.array(classes == own)).sort_by(
            [("cell", "ascending"), ("block", "ascending"), ("spelled", "ascending")]).combine_chunks()
        length, backwards = int(own) // 2, bool(own % 2)
        words, n = rows["word"].to_numpy(zero_copy_only=False), rows["n"].to_numpy()
        letters = np.array(rows["spelled"].to_pylist(), dtype=f"U{length + 1}").view(np.uint32).reshape(len(words), -1)
        a0, a1, b0, b1 = meetings(rows["cell"].to_numpy(), rows["block"].to_numpy())
        apart = a0 != b0
        a0, a1, b0, b1 = (np.r_[x, y[apart]] for x, y in ((a0, b0), (a1, b1), (b0, a0), (b1, a1)))
        of = np.repeat(np.arange(len(a0)), a1 - a0)
        query = np.arange(len(of)) - np.repeat(np.cumsum(a1 - a0) - (a1 - a0), a1 - a0) + a0[of]
        low, high = b0[of], b1[of]
        # the longer words of this class ask in the next one
        short = letters[query, length] == 0
        query, low, high = query[short], low[short], high[short]
        chunk = np.cumsum(high - low) // STEPS_AT_ONCE
        pairs = [near_in_sorted(letters, length // 2, low[part], high[part], query[part])
                 for part in np.split(np.arange(len(query)), np.flatnonzero(np.diff(chunk)) + 1) if len(part)]
        if not pairs:
            continue
        left, right = (np.concatenate(x) for x in zip(*pairs))
        if backwards:
            # words that also begin alike have met by their beginnings
            begin = words.astype(f"U{length // 2}")
            new = begin[left] != begin[right]
            left, right = left[new], right[new]
        longer = letters[right, length] != 0
        left, right = np.r_[left, right[longer]], np.r_[right, left[longer]]
        if not len(left):
            continue
        place = np.empty(len(words), dtype=np.int64)
        place[np.argsort(words)] = np.arange(len(words))
        order = np.lexsort((place[right], -n[right], left))
        left, right = left[order], right[order]
        first = np.flatnonzero(np.r_[True, left[1:] != left[:-1]])
        out.append(pa.table({"word": pa.array(words[left[first]], pa.string()),
                             "n_near": np.diff(np.r_[first, len(left)]),
                             "near": pa.array(words[right[first]], pa.string()), "near_n": n[right[first]]}))
    return pa.concat_tables(out) if out else pa.schema(
        [("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())]).empty_table()


def near_words(words: DataFrame) -> DataFrame:
    """Of ``words(word, n)``, those with near words: ``(word, n_near, near, near_n)``.

    Two words are near if one letter inserted, deleted or replaced makes them
    equal.  ``near`` is the most frequent near word, the first in code-point
    order among several.  Words are distinct, of two letters or more.

    One edit leaves the first or the second half of a word as it is.  Words
    therefore meet where their first or last letters agree, half as many as
    the shorter one has; each such group is scanned as a sorted list (see
    :func:`near_in_sorted`), backwards where the ends agree.  Large groups are
    cut into blocks.
    """
    copies = F.explode(F.array(*(F.struct((F.length("word") - less).alias("length"), F.lit(back).alias("backwards"))
                                 for less in (0, 1) for back in (False, True)))).alias("class")
    rows = (words.select("word", "n", copies).select("word", "n", "class.*")
            .withColumn("spelled", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
            .withColumn("key", F.xxhash64("length", "backwards", F.substring(
                "spelled", F.lit(1), F.floor(F.col("length") / 2).cast("int")))))
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    return (deal_pairs(rows, "key", "word", batch_rows=100_000).groupBy("batch")
            .applyInArrow(_near_words, "word string, n_near long, near string, near_n long")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n")))


def spelling_variants(words: DataFrame, times: int = 2) -> DataFrame:
    """Leads each of ``words(word, n)`` to its usual spelling.

    Returns ``(word, form, root, n, n_near, form_n)``: ``form`` is the most
    frequent near word (see :func:`near_words`) if it occurs ``times`` as often
    or more, else null, and ``root`` the last word reached by following forms,
    the word itself without one.  ``times`` has to be 2 or more; frequencies
    then double with every step, so chains are short and end.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    form = F.col("near_n") >= times * F.col("n")
    known = words.join(near_words(words), "word", "left").select(
        "word", F.when(form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(form, F.col("near_n")).alias("form_n")).checkpoint()
    # each round doubles the steps that a word has been followed
    roots = known.where("form IS NOT NULL").select("word", F.col("form").alias("root"), F.lit(True).alias("open"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")).checkpoint()
        if roots.where("open").isEmpty():
            break
    return known.join(roots.drop("open"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
