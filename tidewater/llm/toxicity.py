"""Severity of toxic texts by cumulative-link ordinal regression."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a model is fitted on at most.
SAMPLE_ROWS = 6_000
#: Labelled texts that must have a feature before it counts.
LEAST_TEXTS = 5
#: Letters at a word's start that form a feature of their own.
STEM = 5
#: Words remembered in each task at most; a full memory starts anew.
MEMORY = 1_000_000
_WORD = re.compile(r"\w+")


def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of a lower-cased word: the word, and its stem if it is longer."""
    whole = crc32(word.encode())
    return (whole, crc32(b"^" + word[:STEM].encode())) if len(word) > STEM else (whole,)


def distinct_words(text: str | None) -> set[str]:
    """Lower-cased words of a text, each once."""
    return set(_WORD.findall((text or "").lower()))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class SeverityModel:
    """One set of feature weights for all grades, and a threshold below each grade.

    The chance of a grade above ``k`` is ``logistic(score - thresholds[k])``,
    where the score adds up the weights of a text's distinct words.
    """

    def __init__(self, weights: dict[int, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    @classmethod
    def fit(cls, features: list[np.ndarray], grades: np.ndarray, *, penalty: float = 3e-4,
            steps: int = 150) -> SeverityModel:
        """Fits by gradient descent with momentum on the mean negative log-likelihood.

        A feature's value is its log-ratio between toxic and other texts, so
        that rare words weigh little.  Without texts of two grades the model
        gives everything the lowest severity.
        """
        top, rows = int(grades.max(initial=0)), len(grades)
        toxic = grades > 0
        if toxic.all() or not toxic.any():
            return cls({}, np.full(max(top, 1), np.inf))
        row = np.repeat(np.arange(rows), [len(f) for f in features])
        known, column = np.unique(np.concatenate(features), return_inverse=True)
        held, own = np.bincount(column), np.bincount(column, toxic[row])
        ratio = np.log((own + 1) / (toxic.sum() + 2)) - np.log((held - own + 1) / (rows - toxic.sum() + 2))
        used = (held >= LEAST_TEXTS)[column]
        row, column = row[used], column[used]
        value = ratio[column]
        weights, thresholds = np.zeros(len(known)), np.arange(1.0, top + 1)
        pull, shift = np.zeros(len(known)), np.zeros(top)
        # steps as long as the steepest direction of the features allows
        steepest = ratio
        for _ in range(10):
            steepest = steepest / max(np.linalg.norm(steepest), 1e-9)
            steepest = np.bincount(column, np.bincount(row, steepest[column] * value, rows)[row] * value,
                                   len(known)) / rows
        rate = 1 / max(np.linalg.norm(steepest), 1.0)
        levels, at = np.arange(top), np.arange(rows)
        for _ in range(steps):
            score = np.bincount(row, weights[column] * value, rows)
            below = np.c_[np.zeros(rows), _logistic(thresholds - score[:, None]), np.ones(rows)]
            high, low = below[at, grades + 1], below[at, grades]
            chance = np.maximum(high - low, 1e-9)
            slope = (high * (1 - high) - low * (1 - low)) / chance
            pull = 0.9 * pull + np.bincount(column, slope[row] * value, len(known)) / rows + penalty * weights
            steep = below[:, 1:-1] * (1 - below[:, 1:-1]) / chance[:, None]
            signs = (grades[:, None] == levels + 1).astype(float) - (grades[:, None] == levels)
            shift = 0.9 * shift + (steep * signs).mean(axis=0)
            weights -= rate * pull
            thresholds = np.sort(thresholds - shift)
        scaled = weights * ratio
        kept = np.flatnonzero((held >= LEAST_TEXTS) & (scaled != 0))
        return cls(dict(zip(known[kept].tolist(), scaled[kept].tolist())), thresholds)

    def severity(self, score: np.ndarray) -> np.ndarray:
        """Expected grade: the sum of the chances of passing each threshold."""
        return _logistic(np.asarray(score)[:, None] - self.thresholds).sum(axis=1) \
            if np.isfinite(self.thresholds).all() else np.zeros(len(score))


def fit_severity(docs: DataFrame, grades: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fits a model on ``docs(doc_id, text)`` labelled by ``grades(doc_id, grade)``.

    Of the labelled ids, ``sample_rows`` chosen by a hash are used.  Where an id
    is labelled twice, the higher grade counts; null ids and grades are left out.
    """
    sample = (grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy("doc_id")
              .agg(F.max("grade").cast("int").alias("grade"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))

    @F.arrow_udf("array<long>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([[f for w in distinct_words(t) for f in word_features(w)]
                         for t in texts.to_pylist()], pa.list_(pa.int64()))

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .select("grade", features("text").alias("features")).toArrow())
    lists = rows["features"].combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False) if len(rows) else np.empty(0, dtype=np.int64)
    ends = lists.value_lengths().to_numpy().cumsum() if len(rows) else np.empty(0, dtype=np.int64)
    return SeverityModel.fit(np.split(values, ends[:-1]), rows["grade"].to_numpy().astype(np.int64))


def severity(text: Column | str, model: SeverityModel) -> Column:
    """Expected severity (double) of a text column; texts without words have that of no features."""
    class Scores(dict):
        def __missing__(self, word: str) -> float:
            if len(self) >= MEMORY:
                self.clear()
            self[word] = found = sum(model.weights.get(f, 0.0) for f in word_features(word))
            return found

    known: list[Scores] = []

    @F.arrow_udf("double")
    def expected(texts: pa.Array) -> pa.Array:
        if not known:
            known.append(Scores())
        scores = [sum(map(known[0].__getitem__, distinct_words(t))) for t in texts.to_pylist()]
        return pa.array(model.severity(np.array(scores, dtype=float)))

    return expected(text)
