"""Compression of vectors to one code per part, with codebooks learned by Lloyd's method."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Components are held within this many units, so that squared distances fit 64 bits.
LIMIT = 1 << 27
_STATE = "whole array<int>, code array<int>, distance array<long>"


@dataclass
class Codebooks:
    """Entries of each part's codebook, and which of them the last update moved."""

    entries: np.ndarray  # parts x entries x components
    moved: np.ndarray  # parts x entries


@dataclass
class CodedVectors:
    """``rows`` holds the kept columns, ``code`` (array of int) and ``error`` (long)."""

    rows: DataFrame
    codebooks: np.ndarray


def squared_distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer rows of both tables."""
    top = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * vectors.shape[1] * int(top) ** 2 < 1 << 53:
        # every intermediate result is a whole number that a double holds exactly
        a, b = vectors.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)
    found = np.zeros((len(vectors), len(entries)), dtype=np.int64)
    for at in range(vectors.shape[1]):
        found += (vectors[:, at, None] - entries[None, :, at]) ** 2
    return found


def assign(part: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray,
           moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each row of ``part`` and its squared distance.

    ``code`` and ``distance`` are those of the round before (-1: none yet).
    Where the assigned entry has stayed fixed, its distance still holds and
    beats every other fixed entry, so only moved entries are compared with it.
    The other rows are compared with the whole codebook.  Of equally near
    entries the one with the lower index wins.
    """
    code, distance = code.copy(), distance.copy()
    fixed = (code >= 0) & ~moved[code]
    again = np.flatnonzero(~fixed)
    if len(again):
        found = squared_distances(part[again], entries)
        code[again] = found.argmin(axis=1)
        distance[again] = found[np.arange(len(again)), code[again]]
    active, held = np.flatnonzero(moved), np.flatnonzero(fixed)
    if len(active) and len(held):
        found = squared_distances(part[held], entries[active])
        best = found.argmin(axis=1)
        least, index = found[np.arange(len(held)), best], active[best]
        nearer = (least < distance[held]) | ((least == distance[held]) & (index < code[held]))
        code[held[nearer]], distance[held[nearer]] = index[nearer], least[nearer]
    return code, distance


def _table(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _lists(table: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(table.ravel(), kind))


def _assigned(state: DataFrame, books: Codebooks) -> DataFrame:
    """``state`` with every part assigned to its nearest entry."""
    parts, _, width = books.entries.shape

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = _table(batch["whole"], parts * width)
            code, distance = _table(batch["code"], parts), _table(batch["distance"], parts)
            for p in range(parts):
                code[:, p], distance[:, p] = assign(whole[:, p * width:(p + 1) * width], code[:, p], distance[:, p],
                                                    books.entries[p], books.moved[p])
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["whole"], _lists(code, pa.int32()), _lists(distance, pa.int64())],
                names=["row", "whole", "code", "distance"])

    return state.mapInArrow(rows, state.schema)


def _updated(state: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them."""
    parts, size, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * size, width + 1), dtype=np.int64)
        for batch in batches:
            whole = _table(batch["whole"], parts * width).reshape(-1, width)
            slot = (_table(batch["code"], parts) + np.arange(parts) * size).ravel()
            order = np.argsort(slot, kind="stable")
            used, first = np.unique(slot[order], return_index=True)
            if len(used):
                total[used, :width] += np.add.reduceat(whole[order], first, axis=0)
                total[used, width] += np.diff(np.r_[first, len(slot)])
        used = np.flatnonzero(total[:, width])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), *(pa.array(c, pa.int64()) for c in total[used].T)],
            names=["slot", *(f"c{i}" for i in range(width + 1))])

    columns = [f"c{i}" for i in range(width + 1)]
    # one row for each entry in use
    found = (state.select("whole", "code").mapInArrow(sums, ", ".join(f"{c} long" for c in ["slot", *columns]))
             .groupBy("slot").agg(*(F.sum(c).alias(c) for c in columns)).collect())
    entries = books.entries.copy().reshape(parts * size, width)
    for slot, *total, count in found:
        entries[slot] = [t // count for t in total]
    entries = entries.reshape(books.entries.shape)
    return Codebooks(entries, (entries != books.entries).any(axis=2))


def _stored(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def encode_vectors(vectors: DataFrame, path: str, keep: tuple[str, ...] = ("vec_id",), parts: int = 4,
                   entries: int = 256, rounds: int = 4, scale: int = 1024) -> CodedVectors:
    """Codes of ``vectors(vec_id, embedding)``: for each part, the index of its nearest entry.

    Components are multiplied by ``scale`` and rounded down, and each vector
    is cut into ``parts`` equal parts.  The codebook of a part starts as that
    part of the ``entries`` vectors with the smallest ids; each round assigns
    all parts (see :func:`assign`) and moves every entry in use to the mean of
    its parts.  ``error`` is the squared distance to the entries, summed over
    the parts.  The state of each round is stored in the new folder ``path``.

    Vectors that are null or empty, or hold null or non-finite components,
    are left out.  So are those whose length differs from the vector with the
    smallest id; that length has to be a multiple of ``parts``.  Repeated rows
    and ids count in full; a null id comes last.  Components beyond
    :data:`LIMIT` units count as that limit.  No vectors give no codes.
    """
    spark = vectors.sparkSession
    finite = F.expr("size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) "
                    "AND abs(x) < double('infinity'))")
    units = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * scale, F.lit(float(LIMIT))), F.lit(float(-LIMIT)))).cast("int"))
    state = vectors.where(finite).select(F.struct(*keep).alias("row"), "vec_id", units.alias("whole"))
    first = [r["whole"] for r in state.orderBy(F.col("vec_id").asc_nulls_last(), "whole").limit(entries)
             .select("whole").collect()]
    length = len(first[0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.array([f for f in first if len(f) == length], dtype=np.int64).reshape(-1, parts, length // parts)
    books = Codebooks(start.transpose(1, 0, 2), np.ones((parts, len(start)), dtype=bool))
    if not first:
        empty = state.select("row.*", F.array().cast("array<int>").alias("code"), F.lit(0).cast("long").alias("error"))
        return CodedVectors(empty, books.entries)
    state = state.where(F.size("whole") == length).select(
        "row", "whole", F.array_repeat(F.lit(-1), parts).alias("code"),
        F.array_repeat(F.lit(0).cast("long"), parts).alias("distance"))
    for number in range(rounds):
        state = _stored(spark, _assigned(state, books), f"{path}/round-{number}")
        books = _updated(state, books)
    error = F.aggregate("distance", F.lit(0).cast("long"), lambda a, b: a + b)
    final = _assigned(state, books).select("row", "code", error.alias("error"))
    return CodedVectors(_stored(spark, final, f"{path}/codes").select("row.*", "code", "error"), books.entries)
