"""Folds over ordered rows that users write themselves.

A fold says what one row is worth and how the results of two neighbouring
stretches of rows go together.  That is enough to cut the rows of a busy key
into blocks, fold the blocks in different tasks and merge their results in
order, so the outcome doesn't depend on the cuts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.operators import prefix

#: Rows that a task writes out at a time.
ROWS_AT_ONCE = 10_000


class Fold(ABC):
    """A result over rows in order.

    ``state`` names and types the result's fields (``"n long, top int"``).
    ``merge(merge(a, b), c)`` has to equal ``merge(a, merge(b, c))``.
    """

    state: str

    @abstractmethod
    def one(self, *values) -> tuple:
        """The result over a single row, from the row's values."""

    @abstractmethod
    def merge(self, earlier: tuple, later: tuple) -> tuple:
        """The result over two stretches of rows, the second right behind the first."""


def _merged(rows: DataFrame, keys: list[str], fold: Fold, first: Callable[..., tuple]) -> DataFrame:
    """One row for each run of equal ``keys`` in the order of ``rows``.

    ``first`` turns the values behind the keys into a result, and these are merged.
    """
    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in keys) + f", {fold.state}"
    kinds = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)
    width = len(keys)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, out = None, None, []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:width] == key:
                    state = fold.merge(state, first(*row[width:]))
                    continue
                if key is not None:
                    out.append((*key, *state))
                key, state = row[:width], first(*row[width:])
                if len(out) >= ROWS_AT_ONCE:
                    yield _batch(out, kinds)
                    out = []
        if key is not None:
            out.append((*key, *state))
        yield _batch(out, kinds)

    return rows.mapInArrow(walk, schema)


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds)], schema=kinds)


def fold_rows(df: DataFrame, keys: list[str], order: list[str], values: list[str], fold: Fold,
              dedup_on: list[str] | None = None) -> DataFrame:
    """One row for each of ``keys`` with the fields of ``fold`` over its rows in ``order``.

    ``dedup_on`` counts rows that are repeated under these columns once.  Keys
    must not be null; the first column of ``order`` is a number.
    """
    blocked = prefix.block(df, keys, order, dedup_on=dedup_on)
    part = blocked.part_cols
    rows = blocked.df if blocked.shuffled else blocked.df.repartition(*part)
    rows = rows.sortWithinPartitions(*part, *order).select(*part, *values)
    results = _merged(rows, part, fold, fold.one)
    if part == keys:
        return results
    # a row for each block of a busy key, and one for every other key
    results = results.repartition(*keys).sortWithinPartitions(*part).drop(prefix.BLOCK)
    return _merged(results, keys, fold, lambda *result: result)
