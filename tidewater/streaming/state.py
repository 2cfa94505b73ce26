"""State that a stream keeps in stored tables, written in parts.

A micro-batch adds the rows that it changes to a part of its own.  Reading
brings the parts together, and now and then they are merged into one.  A
micro-batch that is repeated after a crash sees the parts before its own and
replaces what it wrote, so a restart neither loses nor doubles anything.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.streaming.tables import file_names, path_exists, remove_folder

#: Parts after which a state is merged into one.
MERGE_AFTER = 20
BATCH = "_batch"
#: Brings rows of several micro-batches, numbered by :data:`BATCH`, to one row for each key.
Fold = Callable[[DataFrame], DataFrame]


def newest(*keys: str) -> Fold:
    """Keeps the row of each key that was written last."""
    def fold(rows: DataFrame) -> DataFrame:
        others = F.struct(*[c for c in rows.columns if c not in (*keys, BATCH)])
        return rows.groupBy(*keys).agg(F.max_by(others, BATCH).alias("_row")).select(*keys, "_row.*")

    return fold


def totals(keys: list[str], **columns: str) -> Fold:
    """Adds up the named columns of each key (``sum``), or takes their ``max``."""
    return lambda rows: rows.groupBy(*keys).agg(*(getattr(F, how)(c).alias(c) for c, how in columns.items()))


class State:
    """A table with the given schema in the folder ``path``; without ``fold`` it keeps every row added."""

    def __init__(self, path: str, schema: str, fold: Fold | None = None):
        self.path, self.schema, self.fold = path, schema, fold
        self.written: set[str] = set()

    def _parts(self, spark: SparkSession, before: int | None) -> list[str]:
        """Complete parts that make up the state, the merged one first."""
        names = sorted(n for n in file_names(spark, self.path)
                       if before is None or int(n.split("-")[1]) < before)
        done = [n for n in names if path_exists(spark, f"{self.path}/{n}/_SUCCESS")]
        whole = [n for n in done if n.startswith("whole")][-1:]
        least = int(whole[0].split("-")[1]) if whole else -1
        return whole + [n for n in done if n.startswith("part") and int(n.split("-")[1]) > least]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The state, or what it was before micro-batch ``before``."""
        parts = self._parts(spark, before)
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(f"{self.schema}, {BATCH} long").parquet(*(f"{self.path}/{p}" for p in parts))
        return self.fold(rows) if self.fold else rows.drop(BATCH)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Writes the rows that a micro-batch adds or changes."""
        self._write(rows, "part", batch_id)
        spark = rows.sparkSession
        if len(self._parts(spark, batch_id + 1)) > MERGE_AFTER:
            self._write(self.read(spark, batch_id + 1), "whole", batch_id)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Writes the whole state after a micro-batch."""
        self._write(rows, "whole", batch_id)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        # a repeated micro-batch needs the state before it, so only what an
        # earlier merged part covers is removed, and only parts of this run
        kept = set(self._parts(rows.sparkSession, batch_id))
        for name in [n for n in self.written if int(n.split("-")[1]) < batch_id and n not in kept]:
            remove_folder(rows.sparkSession, f"{self.path}/{name}")
            self.written.remove(name)
        name = f"{kind}-{batch_id:020d}"
        columns = [F.col(c).cast(kind).alias(c) for c, kind in map(str.split, self.schema.split(", "))]
        (rows.select(*columns, F.lit(batch_id).cast("long").alias(BATCH))
         .write.mode("overwrite").parquet(f"{self.path}/{name}"))
        self.written.add(name)


@contextmanager
def stored(rows: DataFrame, path: str) -> Iterator[DataFrame]:
    """``rows`` worked out once and kept in the folder ``path`` for the time of a ``with`` block."""
    spark = rows.sparkSession
    rows.write.mode("overwrite").parquet(path)
    try:
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        remove_folder(spark, path)
