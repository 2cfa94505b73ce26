"""Routing rows to named outputs in one pass.

Side outputs become a column: ``route`` for exclusive routes (first matching
case wins, otherwise a default) and ``branch`` rows for independent filters
that may overlap.  Writing with ``partitionBy`` on that column fans the rows
out to one folder per output in a single pass over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, cases: list[tuple[str, Column]], default: str = "main",
          name: str = "route") -> DataFrame:
    """Add an exclusive ``route`` label: the first case whose condition holds."""
    expr = None
    for label, cond in cases:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(name, expr)


def split_by_filters(df: DataFrame, branches: dict[str, Column],
                     name: str = "branch") -> DataFrame:
    """One row per (input row, branch whose filter holds); branches are
    independent, so a row may land in several or none."""
    labels = F.array(*[F.when(cond, F.lit(label)) for label, cond in branches.items()])
    return df.withColumn(name, F.explode(F.filter(labels, lambda x: x.isNotNull())))


def with_side_output(df: DataFrame, alert: Column, name: str = "alert"):
    """Pass every row through with a nullable side-output column.

    Returns ``(main, side)``: all rows, and the rows whose side value is set.
    """
    main = df.withColumn(name, alert)
    return main, main.where(F.col(name).isNotNull())


def flat_map_positions(df: DataFrame, outputs: Column, pos: str = "pos",
                       out: str = "out") -> DataFrame:
    """Emit zero or more values per row from an array column, numbered from 1."""
    return (df.select("*", F.posexplode(outputs).alias("_p", out))
            .withColumn(pos, (F.col("_p") + 1).cast("int")).drop("_p"))
