"""Per-task functions with setup and teardown.

A *task function* is an object with ``open(task)``, ``process(pandas_df)`` and
``close()``.  :func:`map_with_setup` runs it with ``mapInPandas``: one instance
per task, opened before the task's first Arrow batch and closed after its last
one (also when the task fails), so connections or models are set up once per
task rather than once per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import TaskContext
from pyspark.sql import DataFrame


def map_with_setup(df: DataFrame, factory: Callable[[], object], schema: str) -> DataFrame:
    def run(batches):
        ctx = TaskContext.get()
        fn = factory()
        fn.open(ctx.partitionId() if ctx is not None else 0)
        try:
            for pdf in batches:
                yield fn.process(pdf)
        finally:
            fn.close()

    return df.mapInPandas(run, schema)
