"""tidewater: keyed event analytics on Spark SQL and Structured Streaming.

The library works on keyed streams of readings (a key, an event time, a value and
an arrival position) and on lines of text.  Every job is a plain function from
DataFrames to a DataFrame, so jobs compose with ``DataFrame.transform`` and run
unchanged on a laptop or a large cluster.

Packages:

* ``tidewater.sources``   -- table readers, the raw feed parser, topic readers.
* ``tidewater.functions`` -- column expressions and SQL-callable functions.
* ``tidewater.operators`` -- running aggregates, windows, joins, late-data
  handling, routing, repartitioning, top-k and sketches.
* ``tidewater.streaming`` -- checkpointed Structured Streaming jobs.
* ``tidewater.sinks``     -- file, topic, database and per-partition writers.
* ``tidewater.plans``     -- the named jobs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers receive the functions of this package by value, so jobs run
# on executors that do not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
