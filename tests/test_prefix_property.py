"""The blocked prefix scan against a plain Python fold, on generated rows.

Rows are made up for the test: a few keys, one of them hot, repeated
deliveries, null values and tiny blocks so that hot keys cross many blocks.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.operators import prefix

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", "c"]),
              st.one_of(st.none(), st.integers(-50, 50))),
    min_size=1, max_size=120)


def brute(rows, inclusive):
    """Per key in seq order: running sum, max and last non-null value."""
    out, state = {}, defaultdict(lambda: [None, None, None])
    for seq, key, v in sorted(rows, key=lambda r: r[0]):
        s, m, last = state[key]
        if not inclusive:
            out[seq] = (s, m, last)
        if v is not None:
            s = v if s is None else s + v
            m = v if m is None else max(m, v)
            last = v
        state[key] = [s, m, last]
        if inclusive:
            out[seq] = (s, m, last)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, per=st.integers(2, 15), inclusive=st.booleans(),
       copies=st.integers(0, 5))
def test_blocked_scan_equals_fold(spark, rows, per, inclusive, copies):
    data = [(i * 7 + 3, k, v) for i, (k, v) in enumerate(rows)]
    delivered = data + data[:copies]
    df = spark.createDataFrame(delivered, "seq long, key string, v int").repartition(3)
    folds = {"s": prefix.fold_sum(F.col("v").cast("long")), "m": prefix.fold_max("v"),
             "last": prefix.fold_last("seq", "v")}
    out = prefix.running(df, ["key"], ["seq"], folds, inclusive=inclusive,
                         dedup_on=["seq"], rows_per_block=per)
    got = {r.seq: (r.s, r.m, None if r.last is None else r.last.v) for r in out.collect()}
    assert got == brute(data, inclusive)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, per=st.integers(2, 15))
def test_global_scan_equals_fold(spark, rows, per):
    data = [(i * 5 + 1, "all", v) for i, (_, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key string, v int")
    out = prefix.running(df, [], ["seq"], {"m": prefix.fold_max("v")}, inclusive=False,
                         rows_per_block=per)
    got = {r.seq: r.m for r in out.collect()}
    assert got == {k: v[1] for k, v in brute(data, False).items()}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(values=st.lists(st.tuples(st.sampled_from(["hot", "hot", "a", "b"]), st.integers(-5, 20)),
                       min_size=1, max_size=100),
       per=st.integers(2, 12))
def test_running_top3_equals_brute_force(spark, values, per):
    from tidewater.operators.running import running_top_k
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(values)]
    df = spark.createDataFrame(data + data[:2], "seq long, id string, vc int")
    b = prefix.block(df, ["id"], ["seq"], dedup_on=["seq"], rows_per_block=per)
    got = {r.seq: list(r.top) for r in running_top_k(b, "vc", 3, "top").collect()}
    seen = defaultdict(list)
    want = {}
    for seq, key, v in data:
        seen[key].append(v)
        want[seq] = sorted(seen[key], reverse=True)[:3]
    assert got == want


def test_tasks_follow_the_rows(spark):
    """Ten times as many rows are dealt to more tasks, and none holds a large share."""
    rows = spark.range(10_000_000).selectExpr("id AS seq", "id % 50000 AS key", "id % 7 AS v")
    few = prefix.dealt(rows, 1000, "key").selectExpr("spark_partition_id() AS p").distinct().count()
    assert few <= 8
    sizes = prefix.dealt(rows, 10_000_000, "key").selectExpr("spark_partition_id() AS p").groupBy("p").count()
    most = max(r["count"] for r in sizes.collect())
    assert most < 2 * prefix.ROWS_PER_TASK
