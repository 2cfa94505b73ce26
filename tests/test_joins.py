import pytest

from tests.helpers import assert_same, duck
from tidewater.session import scratch_path
from tidewater.plans import joins

CASES = [
    (joins.join_registry_full, joins.JOIN_REGISTRY_FULL_SQL),
    (joins.window_join_flow, joins.WINDOW_JOIN_FLOW_SQL),
    (joins.interval_join_flow, joins.INTERVAL_JOIN_FLOW_SQL),
    (joins.interval_join_with_late, joins.INTERVAL_JOIN_WITH_LATE_SQL),
    (joins.sensor_registry_gaps, joins.SENSOR_REGISTRY_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_join_jobs_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_interval_and_window_bounds(spark):
    from tidewater.operators import joins as j
    left = spark.createDataFrame([(1, "a", 4)], "ls long, id string, lt long")
    right = spark.createDataFrame([(i, "a", t) for i, t in enumerate([0, 2, 5, 6, 7])],
                                  "rs long, id string, rt long")
    got = sorted(r.rt for r in j.interval_join(left, right, "id", "lt", "rt", -2, 2).collect())
    assert got == [2, 5, 6]
    got = sorted(r.rt for r in j.window_join(left, right, "id", "lt", "rt", 5).collect())
    assert got == [0, 2]


def test_late_rows_example(spark, tmp_path):
    # arrival order L10, R10, L5, R6, L8, R7 on one sensor
    import pandas as pd
    level = pd.DataFrame({"seq": [1, 3, 5], "id": ["a"] * 3, "ts": [10, 5, 8], "vc": [1, 1, 1],
                          "arrival_time": pd.to_datetime([0, 0, 0], unit="s")})
    flow = pd.DataFrame({"seq": [2, 4, 6], "id": ["a"] * 3, "ts": [10, 6, 7], "n": [1, 1, 1],
                         "arrival_time": pd.to_datetime([0, 0, 0], unit="s")})
    level["vc"] = level["vc"].astype("int32")
    flow["n"] = flow["n"].astype("int32")
    level.to_parquet(tmp_path / "sensor_readings.parquet")
    flow.to_parquet(tmp_path / "flow_readings.parquet")
    pairs, late_l, late_f = joins.interval_join_with_late_outputs(
        spark, str(tmp_path), scratch_path(spark, "late-rows"))
    assert sorted((r.level_ts, r.flow_ts) for r in pairs.collect()) == [(8, 7), (8, 10), (10, 10)]
    assert [r.ts for r in late_l.collect()] == [5]
    assert [r.ts for r in late_f.collect()] == [6]
