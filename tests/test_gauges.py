import pytest

from tests.helpers import assert_same, duck, odd_dir
from tidewater.plans import gauges


@pytest.mark.parametrize("job, sql", [(gauges.time_weighted_levels, gauges.TIME_WEIGHTED_LEVELS_SQL),
                                      (gauges.gauge_cross_check, gauges.GAUGE_CROSS_CHECK_SQL)])
def test_hourly_levels_match_sql(spark, data_dir, job, sql):
    for folder in (data_dir, odd_dir()):
        assert_same(job(spark, folder), duck(folder), sql)


def test_levels_weighted_by_time(spark):
    """Made-up levels: one carried over a silent hour, a second with two readings, times before 1970."""
    rows = [(1, "a", 0, 10), (2, "a", 900, 30), (3, "a", 5400, 50), (3, "a", 5400, 50), (4, "a", 10800, 0),
            (5, "b", -1800, 7), (6, "b", -1800, 9)]
    got = gauges.hourly_means(spark.createDataFrame(rows, "seq long, id string, ts long, vc int")).collect()
    assert sorted(map(tuple, got)) == [("a", 0, 3600, 25.0), ("a", 3600, 3600, 40.0), ("a", 10800, 3600, 0.0),
                                       ("b", -3600, 1800, 9.0)]
