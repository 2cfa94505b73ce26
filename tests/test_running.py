import pytest

from tests.helpers import assert_same, duck
from tidewater.plans import running, windowed
from tidewater.streaming import jobs

CASES = [
    (running.running_sum_level, running.RUNNING_SUM_LEVEL_SQL),
    (running.running_min_max_level, running.RUNNING_MIN_MAX_LEVEL_SQL),
    (running.running_max_by_level, running.RUNNING_MAX_BY_LEVEL_SQL),
    (running.running_reduce_level, running.RUNNING_REDUCE_LEVEL_SQL),
    (running.running_avg_level, running.RUNNING_AVG_LEVEL_SQL),
    (running.running_level_histogram, running.RUNNING_LEVEL_HISTOGRAM_SQL),
    (running.running_top3_levels, running.RUNNING_TOP3_LEVELS_SQL),
    (running.sensor_level_profile, running.SENSOR_LEVEL_PROFILE_SQL),
    (running.jump_alerts, running.JUMP_ALERTS_SQL),
    (running.ttl_last_high_level, running.TTL_LAST_HIGH_LEVEL_SQL),
    (running.sum_changelog, running.SUM_CHANGELOG_SQL),
    (jobs.shard_running_count, running.SHARD_RUNNING_COUNT_SQL),
    (running.dynamic_threshold_alerts, running.DYNAMIC_THRESHOLD_ALERTS_SQL),
    (windowed.session_windows, windowed.SESSION_WINDOWS_SQL),
    (windowed.dynamic_gap_sessions, windowed.DYNAMIC_GAP_SESSIONS_SQL),
    (windowed.count_window_tumbling, windowed.COUNT_WINDOW_TUMBLING_SQL),
    (windowed.count_window_sliding, windowed.COUNT_WINDOW_SLIDING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_running_jobs_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)
