import pytest

from tests.helpers import assert_same, duck
from tidewater.plans import lateness

CASES = [
    (lateness.lateness_audit, lateness.LATENESS_AUDIT_SQL),
    (lateness.watermark_windows_bounded, lateness.WATERMARK_WINDOWS_BOUNDED_SQL),
    (lateness.watermark_windows_monotonic, lateness.WATERMARK_WINDOWS_MONOTONIC_SQL),
    (lateness.window_late_output, lateness.WINDOW_LATE_OUTPUT_SQL),
    (lateness.window_allowed_lateness, lateness.WINDOW_ALLOWED_LATENESS_SQL),
    (lateness.event_time_deadline_alerts, lateness.EVENT_TIME_DEADLINE_ALERTS_SQL),
    (lateness.watermarked_topn_levels, lateness.WATERMARKED_TOPN_LEVELS_SQL),
    (lateness.idle_source_report, lateness.IDLE_SOURCE_REPORT_SQL),
    (lateness.late_readings_per_hour, lateness.LATE_READINGS_PER_HOUR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_lateness_jobs_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)
