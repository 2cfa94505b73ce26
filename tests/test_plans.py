"""Plan checks: native jobs stay in the JVM, keyed jobs never gather the data
into one partition, and scans read only the columns a job needs."""

import pytest

from tidewater.plans import joins, lateness, readings, running, sql_jobs, topn, windowed, words

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "AggregateInPandas", "FlatMapCoGroupsInPandas", "PythonUDF")

NATIVE = [topn.topn_levels_per_window, readings.route_by_sensor, readings.render_readings,
          readings.sensor_hourly_summary, sql_jobs.string_hash_udf, sql_jobs.weighted_avg_udaf,
          windowed.session_windows, windowed.count_window_sliding, running.running_sum_level,
          running.running_max_by_level, running.ttl_last_high_level, running.sum_changelog,
          running.dynamic_threshold_alerts, joins.interval_join_flow,
          joins.interval_join_with_late, lateness.lateness_audit,
          lateness.window_allowed_lateness, lateness.event_time_deadline_alerts,
          words.word_count_running, words.split_left_lateral_words]

KEYED = [windowed.session_windows, running.running_sum_level, running.jump_alerts,
         running.ttl_last_high_level, running.running_level_histogram, words.word_count_running]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE, ids=lambda f: f.__name__)
def test_no_python_in_native_jobs(spark, data_dir, job):
    text = plan_text(job(spark, data_dir))
    assert not [n for n in PYTHON_NODES if n in text]


@pytest.mark.parametrize("job", KEYED, ids=lambda f: f.__name__)
def test_keyed_jobs_have_no_single_partition_exchange(spark, data_dir, job):
    assert "SinglePartition" not in plan_text(job(spark, data_dir))


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    text = plan_text(readings.filter_sensor(spark, data_dir))
    assert "ReadSchema: struct<seq:bigint,id:string,ts:bigint,vc:int>" in text
    assert "EqualTo(id,s1)" in text
    text = plan_text(running.running_sum_level(spark, data_dir))
    assert "arrival_time" not in text.split("ReadSchema")[1].split("\n")[0]


def test_repeated_deliveries_are_dropped_without_sorting(spark, data_dir):
    for job in (sql_jobs.string_hash_udf, running.running_sum_level, running.sensor_level_profile):
        assert "SortAggregate(key=[seq" not in plan_text(job(spark, data_dir)).replace("#", "")


def test_running_jobs_shuffle_the_readings_once(spark, data_dir):
    for job in (running.running_sum_level, running.running_min_max_level, lateness.lateness_audit):
        rows = job(spark, data_dir)
        rows.collect()
        text = plan_text(rows).split("== Initial Plan")[0]
        shuffles = [line for line in text.splitlines() if "REPARTITION_BY_COL" in line and "Reused" not in line]
        assert "_blk" in text and len(shuffles) == 1, shuffles
