import pytest

from tests.helpers import assert_same, duck, rows_of_spark
from tidewater.plans import readings, sql_jobs, topn, windowed

CASES = [
    (readings.project_sensor_ids, readings.PROJECT_SENSOR_IDS_SQL),
    (readings.filter_sensor, readings.FILTER_SENSOR_SQL),
    (readings.route_by_sensor, readings.ROUTE_BY_SENSOR_SQL),
    (readings.split_even_odd, readings.SPLIT_EVEN_ODD_SQL),
    (readings.threshold_side_alerts, readings.THRESHOLD_SIDE_ALERTS_SQL),
    (readings.flat_map_conditional, readings.FLAT_MAP_CONDITIONAL_SQL),
    (readings.union_streams, readings.UNION_STREAMS_SQL),
    (readings.connect_co_map, readings.CONNECT_CO_MAP_SQL),
    (readings.render_readings, readings.RENDER_READINGS_SQL),
    (readings.processing_time_followups, readings.PROCESSING_TIME_FOLLOWUPS_SQL),
    (readings.sensor_hourly_summary, readings.SENSOR_HOURLY_SUMMARY_SQL),
    (sql_jobs.sql_filter_group_sum, sql_jobs.SQL_FILTER_GROUP_SUM_SQL),
    (sql_jobs.sql_view_chain, sql_jobs.SQL_VIEW_CHAIN_SQL),
    (sql_jobs.insert_level_sums, sql_jobs.INSERT_LEVEL_SUMS_SQL),
    (sql_jobs.top2_table_agg, sql_jobs.TOP2_TABLE_AGG_SQL),
    (sql_jobs.weighted_avg_udaf, sql_jobs.WEIGHTED_AVG_UDAF_SQL),
    (windowed.tumbling_window_stats, windowed.TUMBLING_WINDOW_STATS_SQL),
    (windowed.sliding_window_sums, windowed.SLIDING_WINDOW_SUMS_SQL),
    (windowed.all_sensor_window_counts, windowed.ALL_SENSOR_WINDOW_COUNTS_SQL),
    (windowed.window_reduce_last_ts, windowed.WINDOW_REDUCE_LAST_TS_SQL),
    (windowed.window_collect_rows, windowed.WINDOW_COLLECT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reading_jobs_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("job,sql", CASES[:6] + [(topn.topn_levels_per_window,
                                                  topn.TOPN_LEVELS_PER_WINDOW_SQL)],
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_on_odd_tables(spark, job, sql):
    from tests.helpers import odd_dir
    assert_same(job(spark, odd_dir()), duck(odd_dir()), sql)


def test_string_hash_values(spark, data_dir):
    got = dict(rows_of_spark(sql_jobs.string_hash_udf(spark, data_dir)))

    def jvm(s):
        h = 0
        for u in s.encode("utf-16-be").hex():
            pass
        units = [int.from_bytes(s.encode("utf-16-be")[i:i + 2], "big")
                 for i in range(0, len(s.encode("utf-16-be")), 2)]
        for u in units:
            h = (31 * h + u) & 0xFFFFFFFF
        return h - (1 << 32) if h >= 1 << 31 else h

    assert got["s1"] == 3614 and got["s2"] == 3615
    assert all(v == jvm(k) for k, v in got.items())
    assert spark.sql("SELECT jvm_hash(''), jvm_hash('\U0001F600a')").first() == (0, jvm("\U0001F600a"))


def test_weighted_avg_sql_function_agrees(spark):
    from tidewater.functions.sql import register_weighted_avg
    register_weighted_avg(spark)
    df = spark.createDataFrame([("zs", 80, 3), ("zs", 90, 4), ("zs", 95, 4), ("ls", 75, 4),
                                ("ls", None, 4), ("z", 5, 0)], "crew string, score int, weight int")
    got = dict(spark.sql("SELECT crew, weighted_avg(score, weight) FROM {t} GROUP BY crew",
                         t=df).collect())
    assert abs(got["zs"] - 980 / 11) < 1e-9 and got["ls"] == 75.0 and got["z"] is None


def test_sql_and_fluent_forms_agree(spark, data_dir):
    from tidewater.plans._common import distinct_readings
    r = distinct_readings(spark, data_dir, ["seq", "id", "vc"])
    assert rows_of_spark(sql_jobs.filter_group_sum_sql(spark, r)) == \
        rows_of_spark(sql_jobs.filter_group_sum_fluent(r))


def test_side_alert_outputs(spark, data_dir):
    main, warnings = readings.threshold_side_alerts_outputs(spark, data_dir)
    con = duck(data_dir)
    assert_same(main, con, readings.THRESHOLD_SIDE_ALERTS_SQL)
    assert_same(warnings, con, f"SELECT * FROM ({readings.THRESHOLD_SIDE_ALERTS_SQL}) WHERE alert IS NOT NULL")
