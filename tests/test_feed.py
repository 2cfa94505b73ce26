import pytest

from tests.helpers import assert_same, duck, rows_of_spark
from tidewater.plans import feed
from tidewater.sources import feed as parser

CASES = [
    (feed.ingest_sensor_feed, feed.INGEST_SENSOR_FEED_SQL),
    (feed.feed_quality_report, feed.FEED_QUALITY_REPORT_SQL),
    (feed.publish_feed_keyed, feed.PUBLISH_FEED_KEYED_SQL),
    (feed.publish_feed_values, feed.PUBLISH_FEED_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_jobs_match_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_map_with_lifecycle(spark, data_dir):
    df = feed.map_with_lifecycle(spark, data_dir)
    got = rows_of_spark(df.select("offset", "level_plus_one"))
    con = duck(data_dir)
    assert_same(df.select("offset", "level_plus_one"), con, feed.MAP_WITH_LIFECYCLE_SQL)
    assert df.where("task IS NULL").count() == 0 and got


def test_parse_rule_edges(spark):
    lines = ["s1,1,2", "s1,1,2,x", "s1,1", "s1,a,2", "s1, 1,2", "s1,1,2,", "", "   ",
             ",5,6", "s1,+5,-6", "s1,1,2.5", "s1,1,99999999999", "s1;1;2", ",,,"]
    df = spark.createDataFrame([(i, 0, ln) for i, ln in enumerate(lines)],
                               "offset long, partition int, value string")
    parsed = {r.offset: (r.id, r.ts, r.vc, r.reason)
              for r in parser.parse_records(df).collect()}
    ok = {k: v[:3] for k, v in parsed.items() if v[3] is None}
    assert ok == {0: ("s1", 1, 2), 1: ("s1", 1, 2), 5: ("s1", 1, 2), 8: ("", 5, 6),
                  9: ("s1", 5, -6)}
