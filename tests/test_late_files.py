"""Streams whose older files arrive last, one file per micro-batch, with a restart between."""

import os

import pytest

from tests.helpers import assert_same, duck
from tests.test_streaming import TOTALS_SQL, _chunks
from tidewater.session import scratch_path
from tidewater.sources.feed import parse_records
from tidewater.sources.tables import FEED_SCHEMA, READINGS_SCHEMA
from tidewater.streaming import jobs
from tidewater.streaming.runner import stream_path

TABLES = {"sensor_readings": ("seq", READINGS_SCHEMA), "sensor_feed": ("offset", FEED_SCHEMA)}


@pytest.fixture
def deliver(spark, data_dir, tmp_path):
    """Runs a job on the newest file of a table, then again on all files, newest first."""

    def run(table, job):
        order, schema = TABLES[table]
        paths = _chunks(f"{data_dir}/{table}.parquet", tmp_path / "all", 3, order)
        folder = tmp_path / "in"
        folder.mkdir()
        out = scratch_path(spark, "late-files")
        for age, path in enumerate(reversed(paths)):
            os.utime(path, (1_700_000_000 + age * 60,) * 2)
        for part in (paths[-1:], paths[:-1]):
            for path in part:
                os.rename(path, folder / os.path.basename(path))
            result = job(spark, stream_path(spark, str(folder), schema, max_files_per_trigger=1), out)
        return result

    return run


@pytest.mark.parametrize("table, job, sql", [
    ("sensor_readings", jobs.dedup_stream, jobs.DEDUP_READINGS_STREAM_SQL),
    ("sensor_readings", jobs.select_readings, jobs.STREAM_SQL_APPEND_SQL),
    ("sensor_readings", lambda s, stream, out: jobs.upsert_totals(s, stream, f"{out}/t", f"{out}/c"), TOTALS_SQL),
    ("sensor_feed", jobs.relay, jobs.RELAY_FEED_EXACTLY_ONCE_SQL),
    ("sensor_feed", jobs.bucket_stream, jobs.BUCKETED_FILE_SINK_SQL)])
def test_no_record_is_lost_or_repeated(deliver, data_dir, table, job, sql):
    assert_same(deliver(table, job), duck(data_dir), sql)


def test_ingest_keeps_every_offset(spark, deliver, data_dir):
    good, bad = deliver("sensor_feed", jobs.ingest_stream)
    offsets = [r[0] for r in good.select("offset").union(bad.select("offset")).collect()]
    want = duck(data_dir).sql('SELECT DISTINCT "offset" FROM sensor_feed').fetchall()
    assert sorted(offsets) == sorted(r[0] for r in want)


def test_every_reading_reaches_the_ranker(spark, deliver, data_dir, monkeypatch):
    from tidewater.streaming import topn
    seen = []
    monkeypatch.setattr(topn.WindowRanker, "__call__", lambda self, rows, _: seen.append(rows.count()))
    monkeypatch.setattr(topn.WindowRanker, "read", lambda self, spark: None)
    deliver("sensor_readings", lambda s, stream, out: jobs.streaming_topn(s, stream, out, flush=False))
    assert sum(seen) == duck(data_dir).sql("SELECT count(DISTINCT seq) FROM sensor_readings").fetchall()[0][0]


def test_empty_feed(spark, tmp_path):
    spark.createDataFrame([], FEED_SCHEMA).write.parquet(str(tmp_path / "in"))
    feed = lambda: stream_path(spark, str(tmp_path / "in"), FEED_SCHEMA)
    good, bad = jobs.ingest_stream(spark, feed(), scratch_path(spark, "empty"))
    assert good.count() == bad.count() == 0
    assert jobs.bucket_stream(spark, feed(), scratch_path(spark, "empty")).count() == 0


def test_line_end_in_a_number_is_rejected(spark):
    rows = spark.createDataFrame([("s1,1,2",), ("s1,1,2\r",), ("s1,1\n,2",)], "value string")
    assert [r.reason is None for r in parse_records(rows).collect()] == [True, False, False]


def test_store_uri(spark, tmp_path):
    from tidewater.sinks.writers import store_uri
    assert store_uri(spark, str(tmp_path)) == store_uri(spark, f"file:{tmp_path}") == f"file://{tmp_path}"
