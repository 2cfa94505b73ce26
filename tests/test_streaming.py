import os

import pytest

from tests.helpers import assert_same, duck, rows_of_spark, rows_of_sql
from tidewater.plans import feed, readings
from tidewater.session import scratch_path
from tidewater.streaming import jobs
from tidewater.streaming.runner import stream_path
from tidewater.sources.tables import FEED_SCHEMA, READINGS_SCHEMA, TEXT_LINES_SCHEMA, TOPIC_LOG_SCHEMA
from tidewater.sources.topics import committed_records


def _chunks(src, folder, parts, sort_by):
    """Copy a table into ``parts`` files in arrival order (for restart tests)."""
    import pyarrow.parquet as pq
    table = pq.read_table(src).sort_by(sort_by)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        p = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), p)
        paths.append(p)
    return paths


def test_consume_feed_topic_keeps_every_record(spark, data_dir):
    df = jobs.consume_feed_topic(spark, data_dir)
    assert_same(df, duck(data_dir),
                'SELECT "offset", "partition", decode(key) AS key_text, value, ingest_time FROM sensor_feed')


def test_committed_only_skips_aborted_and_open_transactions(spark, data_dir):
    assert_same(jobs.consume_committed_only(spark, data_dir), duck(data_dir), jobs.CONSUME_COMMITTED_ONLY_SQL)


def test_transactions_of_a_small_log(spark):
    """Interleaved writers and partitions, a record outside transactions, an open end."""
    log = [(1, 0, 7, True, "record"), (2, 0, 8, True, "record"), (3, 1, 7, True, "record"), (4, 0, 9, False, "record"),
           (5, 0, 7, True, "abort"), (6, 0, 8, True, "commit"), (7, 0, 7, True, "record"), (8, 1, 7, True, "abort"),
           (9, 0, 7, True, "commit"), (10, 0, 8, True, "record")]
    rows = spark.createDataFrame([(*r, None, "line", None) for r in log], TOPIC_LOG_SCHEMA)
    assert sorted(r.offset for r in committed_records(rows).collect()) == [2, 4, 7]
    # writer 9 opens a transaction early: its partition is read only up to there
    early = spark.createDataFrame([(3, 0, 9, True, "record", None, "line", None)], TOPIC_LOG_SCHEMA)
    assert [r.offset for r in committed_records(rows.where("offset <> 3").union(early)).collect()] == [2]
    assert committed_records(rows.where("false")).count() == 0


def test_dedup_and_sql_streams(spark, data_dir):
    con = duck(data_dir)
    assert_same(jobs.dedup_readings_stream(spark, data_dir), con,
                "SELECT DISTINCT * FROM sensor_readings")
    assert_same(jobs.stream_sql_append(spark, data_dir), con,
                "SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts > 2")


TOTALS_SQL = """SELECT id, count(*) AS n, sum(vc)::BIGINT AS total, max(seq) AS last_seq
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id"""


def test_upsert_totals_across_restarts(spark, data_dir, tmp_path):
    src = tmp_path / "in"
    _chunks(f"{data_dir}/sensor_readings.parquet", src, 4, "seq")
    out = scratch_path(spark, "test-upsert")
    for files in (1, None):
        stream = stream_path(spark, str(src), READINGS_SCHEMA, max_files_per_trigger=files)
        result = jobs.upsert_totals(spark, stream, f"{out}/t", f"{out}/c")
    assert_same(result, duck(data_dir), TOTALS_SQL)
    assert_same(jobs.upsert_level_totals(spark, data_dir), duck(data_dir), TOTALS_SQL)


def test_resumable_word_count_restart(spark, data_dir, tmp_path):
    src = tmp_path / "lines"
    paths = _chunks(f"{data_dir}/text_lines.parquet", tmp_path / "all", 5, "line_id")
    os.makedirs(src)
    out = scratch_path(spark, "test-words")
    from tidewater.plans import words
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, src / os.path.basename(p))
        result = jobs.resumable_word_count(spark, str(src), f"{out}/t", f"{out}/c", 1)
    # a rerun with nothing new changes nothing
    result = jobs.resumable_word_count(spark, str(src), f"{out}/t", f"{out}/c", 1)
    assert_same(result, duck(data_dir), words.WORD_COUNT_BATCH_SQL)


def test_relay_exactly_once_across_restarts(spark, data_dir, tmp_path):
    src = tmp_path / "topic"
    _chunks(f"{data_dir}/sensor_feed.parquet", src, 3, "offset")
    out = scratch_path(spark, "test-relay")
    for files in (1, 1, None):
        result = jobs.relay(spark, stream_path(spark, str(src), FEED_SCHEMA, files), out)
    assert_same(result, duck(data_dir),
                'SELECT DISTINCT "offset", "partition", key, encode(value) FROM sensor_feed')


def test_bucketed_file_sink(spark, data_dir):
    df = jobs.bucketed_file_sink(spark, data_dir)
    assert_same(df, duck(data_dir), """SELECT DISTINCT "offset", strftime(ingest_time, '%Y-%m-%d--%H'),
                value FROM sensor_feed""")


def test_stream_ingest_matches_batch(spark, data_dir):
    good, bad = jobs.ingest_stream(spark, jobs.stream_table(spark, data_dir, "sensor_feed"),
                                   scratch_path(spark, "test-ingest"))
    con = duck(data_dir)
    assert_same(good, con, feed.INGEST_SENSOR_FEED_SQL)
    total = con.execute('SELECT count(DISTINCT "offset") FROM sensor_feed').fetchone()[0]
    assert good.count() + bad.count() == total
    assert bad.where("reason IS NULL").count() == 0


def test_stateful_streams_equal_batch_over_restarts(spark, data_dir, tmp_path):
    from tidewater.plans import lateness, running
    src = tmp_path / "readings"
    _chunks(f"{data_dir}/sensor_readings.parquet", src, 4, "seq")
    out = scratch_path(spark, "test-jump")
    for files in (1, None):
        alerts = jobs.jump_alerts_live(spark, stream_path(spark, str(src), READINGS_SCHEMA, files), out)
    assert rows_of_spark(alerts) == rows_of_spark(running.jump_alerts(spark, data_dir))

    out = scratch_path(spark, "test-topn")
    for files, flush in ((1, False), (None, True)):
        ranks = jobs.streaming_topn(spark, stream_path(spark, str(src), READINGS_SCHEMA, files),
                                    out, flush)
    assert rows_of_spark(ranks) == rows_of_spark(lateness.watermarked_topn_levels(spark, data_dir))

    feed_src = tmp_path / "feed"
    _chunks(f"{data_dir}/sensor_feed.parquet", feed_src, 3, "offset")
    out = scratch_path(spark, "test-shard")
    for files in (1, None):
        counts = jobs.shard_counts(spark, stream_path(spark, str(feed_src), FEED_SCHEMA, files), out)
    assert_same(counts, duck(data_dir), running.SHARD_RUNNING_COUNT_SQL)


def test_changelog_stream_equals_batch(spark, data_dir, tmp_path):
    from tidewater.plans import running
    src = tmp_path / "readings"
    _chunks(f"{data_dir}/sensor_readings.parquet", src, 3, "seq")
    out = scratch_path(spark, "test-changelog")
    for files in (1, None):
        log = jobs.sum_changelog_live(spark, stream_path(spark, str(src), READINGS_SCHEMA, files), out)
    assert rows_of_spark(log) == rows_of_spark(running.sum_changelog(spark, data_dir))


def test_count_window_streams_equal_batch(spark, data_dir, tmp_path):
    from tidewater.plans import windowed
    from tidewater.streaming.stateful import count_windows_stream
    from tidewater.streaming.runner import run_available
    src = tmp_path / "readings"
    _chunks(f"{data_dir}/sensor_readings.parquet", src, 3, "seq")
    for slide, job in ((None, windowed.count_window_tumbling), (2, windowed.count_window_sliding)):
        out = scratch_path(spark, "test-count-windows")
        for files in (1, None):
            stream = stream_path(spark, str(src), READINGS_SCHEMA, files)
            writer = (count_windows_stream(stream, 5, slide).writeStream.outputMode("append")
                      .format("parquet").option("path", f"{out}/data"))
            run_available(writer, f"{out}/c")
        got = spark.read.parquet(f"{out}/data")
        want = job(spark, data_dir)
        assert rows_of_spark(got.select(*want.columns)) == rows_of_spark(want)


def test_ttl_stream_equals_batch(spark, data_dir, tmp_path):
    from tidewater.plans import running
    from tidewater.streaming.stateful import ttl_last_high_stream
    from tidewater.streaming.runner import run_available
    src = tmp_path / "readings"
    _chunks(f"{data_dir}/sensor_readings.parquet", src, 3, "seq")
    out = scratch_path(spark, "test-ttl")
    for files in (1, None):
        stream = stream_path(spark, str(src), READINGS_SCHEMA, files)
        writer = (ttl_last_high_stream(stream).writeStream.outputMode("append")
                  .format("parquet").option("path", f"{out}/data"))
        run_available(writer, f"{out}/c")
    got = spark.read.parquet(f"{out}/data")
    assert rows_of_spark(got) == rows_of_spark(running.ttl_last_high_level(spark, data_dir))


def test_watermark_windows_stream_equals_batch(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F
    from tidewater.plans import lateness
    src = tmp_path / "readings"
    _chunks(f"{data_dir}/sensor_readings.parquet", src, 4, "seq")
    out = scratch_path(spark, "test-watermark-stream")
    for files, flush in ((1, False), (None, True)):
        windows, dropped = jobs.watermark_windows_stream(
            spark, stream_path(spark, str(src), READINGS_SCHEMA, files), out, 3, flush)
    batch, batch_dropped = lateness.watermark_windows(spark, data_dir, 3)
    assert rows_of_spark(windows) == rows_of_spark(batch)
    assert dropped == batch_dropped.first()["dropped"]
