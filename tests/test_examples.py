"""Worked examples: small inputs with known results, run through the jobs.

Each test writes a tiny ``sensor_readings`` (or text / feed) table; readings
get ``seq`` 1, 2, ... in the order listed and arrive at their event time
unless given otherwise.
"""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.plans import (joins, lateness, readings, running, sql_jobs, topn, windowed,
                             words)


def write_readings(folder, rows, arrival=None, name="sensor_readings", value="vc", seqs=None):
    n = len(rows)
    arrival = arrival if arrival is not None else [r[1] for r in rows]
    table = pa.table({
        "seq": pa.array(seqs or range(1, n + 1), pa.int64()),
        "id": pa.array([r[0] for r in rows], pa.string()),
        "ts": pa.array([r[1] for r in rows], pa.int64()),
        value: pa.array([r[2] for r in rows], pa.int32()),
        "arrival_time": pa.array([int(a * 1_000_000) for a in arrival], pa.timestamp("us", "UTC")),
    })
    pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


SIMPLE = [("s1", 1, 1), ("s1", 12, 11), ("s1", 11, 10), ("s1", 9, 8), ("s2", 2, 2), ("s3", 3, 3)]


def test_running_max_by_min_max_and_sum(spark, tmp_path):
    d = write_readings(tmp_path, SIMPLE)
    by = running.running_max_by_level(spark, d).orderBy("seq").collect()
    assert [(r.max_ts, r.max_vc) for r in by if r.id == "s1"] == [(1, 1), (12, 11), (12, 11), (12, 11)]
    mm = running.running_min_max_level(spark, d).orderBy("seq").collect()
    assert [(r.first_ts, r.max_vc) for r in mm if r.id == "s1"] == [(1, 1), (1, 11), (1, 11), (1, 11)]
    total = running.running_sum_level(spark, d).orderBy("seq").collect()
    assert [r.total for r in total if r.id == "s1"] == [1, 12, 22, 30]


def test_running_reduce_and_filter(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", 1, 1), ("s1", 11, 11), ("s2", 2, 2), ("s3", 3, 3)])
    got = rows(running.running_reduce_level(spark, d), "id", "first_ts", "sum_vc")
    assert got == [("s1", 1, 1), ("s1", 1, 12), ("s2", 2, 2), ("s3", 3, 3)]
    assert rows(readings.filter_sensor(spark, d), "seq") == [(1,), (2,)]


def test_flat_map_example(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", 1, 4), ("s2", 2, 5), ("s2", 11, 12), ("s3", 3, 6)])
    got = readings.flat_map_conditional(spark, d).orderBy("seq", "pos").collect()
    assert [r.out for r in got] == ["4", "2", "5", "11", "12"]


def test_changelog_and_hash_example(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", 1, 1), ("s1", 2, 2), ("s2", 2, 2), ("s3", 3, 3), ("s3", 4, 4)])
    got = running.sum_changelog(spark, d).orderBy("seq", F_op_order()).collect()
    assert [(r.op, r.id, r.total) for r in got] == [
        ("+I", "s1", 1), ("-U", "s1", 1), ("+U", "s1", 3), ("+I", "s2", 2),
        ("+I", "s3", 3), ("-U", "s3", 3), ("+U", "s3", 7)]
    hashes = dict(rows(sql_jobs.string_hash_udf(spark, d), "id", "h"))
    assert hashes == {"s1": 3614, "s2": 3615, "s3": 3616}
    appended = rows(sql_jobs.sql_view_chain(spark, d), "seq")
    assert appended == []


def F_op_order():
    from pyspark.sql import functions as F
    return F.when(F.col("op") == "-U", 0).otherwise(1)


def test_average_histogram_top3_jump_examples(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", i, v) for i, v in enumerate([1, 2, 1, 4])])
    avg = [r.avg_vc for r in running.running_avg_level(spark, d).orderBy("seq").collect()]
    assert avg == pytest.approx([1, 1.5, 4 / 3, 2])
    hist = running.running_level_histogram(spark, d).groupBy("vc").max("n").collect()
    assert dict((r[0], r[1]) for r in hist) == {1: 2, 2: 1, 4: 1}
    d2 = write_readings(tmp_path, [("s1", i, v) for i, v in enumerate([5, 9, 9, 1, 7])])
    top = [list(r.top3) for r in running.running_top3_levels(spark, d2).orderBy("seq").collect()]
    assert top == [[5], [9, 5], [9, 9, 5], [9, 9, 5], [9, 9, 7]]
    d3 = write_readings(tmp_path, [("s1", i, v) for i, v in enumerate([11, 21, 32, 20])])
    assert [r.vc for r in running.jump_alerts(spark, d3).orderBy("seq").collect()] == [11, 32, 20]


def test_ttl_example(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", i, v) for i, v in enumerate([20, 1, 1, 1])],
                       arrival=[0, 4, 8, 13])
    assert [r.held for r in running.ttl_last_high_level(spark, d).orderBy("seq").collect()] == \
        [None, 20, 20, None]


def test_count_windows_example(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", i, i) for i in range(1, 8)])
    tumbling = windowed.count_window_tumbling(spark, d).collect()
    assert [(r.n, r.sum_vc) for r in tumbling] == [(5, 15)]
    sliding = windowed.count_window_sliding(spark, d).orderBy("last_seq").collect()
    assert [(r.n, r.sum_vc) for r in sliding] == [(2, 3), (4, 10), (5, 20)]


def test_session_examples(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", 0, 1), ("s1", 5, 1), ("s1", 11, 1)])
    got = rows(windowed.session_windows(spark, d), "session_start", "session_end", "n")
    assert got == [(0, 10, 2), (11, 16, 1)]
    d2 = write_readings(tmp_path, [("s1", 0, 20), ("s1", 2, 1), ("s1", 10, 1), ("s1", 40, 2)])
    got = rows(windowed.dynamic_gap_sessions(spark, d2), "session_start", "session_end", "n")
    assert got == [(0, 20, 3), (40, 42, 1)]


def test_time_window_examples(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", 5, 1), ("s1", 3, 2)])
    assert rows(windowed.window_reduce_last_ts(spark, d), "last_ts", "sum_vc") == [(3, 3)]
    d2 = write_readings(tmp_path, [("s1", t, 1) for t in (-3, 0, 9, 10)])
    assert rows(windowed.tumbling_window_stats(spark, d2), "window_start", "n") == \
        [(-10, 1), (0, 2), (10, 1)]


def test_watermark_examples(spark, tmp_path):
    # the window [0, 10) fires when 13 arrives, holding the first two readings
    d = write_readings(tmp_path, [("s1", t, v) for t, v in
                                  [(1, 1), (2, 2), (11, 1), (12, 12), (12, 12), (13, 13)]])
    got = rows(lateness.watermark_windows_bounded(spark, d), "window_start", "n")
    assert got[0] == (0, 2)
    # allowed lateness: [0,10) fires with {1, 2}, is revised to {1, 2, 3}; 4 is closed out
    d2 = write_readings(tmp_path, [("s1", t, 1) for t in (1, 12, 2, 13, 3, 15, 4)])
    versions = rows(lateness.window_allowed_lateness(spark, d2).where("window_start = 0"),
                    "version", "n")
    assert versions == [(0, 2), (1, 3)]
    assert [r.ts for r in lateness.window_late_output(spark, d2).collect()] == [4]


def test_threshold_example(spark, tmp_path):
    # arrival order: vc 5, threshold update 10, vc 10, vc 11
    d = write_readings(tmp_path, [("s1", 1, 5), ("s1", 3, 10), ("s1", 4, 11)], seqs=[1, 3, 4])
    t = pa.table({"seq": pa.array([2], pa.int64()), "threshold": pa.array([10], pa.int32()),
                  "source": ["console"], "arrival_time": pa.array([0], pa.timestamp("us", "UTC"))})
    pq.write_table(t, tmp_path / "level_thresholds.parquet")
    got = rows(running.dynamic_threshold_alerts(spark, d), "vc", "threshold")
    assert got == [(5, 0), (11, 10)]


@pytest.mark.parametrize("levels, top", [
    ([41, 2, 250, 17], [(1, 250), (2, 41)]),  # in any order
    ([19, 4, 19], [(1, 19), (2, 19)]),  # a level counts as often as it is read
    ([-1, 33, 0], [(1, 33)]),  # only levels above 0 take part
    ([0, -5], [])])
def test_two_largest_levels(spark, tmp_path, levels, top):
    d = write_readings(tmp_path, [("s1", i, v) for i, v in enumerate(levels)])
    assert rows(sql_jobs.top2_table_agg(spark, d), "rank", "value") == top


def test_words_of_untidy_lines(spark, tmp_path):
    # inner and leading spaces make empty words, trailing ones none; case, accents and punctuation stay
    lines = [" Flut, Flut", "crue  à l'aube  ", "Flut", "   ", ""]
    t = pa.table({"line_id": pa.array(range(len(lines)), pa.int64()), "file": ["f"] * len(lines),
                  "line_no": pa.array(range(1, len(lines) + 1), pa.int32()), "value": lines})
    pq.write_table(t, tmp_path / "text_lines.parquet")
    d = str(tmp_path)
    counts = dict(rows(words.word_count_batch(spark, d), "word", "n"))
    assert counts == {"": 3, "Flut,": 1, "Flut": 2, "crue": 1, "à": 1, "l'aube": 1}
    lateral = rows(words.split_lateral_words(spark, d), "line_id", "pos", "word", "len")
    assert lateral == [(0, 1, "", 0), (0, 2, "Flut,", 5), (0, 3, "Flut", 4), (1, 1, "crue", 4), (1, 2, "", 0),
                       (1, 3, "à", 1), (1, 4, "l'aube", 6), (2, 1, "Flut", 4), (4, 1, "", 0)]
    left = words.split_left_lateral_words(spark, d)
    assert left.count() == len(lateral) + 1 and rows(left.where("pos IS NULL"), "line_id", "new_length") == [(3, None)]
    running_counts = words.word_count_running(spark, d).where("word = 'Flut'").orderBy("line_id")
    assert [r.n for r in running_counts.collect()] == [1, 2]


def test_pairs_of_levels_and_flows(spark, tmp_path):
    # times 4 and 5 are near but in different 5-second windows; 20 and 23 the other way round
    write_readings(tmp_path, [("p", 4, 1), ("q", 20, 1), ("r", 50, 1)])
    write_readings(tmp_path, [("p", 5, 1), ("q", 23, 1), ("q", 22, 1), ("s", 50, 1)], name="flow_readings", value="n")
    d = str(tmp_path)
    assert rows(joins.window_join_flow(spark, d), "id", "level_ts", "flow_ts") == [("q", 20, 22), ("q", 20, 23)]
    assert rows(joins.interval_join_flow(spark, d), "id", "level_ts", "flow_ts") == [("p", 4, 5), ("q", 20, 22)]


def test_topn_example(spark, tmp_path):
    d = write_readings(tmp_path, [("s1", t, v) for t, v in [(1, 1), (2, 1), (3, 2), (4, 3), (6, 3)]])
    got = rows(topn.topn_levels_per_window(spark, d), "window_end", "vc", "n")
    assert got == [(5, 1, 2), (5, 2, 1), (10, 1, 2), (10, 3, 2), (15, 3, 1)]
