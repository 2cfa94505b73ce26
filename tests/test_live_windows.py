"""Live windows, sessions and joins equal their batch forms however the input is cut."""

import pytest

from tests.helpers import assert_same, duck, rows_of_spark
from tests.test_live_watches import files_of, in_turns, write_rows
from tidewater.plans import joins, lateness, windowed
from tidewater.streaming import corrections, feed_windows, late_join, sessions


def test_corrections_over_restarts(spark, tmp_path, data_dir):
    files = files_of(data_dir, tmp_path, "sensor_readings", 3)
    windows, late = in_turns(spark, tmp_path, corrections.corrected_windows,
                             [{"sensor_readings": files[:1]}, {"sensor_readings": files[1:]}])
    assert_same(windows, duck(data_dir), lateness.WINDOW_ALLOWED_LATENESS_SQL)
    assert_same(late, duck(data_dir), lateness.WINDOW_LATE_OUTPUT_SQL)


@pytest.mark.parametrize("cut", [3, 5])
def test_a_window_is_published_then_corrected(spark, tmp_path, cut):
    rows = [(i, "a", ts, ts, None) for i, ts in enumerate([1, 12, 2, 13, 3, 15, 4])]
    files = write_rows(spark, tmp_path, "sensor_readings", [rows[:cut], rows[cut:]])
    windows, late = in_turns(spark, tmp_path, corrections.corrected_windows, [{"sensor_readings": [f]} for f in files])
    assert rows_of_spark(windows) == [("a", 0, 0, 2, 3), ("a", 0, 1, 3, 6), ("a", 10, 0, 3, 40)]
    assert [r.ts for r in late.collect()] == [4]


def test_sessions_with_files_out_of_order(spark, tmp_path, data_dir):
    files = files_of(data_dir, tmp_path, "sensor_readings", 3)
    found = in_turns(spark, tmp_path, sessions.live_sessions,
                     [{"sensor_readings": files[2:]}, {"sensor_readings": files[:2]}])
    assert_same(found, duck(data_dir), windowed.DYNAMIC_GAP_SESSIONS_SQL)


def test_a_late_reading_joins_two_sessions(spark, tmp_path):
    parts = [[(1, "a", 0, 5, None), (2, "a", 20, 5, None), (3, "b", 0, 0, None)], [(4, "a", 4, 16, None)]]
    files = write_rows(spark, tmp_path, "sensor_readings", parts)
    found = in_turns(spark, tmp_path, sessions.live_sessions, [{"sensor_readings": [f]} for f in files])
    assert rows_of_spark(found) == [("a", 0, 25, 3, 26)]


@pytest.mark.parametrize("ahead", ["sensor_readings", "flow_readings"])
def test_join_with_late_rows_whichever_stream_is_ahead(spark, tmp_path, data_dir, ahead):
    files = {t: files_of(data_dir, tmp_path, t, 2) for t in ("sensor_readings", "flow_readings")}
    turns = [{t: f if t == ahead else f[:1] for t, f in files.items()},
             {t: [] if t == ahead else f[1:] for t, f in files.items()}]
    pairs, *late = in_turns(spark, tmp_path, late_join.interval_join_late, turns)
    assert_same(pairs, duck(data_dir), joins.INTERVAL_JOIN_WITH_LATE_SQL)
    _, *stored = joins.interval_join_with_late_outputs(spark, data_dir, str(tmp_path / "stored"))
    for live, batch in zip(late, stored):
        assert rows_of_spark(live) == rows_of_spark(batch.select(*live.columns))


def plain_feed_windows(readings, size=10, idle=5_000_000):
    """Each reading in turn; ``readings`` are (partition, id, ts, vc, arrival in microseconds)."""
    clocks, event, found = {}, None, {}
    for partition, name, ts, vc, at in readings:
        if clocks:
            heard = [t for t, a in clocks.values() if at - a < idle]
            low = min(heard) if heard else max(t for t, _ in clocks.values())
            event = low if event is None else max(event, low)
        window = found.setdefault((name, ts // size * size), [0, 0, 0])
        if event is not None and event >= ts // size * size + size:
            window[2] += 1
        else:
            window[0] += 1
            window[1] += vc
        clocks[partition] = (max(ts, clocks.get(partition, (ts,))[0]), at)
    return sorted((*k, *v) for k, v in found.items())


def test_silent_partitions_hold_back_no_windows(spark, tmp_path, data_dir):
    from tidewater.plans.feed import INGEST_SENSOR_FEED_SQL
    files = files_of(data_dir, tmp_path, "sensor_feed", 3, "offset")
    found = in_turns(spark, tmp_path, feed_windows.feed_windows,
                     [{"sensor_feed": files[:1]}, {"sensor_feed": files[1:]}])
    readings = duck(data_dir).execute(
        f'SELECT "partition", id, ts, vc, epoch_us(ingest_time) FROM ({INGEST_SENSOR_FEED_SQL}) ORDER BY "offset"')
    want = plain_feed_windows(readings.fetchall())
    assert sorted(tuple(r) for r in found.collect()) == want and sum(w[4] for w in want) > 0
