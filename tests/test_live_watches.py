"""Live watches: the same alerts however the input is cut, over restarts and from small examples."""

import os

import pytest

from tests.helpers import assert_same, duck
from tests.test_streaming import _chunks
from tidewater.plans import running
from tidewater.session import scratch_path
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import followups, silence, thresholds
from tidewater.streaming.runner import stream_path


def in_turns(spark, tmp_path, job, turns, **options):
    """Runs ``job`` once for each turn, a dict of tables to the files that have come by then."""
    out = scratch_path(spark, "live")
    for number, turn in enumerate(turns):
        for table, files in turn.items():
            (tmp_path / table).mkdir(exist_ok=True)
            for file in files:
                os.link(file, tmp_path / table / os.path.basename(file))
        streams = [stream_path(spark, str(tmp_path / t), SCHEMAS[t], max_files_per_trigger=1) for t in turns[0]]
        result = job(spark, *streams, out, ended=number == len(turns) - 1, **options)
    return result


def files_of(data_dir, tmp_path, table, parts=4, order="seq"):
    return _chunks(f"{data_dir}/{table}.parquet", tmp_path / f"all-{table}", parts, order)


def write_rows(spark, tmp_path, table, parts):
    """One file for each list of made-up rows."""
    paths = []
    for number, rows in enumerate(parts):
        path = tmp_path / f"{table}-{number}.parquet"
        frame = spark.createDataFrame(rows, SCHEMAS[table]).toPandas()
        frame.to_parquet(path, coerce_timestamps="us", index=False)
        paths.append(str(path))
    return paths


def test_silent_sensors_over_restarts(spark, tmp_path, data_dir):
    files = files_of(data_dir, tmp_path, "sensor_readings")
    alerts = in_turns(spark, tmp_path, silence.silent_sensors,
                      [{"sensor_readings": files[:2]}, {"sensor_readings": files[2:]}])
    assert_same(alerts, duck(data_dir), silence.SILENT_SENSOR_WATCH_SQL)


@pytest.mark.parametrize("cuts", [(4,), (1, 3), (1, 1, 1, 1)])
def test_a_timer_is_replaced_or_runs_out(spark, tmp_path, cuts):
    rows = [(1, "a", 0), (2, "b", 8), (3, "b", 9), (4, "a", 10)]
    rows = [(seq, name, ts, 1, None) for seq, name, ts in rows]
    parts = [rows[sum(cuts[:i]):sum(cuts[:i + 1])] for i in range(len(cuts))]
    turns = [{"sensor_readings": [f]} for f in write_rows(spark, tmp_path, "sensor_readings", parts)]
    found = in_turns(spark, tmp_path, silence.silent_sensors, turns).collect()
    assert sorted(map(tuple, found), key=str) == [("a", 0, 3), ("a", 10, None), ("b", 9, None)]


@pytest.mark.parametrize("ahead", ["sensor_readings", "level_thresholds"])
def test_threshold_alerts_whichever_stream_is_ahead(spark, tmp_path, data_dir, ahead):
    files = {t: files_of(data_dir, tmp_path, t, 3) for t in ("sensor_readings", "level_thresholds")}
    turns = [{t: f if t == ahead else f[:1] for t, f in files.items()},
             {t: [] if t == ahead else f[1:] for t, f in files.items()}]
    alerts = in_turns(spark, tmp_path, thresholds.threshold_alerts, turns)
    assert_same(alerts, duck(data_dir), running.DYNAMIC_THRESHOLD_ALERTS_SQL)


def test_an_update_holds_for_later_readings_only(spark, tmp_path):
    readings = write_rows(spark, tmp_path, "sensor_readings", [[(1, "a", 0, 5, None)], [(3, "a", 1, 10, None),
                                                                                     (4, None, 1, 11, None)]])
    updates = write_rows(spark, tmp_path, "level_thresholds", [[(2, 10, None, None)]])
    turns = [{"sensor_readings": readings, "level_thresholds": []}, {"sensor_readings": [], "level_thresholds": updates}]
    found = in_turns(spark, tmp_path, thresholds.threshold_alerts, turns).collect()
    assert sorted(map(tuple, found)) == [(1, "a", 5, 0), (4, None, 11, 10)]


def test_followups_fire_without_new_input_and_over_a_restart(spark, tmp_path):
    parts = [[(1, "a", 0, 5, None), (1, "a", 0, 5, None), (2, None, 0, 5, None)], [(3, "b", 1, 1, None)]]
    files = write_rows(spark, tmp_path, "sensor_readings", parts)
    found = in_turns(spark, tmp_path, followups.follow_up, [{"sensor_readings": [f]} for f in files], wait_seconds=3)
    rows = sorted(found.collect())
    assert [(r.seq, r.id) for r in rows] == [(1, "a"), (3, "b")]
    assert all((r.due_at - r.taken_at).total_seconds() == 3 and r.fired_at >= r.due_at for r in rows)
