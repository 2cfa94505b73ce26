"""Live results over several micro-batches and a restart equal those of the stored tables."""

import os

import pytest

from tests.helpers import assert_same, duck
from tests.test_streaming import _chunks
from tidewater.plans import joins, running
from tidewater.session import scratch_path
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import jobs
from tidewater.streaming.runner import stream_path
from tidewater.streaming.tables import path_exists


def arrive(tmp_path, data_dir, table, order, newest_first=False):
    """Two lists of files to be moved into a stream's folder one after the other."""
    paths = _chunks(f"{data_dir}/{table}.parquet", tmp_path / f"all-{table}", 3, order)
    (tmp_path / table).mkdir()
    return (paths[1:], paths[:1]) if newest_first else (paths[:1], paths[1:])


def run(spark, tmp_path, data_dir, job, tables, newest_first=()):
    out = scratch_path(spark, "live")
    parts = {t: arrive(tmp_path, data_dir, t, order, t in newest_first) for t, order in tables.items()}
    for turn in (0, 1):
        for table, part in parts.items():
            for path in part[turn]:
                os.rename(path, tmp_path / table / os.path.basename(path))
        streams = [stream_path(spark, str(tmp_path / t), SCHEMAS[t], max_files_per_trigger=1) for t in tables]
        result = job(spark, *streams, out)
    return result


@pytest.mark.parametrize("job, sql", [
    (jobs.level_histogram_live, running.RUNNING_LEVEL_HISTOGRAM_SQL),
    (jobs.top3_levels_live, running.RUNNING_TOP3_LEVELS_SQL)])
def test_running_results(spark, tmp_path, data_dir, job, sql):
    assert_same(run(spark, tmp_path, data_dir, job, {"sensor_readings": "seq"}), duck(data_dir), sql)


@pytest.mark.parametrize("job, other, order, sql", [
    (jobs.interval_join_live, "flow_readings", "seq", joins.INTERVAL_JOIN_FLOW_SQL),
    (jobs.window_join_live, "flow_readings", "seq", joins.WINDOW_JOIN_FLOW_SQL),
    (jobs.registry_join_live, "sensor_registry", "reg_id", joins.JOIN_REGISTRY_FULL_SQL)])
def test_joins_whichever_side_comes_first(spark, tmp_path, data_dir, job, other, order, sql):
    result = run(spark, tmp_path, data_dir, job, {"sensor_readings": "seq", other: order}, newest_first=(other,))
    assert_same(result, duck(data_dir), sql)


def test_joins_keep_their_rows_in_a_table(spark, tmp_path):
    """Made-up readings: a copy, a late one and one without a sensor, each in a micro-batch of its own."""
    for table, rows in (("sensor_readings", ["(2, 's1', 100, 5)", "(2, 's1', 100, 5)", "(6, 's1', 3, 7)", "(8, NULL, 3, 7)"]),
                        ("flow_readings", ["(1, 's1', 102, 1)", "(3, 's1', 103, 2)", "(5, 's1', 4, 3)"])):
        value = SCHEMAS[table].split(", ")[3].split()[0]
        for row in rows:
            (spark.sql(f"SELECT * FROM VALUES {row} AS t(seq, id, ts, {value})")
             .selectExpr("bigint(seq)", "string(id)", "bigint(ts)", f"int({value})", "timestamp'2024-05-01' AS arrival_time")
             .coalesce(1).write.mode("append").parquet(str(tmp_path / table)))
    out = scratch_path(spark, "kept-rows")
    streams = [stream_path(spark, str(tmp_path / t), SCHEMAS[t], max_files_per_trigger=1)
               for t in ("sensor_readings", "flow_readings")]
    pairs = jobs.interval_join_live(spark, *streams, out)
    assert sorted((r.level_seq, r.flow_seq) for r in pairs.collect()) == [(2, 1), (6, 5)]
    assert path_exists(spark, f"{out}/rows") and not path_exists(spark, f"{out}/checkpoint/state")


def test_flow_by_level(spark, data_dir):
    assert_same(joins.flow_by_level(spark, data_dir), duck(data_dir), joins.FLOW_BY_LEVEL_SQL)


def test_late_records_are_counted_when_they_come(spark, tmp_path, data_dir):
    counts = run(spark, tmp_path, data_dir, jobs.shard_counts, {"sensor_feed": "offset"}, newest_first=("sensor_feed",))
    got = sorted((r.partition, r.n) for r in counts.collect())
    sizes = duck(data_dir).sql('SELECT "partition", count(DISTINCT "offset") FROM sensor_feed GROUP BY 1').fetchall()
    assert got == sorted((p, n) for p, size in sizes for n in range(1, size + 1))
