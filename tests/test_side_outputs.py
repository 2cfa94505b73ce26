"""Jobs with several outputs: every output as it was stored."""

from tests.helpers import assert_same, duck
from tidewater.plans import joins, lateness
from tidewater.session import scratch_path


def test_dropped_readings_are_counted(spark, data_dir):
    stored = lateness.store_watermark_windows(spark, data_dir, scratch_path(spark, "test-windows"))
    _, dropped = lateness.watermark_windows(spark, data_dir, lateness.DELAY)
    assert stored.selectExpr("sum(dropped)").first()[0] == dropped.first()[0] > 0
    assert_same(stored.where("n > 0").drop("dropped"), duck(data_dir), lateness.WATERMARK_WINDOWS_BOUNDED_SQL)


def test_readings_are_late_or_in_a_window(spark, data_dir):
    windows, late = lateness.store_late_output(spark, data_dir, scratch_path(spark, "test-late"))
    assert_same(late, duck(data_dir), lateness.WINDOW_LATE_OUTPUT_SQL)
    kept = duck(data_dir).sql("SELECT count(DISTINCT seq) FROM sensor_readings "
                              "WHERE id IS NOT NULL AND vc IS NOT NULL").fetchall()[0][0]
    assert windows.selectExpr("sum(n)").first()[0] + late.count() == kept


def test_late_rows_of_both_sides(spark, data_dir):
    pairs, level, flow = joins.interval_join_with_late_outputs(spark, data_dir, scratch_path(spark, "test-join"))
    assert_same(pairs, duck(data_dir), joins.INTERVAL_JOIN_WITH_LATE_SQL)
    marked = joins.late_marked_sides(spark, data_dir).where("late AND id IS NOT NULL")
    assert level.count() == marked.where("side = 'left'").count() > 0
    assert flow.count() == marked.where("side = 'right'").count() > 0
