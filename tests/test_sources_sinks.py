import os

from pyspark.sql import functions as F

from tidewater.session import scratch_path
from tidewater.sources import files, generators
from tidewater.streaming import windows as stream_windows
from tidewater.streaming.runner import run_available, stream_path
from tidewater.sources.tables import READINGS_SCHEMA


def test_read_lines_and_stream_lines(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    # an empty line counts, the end of the last line may be missing
    (folder / "morning.txt").write_text("weir 7: gate jammed\n\n  ebb until noon", encoding="utf-8")
    (folder / "evening.txt").write_text("höchster Stand um 21:40\n", encoding="utf-8")
    lines = files.read_lines(spark, str(folder))
    assert sorted(r.value for r in lines.collect()) == [
        "", "  ebb until noon", "höchster Stand um 21:40", "weir 7: gate jammed"]
    out = scratch_path(spark, "test-lines")
    writer = files.stream_lines(spark, str(folder)).writeStream.format("parquet").option(
        "path", f"{out}/data")
    run_available(writer, f"{out}/c")
    assert spark.read.parquet(f"{out}/data").count() == 4


def test_generators_are_repeatable(spark):
    a = generators.generated_readings(spark, 1000, seed=3).collect()
    b = generators.generated_readings(spark, 1000, seed=3).collect()
    assert a == b
    assert all(1 <= r.id <= 10 and 1 <= r.vc <= 100 for r in a)
    assert [r.value for r in generators.numbered_lines(spark, "Number", 3).collect()] == \
        ["Number0", "Number1", "Number2"]


def test_native_stream_windows_close_after_watermark(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    src = tmp_path / "r"
    src.mkdir()
    # one sensor with times 1, 2, 11, 12, 12, 13 (seconds), delivered in two files
    def put(name, ts):
        pq.write_table(pa.table({"seq": pa.array(range(len(ts)), pa.int64()),
                                 "id": ["s1"] * len(ts), "ts": pa.array(ts, pa.int64()),
                                 "vc": pa.array([1] * len(ts), pa.int32()),
                                 "arrival_time": pa.array([0] * len(ts), pa.timestamp("us", "UTC"))}),
                       src / name)
    put("a.parquet", [1, 2, 11, 12, 12])
    put("b.parquet", [13])
    out = scratch_path(spark, "test-native-windows")
    stream = stream_path(spark, str(src), READINGS_SCHEMA, max_files_per_trigger=1)
    writer = (stream_windows.window_sums(stream, ["id"], "10 seconds").writeStream
              .outputMode("append").format("parquet").option("path", f"{out}/data"))
    run_available(writer, f"{out}/c")
    got = [(r.window_start, r.n) for r in spark.read.parquet(f"{out}/data").collect()]
    assert got == [(0, 2)]
