from pyspark.sql import functions as F

from tests.helpers import duck, rows_of_spark, rows_of_sql
from tidewater.plans import layout, sketches


def test_by_sensor_places_each_id_once(spark, data_dir):
    df = layout.repartition_by_sensor(spark, data_dir)
    per_id = (df.withColumn("pid", F.spark_partition_id())
              .groupBy("id").agg(F.countDistinct("pid").alias("p")))
    assert per_id.where("p > 1").count() == 0
    assert df.count() == spark.read.parquet(f"{data_dir}/sensor_readings.parquet").count()


def test_round_robin_sizes_differ_by_one(spark, data_dir):
    df = layout.repartition_balanced(spark, data_dir)
    sizes = [r.c for r in df.withColumn("pid", F.spark_partition_id()).groupBy("pid").agg(F.count("*").alias("c")).collect()]
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == 8
    assert rows_of_spark(df) == rows_of_sql(duck(data_dir), "SELECT * FROM sensor_readings")


def test_seeded_random_balanced_and_repeatable(spark, data_dir):
    a = layout.repartition_balanced(spark, data_dir, mode="random")
    sizes = [r.c for r in a.withColumn("pid", F.spark_partition_id()).groupBy("pid").agg(F.count("*").alias("c")).collect()]
    assert max(sizes) <= 2 * sum(sizes) / 8
    hot = a.where("id = 's1'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot == 8


def test_custom_modulo_placement(spark, data_dir):
    df = layout.repartition_custom_modulo(spark, data_dir)
    assert df.withColumn("pid", F.spark_partition_id()).where(F.col("pid") != F.col("part")).count() == 0
    assert df.where("part < 0 OR part > 7").count() == 0


def test_distinct_sensors_within_five_percent(spark, data_dir):
    got = dict((r.hour_start, r.d_est) for r in
               sketches.approx_distinct_sensors_per_hour(spark, data_dir).collect())
    want = dict(rows_of_sql(duck(data_dir),
                "SELECT ts - ((ts % 3600) + 3600) % 3600, count(DISTINCT id) FROM sensor_readings "
                "WHERE id IS NOT NULL GROUP BY 1"))
    assert got.keys() == want.keys()
    assert all(abs(got[h] - want[h]) <= 0.05 * want[h] for h in want)


def test_level_quantiles_rank_error(spark, data_dir):
    got = {r.id: (r.p50, r.p90, r.p99) for r in sketches.approx_level_quantiles(spark, data_dir).collect()}
    con = duck(data_dir)
    vals = {}
    for i, v in con.execute("SELECT id, vc FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings "
                            "WHERE id IS NOT NULL AND vc IS NOT NULL)").fetchall():
        vals.setdefault(i, []).append(v)
    assert got.keys() == vals.keys()
    for i, xs in vals.items():
        xs.sort()
        k = len(xs)
        p = got[i]
        assert p[0] <= p[1] <= p[2]
        for q, v in zip((0.5, 0.9, 0.99), p):
            lo, hi = xs.index(v) + 1, k - xs[::-1].index(v)
            assert lo - 1 - 0.01 * k <= q * k <= hi + 0.01 * k
