"""Live board of every sensor's latest level, fed by the committed lines of a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.stations import with_installation
from tidewater.session import scratch_path
from tidewater.sinks.files import write_table
from tidewater.sources import tables
from tidewater.sources.feed import split_parsed
from tidewater.sources.topics import committed_records, stable_ends
from tidewater.streaming.deliveries import batch_files, read_batches
from tidewater.streaming.jobs import CONSUME_COMMITTED_ONLY_SQL
from tidewater.streaming.runner import run_available, stream_table
from tidewater.streaming.state import State, stored

LEVELS_SCHEMA = "id string, last_ts long, last_offset long, vc int, readings long"
REJECTED_SCHEMA = "offset long, partition int, value string, reason string, ingest_time timestamp"


def latest_levels(rows: DataFrame) -> DataFrame:
    """One row per sensor: its latest level (the larger offset wins ties) and the sum of ``readings``."""
    return (rows.groupBy("id").agg(F.max(F.struct("last_ts", "last_offset", "vc")).alias("_last"),
                                   F.sum("readings").alias("readings"))
            .select("id", "_last.*", "readings"))


def level_board(spark: SparkSession, log: DataFrame, registry: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """``(board, rejected)`` after reading what the topic's transaction ``log`` holds now.

    As a topic does, ``log`` delivers the records of a partition in the order
    of their offsets.  From a partition's first open transaction on, records
    and markers wait in the state until it ends; a micro-batch then adds only
    the sensors that it heard of.  Committed lines that don't parse are kept
    with their offset.  A row that comes behind records already counted ends
    the job, since its transaction can't be told any more.
    """
    waiting = State(f"{out}/waiting", tables.TOPIC_LOG_SCHEMA)
    levels = State(f"{out}/levels", LEVELS_SCHEMA, latest_levels)
    passed = State(f"{out}/passed", "partition int, until long",
                   lambda rows: rows.groupBy("partition").agg(F.max("until").alias("until")))
    rejected = batch_files(f"{out}/rejected")

    def step(batch: DataFrame, batch_id: int) -> None:
        behind = F.raise_error(F.lit("the log delivers a partition's records out of order"))
        new = (batch.join(F.broadcast(passed.read(spark, batch_id)), "partition", "left")
               .where(F.when(F.col("offset") <= F.col("until"), behind).otherwise(True)).select(*batch.columns))
        with stored(waiting.read(spark, batch_id).unionByName(new), f"{out}/log") as known:
            good, bad = split_parsed(committed_records(known))
            rejected(bad, batch_id)
            levels.add(latest_levels(good.select("id", F.col("ts").alias("last_ts"), F.col("offset").alias("last_offset"),
                                                 "vc", F.lit(1).alias("readings"))), batch_id)
            waiting.replace(known.join(stable_ends(known), "partition").where("offset >= stable_end"), batch_id)
            passed.add(known.groupBy("partition").agg(F.max("offset").alias("until")), batch_id)

    run_available(log.writeStream.foreachBatch(step), f"{out}/checkpoint")
    board = with_installation(levels.read(spark), registry, "last_ts").select("id", "last_ts", "vc", "readings", "station")
    return write_table(board, f"{out}/board"), read_batches(spark, f"{out}/rejected", REJECTED_SCHEMA)


def streaming_level_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor's latest committed level with its station, kept current from the transactional topic."""
    return level_board(spark, stream_table(spark, data_dir, "topic_log"), tables.registry(spark, data_dir),
                       scratch_path(spark, "level-board"))[0]


STREAMING_LEVEL_BOARD_SQL = f"""
WITH f AS (SELECT "offset", regexp_replace(value, ',+$', '') AS line FROM ({CONSUME_COMMITTED_ONLY_SQL})),
p AS (SELECT "offset", split_part(line, ',', 1) AS id, split_part(line, ',', 2) AS ts, split_part(line, ',', 3) AS vc
      FROM f WHERE len(string_split(line, ',')) >= 3),
r AS (SELECT "offset", id, try_cast(ts AS BIGINT) AS ts, try_cast(vc AS INT) AS vc FROM p
      WHERE regexp_full_match(ts, '[+-]?[0-9]+') AND regexp_full_match(vc, '[+-]?[0-9]+')),
b AS (SELECT id, max(ts) AS last_ts, max({{'ts': ts, 'o': "offset", 'vc': vc}}).vc AS vc, count(*) AS readings
      FROM r WHERE ts IS NOT NULL AND vc IS NOT NULL GROUP BY id)
SELECT DISTINCT ON (b.id) b.id, last_ts, vc, readings, station
FROM b LEFT JOIN sensor_registry g ON b.id = g.id AND epoch_us(installed_at) <= last_ts::HUGEINT * 1000000
ORDER BY b.id, installed_at DESC NULLS LAST, reg_id DESC
"""
