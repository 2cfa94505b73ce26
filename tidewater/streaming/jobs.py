"""Streaming jobs over the readings, the feed topic and the text files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.render import utc_hour_bucket
from tidewater.functions.text import split_tokens
from tidewater.plans._common import kept
from tidewater.plans.joins import near_pairs, window_pairs
from tidewater.session import scratch_path
from tidewater.sources import topics
from tidewater.sources.feed import split_parsed
from tidewater.sources.tables import TOPIC_LOG_SCHEMA
from tidewater.streaming import carried
from tidewater.streaming import tables as versioned
from tidewater.streaming.deliveries import batch_files, both_sides, first_deliveries, read_batches
from tidewater.streaming.runner import run_available, stream_path, stream_table
from tidewater.streaming.state import Fold, State, newest, totals

# -- reading the topic ---------------------------------------------------------------

def consume_topic(spark: SparkSession, topic: DataFrame, out: str) -> DataFrame:
    """Run a checkpointed read of ``topic`` into ``out`` and return what it wrote."""
    writer = topics.decoded(topic).writeStream.format("parquet").option("path", f"{out}/data")
    run_available(writer, f"{out}/checkpoint")
    return spark.read.schema("offset bigint, partition int, key_text string, value string, "
                             "ingest_time timestamp").parquet(f"{out}/data")


def consume_feed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed topic read as a stream from its earliest record, keys and values
    decoded as UTF-8; every delivered record is kept."""
    stream = stream_table(spark, data_dir, "sensor_feed")
    return consume_topic(spark, stream, scratch_path(spark, "consume-feed"))


def consume_committed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactional topic read with read-committed isolation.

    The log is read as a checkpointed stream; records of aborted transactions
    are then left out, and each partition ends at its first open transaction
    (see :func:`topics.committed_records`).  A Kafka reader does the same by
    itself with ``kafka.isolation.level=read_committed``.
    """
    out = scratch_path(spark, "consume-committed")
    writer = stream_table(spark, data_dir, "topic_log").writeStream.format("parquet").option("path", f"{out}/data")
    run_available(writer, f"{out}/checkpoint")
    log = spark.read.schema(TOPIC_LOG_SCHEMA).parquet(f"{out}/data")
    return topics.committed_records(log).select("offset", "partition", "value")


#: Committed records before the first open transaction of their partition.
CONSUME_COMMITTED_ONLY_SQL = """
SELECT "offset", "partition", value FROM (
  SELECT r.*, m.kind AS ended,
         min(r."offset") FILTER (r.transactional AND m.kind IS NULL) OVER (PARTITION BY r."partition") AS stable_end
  FROM topic_log r
  ASOF LEFT JOIN (SELECT * FROM topic_log WHERE kind <> 'record') m
    ON r."partition" = m."partition" AND r.producer_id = m.producer_id AND r."offset" < m."offset"
  WHERE r.kind = 'record')
WHERE (NOT transactional OR ended = 'commit') AND (stable_end IS NULL OR "offset" < stable_end)
"""


# -- deduplication, SQL and upserts on the readings stream ---------------------------

def dedup_stream(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Write each reading of ``stream`` once to ``{out}/data`` and return that table."""
    write = first_deliveries(f"{out}/seen", "seq", "arrival_time", batch_files(f"{out}/data"))
    run_available(stream.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return read_batches(spark, f"{out}/data",
                        "seq bigint, id string, ts bigint, vc int, arrival_time timestamp")


def dedup_readings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings stream without repeated deliveries, written to a table by
    an exactly-once file sink."""
    return dedup_stream(spark, stream_table(spark, data_dir, "sensor_readings"),
                        scratch_path(spark, "dedup-readings"))


def select_readings(spark: SparkSession, stream: DataFrame, out: str,
                    view: str = "readings_stream") -> DataFrame:
    """SQL over ``stream`` registered as ``view``: readings with ts above 2, each once."""
    stream.createOrReplaceTempView(view)
    selected = spark.sql(f"SELECT seq, id, ts, vc, arrival_time FROM {view} WHERE ts > 2")
    return dedup_stream(spark, selected, out).drop("arrival_time")


def stream_sql_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL over the readings stream registered as a view: readings with ts
    above 2, appended as they arrive."""
    return select_readings(spark, stream_table(spark, data_dir, "sensor_readings"),
                           scratch_path(spark, "stream-sql"))


TOTALS_SCHEMA = "id string, n bigint, total bigint, last_seq bigint"


def upsert_totals(spark: SparkSession, stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Adds the new readings of ``stream`` to each sensor's totals; a micro-batch writes its own sensors only."""
    state = State(table, TOTALS_SCHEMA, totals(["id"], n="sum", total="sum", last_seq="max"))

    def add(rows: DataFrame, batch_id: int) -> None:
        state.add(rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("total"),
                                         F.max("seq").alias("last_seq")), batch_id)

    write = first_deliveries(f"{table}-seen", "seq", "arrival_time", add)
    run_available(stream.where(kept()).writeStream.foreachBatch(write), checkpoint)
    return state.read(spark)


def upsert_level_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """A per-sensor totals table kept current from the readings stream: every
    micro-batch is merged into the sensors' rows."""
    out = scratch_path(spark, "level-totals")
    return upsert_totals(spark, stream_table(spark, data_dir, "sensor_readings"),
                         f"{out}/table", f"{out}/checkpoint")


# -- incremental word count ------------------------------------------------------------

COUNTS_SCHEMA = "word string, n bigint"


def resumable_word_count(spark: SparkSession, lines_path: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Count words of the line files under ``lines_path`` that arrived since the
    last run, add them to the totals table and return the totals.

    A micro-batch writes the counts of its own words only."""
    from tidewater.sources.tables import TEXT_LINES_SCHEMA
    lines = stream_path(spark, lines_path, TEXT_LINES_SCHEMA, max_files_per_trigger)
    words = lines.select(F.explode(split_tokens("value")).alias("word"))
    state = State(table, COUNTS_SCHEMA, totals(["word"], n="sum"))

    def add(rows: DataFrame, batch_id: int) -> None:
        state.add(rows.groupBy("word").agg(F.count(F.lit(1)).alias("n")), batch_id)

    run_available(words.writeStream.foreachBatch(add), checkpoint)
    return state.read(spark)


def word_count_resumable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental word count over the text line files, resumable from its
    checkpoint; one run over the files available now."""
    from tidewater.sources.tables import table_path
    out = scratch_path(spark, "word-totals")
    return resumable_word_count(spark, table_path(data_dir, "text_lines") + "*",
                                f"{out}/table", f"{out}/checkpoint")


# -- exactly-once relay and bucketed text files ---------------------------------------

def relay(spark: SparkSession, topic: DataFrame, out: str) -> DataFrame:
    """Copy records to a target topic log once each, across restarts: source
    progress is checkpointed, repeats are told by source offset, and a
    micro-batch that runs again replaces what it wrote."""
    records = topic.select(F.col("offset").alias("source_offset"), "partition", "key",
                           F.encode("value", "UTF-8").alias("value"), "ingest_time")
    target = batch_files(f"{out}/topic")
    write = first_deliveries(f"{out}/seen", "source_offset", "ingest_time",
                             lambda rows, batch_id: target(rows.drop("ingest_time"), batch_id))
    run_available(records.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return read_batches(spark, f"{out}/topic",
                        "source_offset bigint, partition int, key binary, value binary")


def relay_feed_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed topic copied to a second topic with each record exactly once."""
    return relay(spark, stream_table(spark, data_dir, "sensor_feed"),
                 scratch_path(spark, "relay"))


def write_buckets(out: str) -> callable:
    """``foreachBatch`` writer: lines as UTF-8 text under ``bucket=…`` folders,
    plus an index of the offsets each batch wrote."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id)).persist()
        (rows.select(F.col("value"), "bucket", "batch").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch")
         .text(f"{out}/lines"))
        (rows.select("offset", "bucket", "batch", F.col("value").alias("line"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{out}/index"))
        rows.unpersist()

    return write


def read_buckets(spark: SparkSession, out: str) -> DataFrame:
    """The written text files read back as ``(offset, bucket, line)``.

    The index tells which records a batch wrote to a bucket.  Each line must
    stand there as often as the index has it; which of several equal lines
    belongs to which record makes no difference.
    """
    if not versioned.path_exists(spark, f"{out}/lines"):
        return spark.createDataFrame([], "offset bigint, bucket string, line string")
    place = ["bucket", "batch", "line"]
    lines = (spark.read.text(f"{out}/lines").withColumnRenamed("value", "line")
             .withColumn("batch", F.col("batch").cast("long")).groupBy(*place).agg(F.count(F.lit(1)).alias("found")))
    index = spark.read.parquet(f"{out}/index").withColumn("batch", F.col("batch").cast("long"))
    listed = index.groupBy(*place).agg(F.count(F.lit(1)).alias("listed"))
    missing = F.raise_error(F.lit("a text file holds other lines than were written to it"))
    checked = (listed.join(lines, place, "full_outer")
               .select(*place, F.when(F.col("listed").eqNullSafe(F.col("found")), True).otherwise(missing).alias("whole")))
    return index.join(checked, place).where("whole").select("offset", "bucket", "line")


def bucket_stream(spark: SparkSession, topic: DataFrame, out: str) -> DataFrame:
    """Write each line of ``topic`` once to a text file of its arrival hour."""
    feed = topic.withColumn("bucket", utc_hour_bucket(F.unix_micros("ingest_time")))
    write = first_deliveries(f"{out}/seen", "offset", "ingest_time", write_buckets(out))
    run_available(feed.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return read_buckets(spark, out)


def bucketed_file_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines written as UTF-8 text files into hourly folders by arrival
    hour, each record once; returns the files read back."""
    return bucket_stream(spark, stream_table(spark, data_dir, "sensor_feed"), scratch_path(spark, "buckets"))


# -- ingest with quarantine --------------------------------------------------------------

def ingest_stream(spark: SparkSession, topic: DataFrame, out: str):
    """Parse the topic into ``{out}/readings`` and ``{out}/quarantine``; both
    written per micro-batch (idempotent on replay), records once per offset."""
    def write(batch: DataFrame, batch_id: int) -> None:
        good, bad = split_parsed(batch)
        batch_files(f"{out}/readings")(good, batch_id)
        batch_files(f"{out}/quarantine")(bad, batch_id)

    write = first_deliveries(f"{out}/seen", "offset", "ingest_time", write)
    run_available(topic.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return (read_batches(spark, f"{out}/readings", "offset bigint, partition int, id string, ts bigint, "
                                                   "vc int, ingest_time timestamp"),
            read_batches(spark, f"{out}/quarantine", "offset bigint, partition int, value string, "
                                                     "reason string, ingest_time timestamp"))


# -- SQL statements of the same results, used as test references ---------------------

CONSUME_FEED_TOPIC_SQL = """
SELECT "offset", "partition", decode(key) AS key_text, value, ingest_time FROM sensor_feed
"""
DEDUP_READINGS_STREAM_SQL = "SELECT DISTINCT seq, id, ts, vc, arrival_time FROM sensor_readings"
STREAM_SQL_APPEND_SQL = "SELECT DISTINCT seq, id, ts, vc FROM sensor_readings WHERE ts > 2"
UPSERT_LEVEL_TOTALS_SQL = """
SELECT id, count(*) AS n, sum(vc)::BIGINT AS total, max(seq) AS last_seq
FROM (SELECT DISTINCT seq, id, vc FROM sensor_readings WHERE id IS NOT NULL AND vc IS NOT NULL)
GROUP BY id
"""
RELAY_FEED_EXACTLY_ONCE_SQL = """
SELECT DISTINCT "offset" AS source_offset, "partition", key, encode(value) AS value FROM sensor_feed
"""
BUCKETED_FILE_SINK_SQL = """
SELECT DISTINCT "offset", strftime(ingest_time, '%Y-%m-%d--%H') AS bucket, value AS line FROM sensor_feed
"""


# -- stateful operators on live streams ------------------------------------------------

def streaming_topn(spark: SparkSession, stream: DataFrame, out: str, flush: bool = True) -> DataFrame:
    """Run the windowed top-2 ranker over ``stream`` (see :mod:`streaming.topn`)."""
    from tidewater.streaming.topn import WindowRanker
    ranker = WindowRanker(f"{out}/state", f"{out}/ranks")
    write = first_deliveries(f"{out}/seen", "seq", "arrival_time", ranker)
    run_available(stream.writeStream.foreachBatch(write), f"{out}/checkpoint")
    if flush:
        ranker.flush(spark)
    return ranker.read(spark)


def streaming_topn_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings read as a stream; sliding-window top-2 levels ranked as the
    watermark (3 s behind the largest event time) releases each window, and
    the windows still open at the end of the input released last."""
    return streaming_topn(spark, stream_table(spark, data_dir, "sensor_readings"),
                          scratch_path(spark, "stream-topn"))


def carried_results(spark: SparkSession, stream: DataFrame, out: str, step: carried.Step, state: str, fold: Fold,
                    schema: str, key: str = "seq", arrival: str = "arrival_time") -> DataFrame:
    """Run ``step`` over ``stream``, each record once, and return its results.

    ``state`` is the schema of what is carried from one micro-batch to the next."""
    columns = [field.split()[0] for field in schema.split(", ")]
    target = batch_files(f"{out}/results")
    write = carried.carry_on(State(f"{out}/state", state, fold), step,
                             lambda rows, batch_id: target(rows.select(*columns), batch_id))
    run_available(stream.writeStream.foreachBatch(first_deliveries(f"{out}/seen", key, arrival, write)),
                  f"{out}/checkpoint")
    return read_batches(spark, f"{out}/results", schema)


def shard_counts(spark: SparkSession, topic: DataFrame, out: str) -> DataFrame:
    """Per-partition running counts of a topic stream, kept across restarts."""
    return carried_results(spark, topic, out, carried.counts(["partition"], "offset"), "partition int, n long",
                           totals(["partition"], n="sum"), "offset long, partition int, n long", "offset", "ingest_time")


def shard_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running record count per source partition as records pass; the counts
    continue after a restart."""
    return shard_counts(spark, stream_table(spark, data_dir, "sensor_feed"), scratch_path(spark, "shard-counts"))


def jump_alerts_live(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """Alerts when a sensor's level jumps from its previous reading."""
    return carried_results(spark, stream.where(kept()), out, carried.jumps(), "id string, seq long, vc int",
                           newest("id"), "seq long, id string, prev_vc int, vc int")


def streaming_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live alerts for levels more than 10 away from the sensor's previous one."""
    return jump_alerts_live(spark, stream_table(spark, data_dir, "sensor_readings"), scratch_path(spark, "jumps"))


def sum_changelog_live(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """The changelog of each sensor's level total."""
    return carried_results(spark, stream.where(kept()), out, carried.total_changes, "id string, total long",
                           totals(["id"], total="sum"), "seq long, op string, id string, total long")


def streaming_sum_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live changelog of each sensor's level total, continued across restarts."""
    return sum_changelog_live(spark, stream_table(spark, data_dir, "sensor_readings"),
                              scratch_path(spark, "sum-changes"))


def level_histogram_live(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """With every reading, how often the sensor has had its level."""
    return carried_results(spark, stream.where(kept()), out, carried.counts(["id", "vc"], "seq"),
                           "id string, vc int, n long", totals(["id", "vc"], n="sum"),
                           "seq long, id string, vc int, n long")


def streaming_level_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live frequency table of each sensor's levels."""
    return level_histogram_live(spark, stream_table(spark, data_dir, "sensor_readings"),
                                scratch_path(spark, "histogram"))


def top3_levels_live(spark: SparkSession, stream: DataFrame, out: str) -> DataFrame:
    """With every reading, the sensor's three highest levels so far."""
    return carried_results(spark, stream.where(kept()), out, carried.top_levels(3), "id string, best array<int>",
                           carried.best_of(3), "seq long, id string, top array<int>").withColumnRenamed("top", "top3")


def streaming_top3_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live list of each sensor's three highest levels so far."""
    return top3_levels_live(spark, stream_table(spark, data_dir, "sensor_readings"), scratch_path(spark, "top3"))


# -- joins of two live streams ---------------------------------------------------------

def ddl(rows: DataFrame) -> str:
    """The columns of ``rows`` and their types, as a schema to read them by."""
    return ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)


def joined_streams(spark: SparkSession, left: DataFrame, right: DataFrame, join: Callable[[DataFrame, DataFrame], DataFrame],
                   out: str, reach: int | None = None) -> DataFrame:
    """Run an inner ``join`` of two streams into ``out`` and return its rows.

    Each row counts once, and neither side is forgotten: new rows meet each
    other and all rows that came before, which are kept in a stored table, so a
    pair is found whichever row comes first and however late.  A micro-batch is
    an ordinary join, which Spark can spill and split.  If the rows of a pair
    are at most ``reach`` seconds of ``ts`` apart, only the kept rows around the
    new ones are read.
    """
    rows = both_sides(left.where("id IS NOT NULL"), right.where("id IS NOT NULL"))
    kept_rows, pairs = f"{out}/rows", f"{out}/pairs"

    def sides(of: DataFrame) -> tuple[DataFrame, DataFrame]:
        return of.where("side = 'left'").select(*left.columns), of.where("side = 'right'").select(*right.columns)

    def step(new: DataFrame, batch_id: int) -> None:
        new_left, new_right = sides(new)
        if versioned.path_exists(new.sparkSession, kept_rows):
            held = new.sparkSession.read.schema(f"{ddl(rows)}, batch long").parquet(kept_rows).where(F.col("batch") < batch_id)
            if reach is not None:
                first, last = (F.lit(t).cast("long") for t in new.agg(F.min("ts"), F.max("ts")).first())
                held = held.where(F.col("ts").between(first - reach, last + reach))
            held_left, held_right = sides(held)
            found = join(new_left, new_right.unionByName(held_right)).unionByName(join(held_left, new_right))
        else:
            found = join(new_left, new_right)
        batch_files(pairs)(found, batch_id)
        batch_files(kept_rows)(new, batch_id)

    write = first_deliveries(f"{out}/seen", "delivery", "arrival_time", step)
    run_available(rows.writeStream.foreachBatch(write), f"{out}/checkpoint")
    return read_batches(spark, pairs, ddl(join(left, right)))


def interval_join_live(spark: SparkSession, level: DataFrame, flow: DataFrame, out: str) -> DataFrame:
    """Level and flow readings of a sensor at most 2 seconds apart."""
    return joined_streams(spark, level, flow, lambda a, b: near_pairs(a, b, repeats=False), out, reach=2)


def streaming_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live level readings paired with flow readings within 2 seconds of event time."""
    return interval_join_live(spark, stream_table(spark, data_dir, "sensor_readings"),
                              stream_table(spark, data_dir, "flow_readings"), scratch_path(spark, "near-pairs"))


def window_join_live(spark: SparkSession, level: DataFrame, flow: DataFrame, out: str) -> DataFrame:
    """Level and flow readings of a sensor in the same 5-second window."""
    return joined_streams(spark, level, flow, lambda a, b: window_pairs(a, b, repeats=False), out, reach=5)


def streaming_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live level readings paired with flow readings of the same 5-second window."""
    return window_join_live(spark, stream_table(spark, data_dir, "sensor_readings"),
                            stream_table(spark, data_dir, "flow_readings"), scratch_path(spark, "window-pairs"))


def registry_join_live(spark: SparkSession, readings: DataFrame, registry: DataFrame, out: str) -> DataFrame:
    """Readings and registrations of the same sensor, whichever comes first."""
    # few registrations, spread over years: their copies are looked for by year
    registrations = registry.select(F.col("reg_id").alias("seq"), "id", "station",
                                    F.date_trunc("year", "installed_at").alias("arrival_time"))

    def join(left: DataFrame, right: DataFrame) -> DataFrame:
        return (left.select("seq", "id", "vc").join(right.select(F.col("seq").alias("reg_id"), "id", "station"), "id")
                .select("seq", "reg_id", "id", "vc", "station"))

    return joined_streams(spark, readings.select("seq", "id", "vc", "arrival_time"), registrations, join, out)


def streaming_registry_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live readings joined with live sensor registrations; neither is forgotten."""
    return registry_join_live(spark, stream_table(spark, data_dir, "sensor_readings"),
                              stream_table(spark, data_dir, "sensor_registry"), scratch_path(spark, "registrations"))


def ingest_sensor_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed read as a checkpointed stream and parsed into the readings
    table, rejected lines into the quarantine; returns the readings table."""
    return ingest_stream(spark, stream_table(spark, data_dir, "sensor_feed"),
                         scratch_path(spark, "ingest"))[0]


def watermark_windows_stream(spark: SparkSession, stream: DataFrame, out: str, delay: int = 3,
                             flush: bool = True):
    """``(windows, dropped)`` of per-sensor 10-second windows on a stream whose
    watermark trails the largest event time by ``delay`` seconds."""
    from tidewater.streaming.watermark import WatermarkWindows
    job = WatermarkWindows(f"{out}/state", f"{out}/windows", 10, delay)
    write = first_deliveries(f"{out}/seen", "seq", "arrival_time", job)
    run_available(stream.writeStream.foreachBatch(write), f"{out}/checkpoint")
    if flush:
        job.flush(spark)
    return job.read(spark), job.dropped(spark)
