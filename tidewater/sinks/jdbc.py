"""Appending a stream of readings to a relational table.

Each micro-batch is written with Spark's JDBC writer in batches of
``batch_size`` rows; the writer commits one transaction per task, so a retried
task does not leave a partial copy.  Rows carry the micro-batch id: before a
batch is written its id's rows are deleted, so a batch replayed after a crash
replaces itself instead of inserting twice.  Plain inserts otherwise: nothing
is updated or merged.  Repeated deliveries are removed upstream
(``streaming.deliveries``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READINGS_DDL = ("CREATE TABLE {table} (seq BIGINT, id VARCHAR(256), ts BIGINT, vc INT, "
                "batch_id BIGINT)")


def _execute(spark: SparkSession, url: str, props: dict[str, str], sql: str,
             ignore_errors: bool = False) -> None:
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.createStatement().execute(sql)
    except Exception:
        if not ignore_errors:
            raise
    finally:
        conn.close()


def ensure_table(spark: SparkSession, url: str, table: str, props: dict[str, str]) -> None:
    """Create the target table if it is missing."""
    _execute(spark, url, props, READINGS_DDL.format(table=table), ignore_errors=True)


def append_batches(url: str, table: str, props: dict[str, str], batch_size: int = 100,
                   retries: int = 3):
    """A ``foreachBatch`` function appending ``(seq, id, ts, vc)`` rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("seq", "id", "ts", "vc", F.lit(batch_id).alias("batch_id"))
        for attempt in range(retries + 1):
            try:
                _execute(spark, url, props, f"DELETE FROM {table} WHERE batch_id = {int(batch_id)}")
                (rows.write.mode("append").option("batchsize", str(batch_size))
                 .option("isolationLevel", "READ_COMMITTED").jdbc(url, table, properties=props))
                return
            except Exception:
                if attempt == retries:
                    raise

    return write


def stream_to_table(spark: SparkSession, stream: DataFrame, url: str, table: str,
                    props: dict[str, str], checkpoint: str, trigger_seconds: int = 3):
    """Start the stream appending readings to ``table`` every few seconds."""
    ensure_table(spark, url, table, props)
    return (stream.writeStream.foreachBatch(append_batches(url, table, props))
            .option("checkpointLocation", checkpoint)
            .trigger(processingTime=f"{trigger_seconds} seconds").start())
