"""Topic → bronze, archive and JSON-lines landing as checkpointed streams."""
from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.session import run_folder
from shopreel.sources.schemas import PAYLOAD_DDL
from shopreel.sources.topics import archive_rows, decode_topic, landing_rows, read_log_stream

DEFAULT_TRIGGER = "30 seconds"
DEFAULT_RUN_SECONDS = 300


def wait_for(query, run_seconds: float | None = None, idle_seconds: float | None = None) -> None:
    """Let a started stream run for ``run_seconds``, or until no data came for ``idle_seconds``; then stop it.

    Time counts as idle only while no batch is running and the source has nothing new.
    """
    started = idle_since = time.monotonic()
    last_batch = None
    while query.isActive:
        query.awaitTermination(0.2)
        now, progress = time.monotonic(), query.lastProgress
        batch = progress["batchId"] if progress and progress["numInputRows"] else last_batch
        if batch != last_batch or query.status["isDataAvailable"] or progress is None:
            idle_since, last_batch = now, batch
        if (run_seconds is not None and now - started >= run_seconds) or (idle_seconds is not None and now - idle_since >= idle_seconds):
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_stream(writer, run_seconds: float | None = None, available_now: bool = False, idle_seconds: float | None = None):
    """Start a stream; with ``available_now`` drain what is there and stop, else see :func:`wait_for`."""
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
    else:
        q = writer.start()
        wait_for(q, run_seconds, idle_seconds)
    return q


def stream_to_bronze(log: DataFrame, topic: str, table_path: str, checkpoint: str, trigger: str = DEFAULT_TRIGGER,
                     run_seconds: int | None = DEFAULT_RUN_SECONDS, available_now: bool = False):
    """Append one topic's decoded messages to its bronze table every micro-batch."""
    bronze = decode_topic(log, topic)
    w = (bronze.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
         .option("path", table_path))
    if not available_now:
        w = w.trigger(processingTime=trigger)
    return run_stream(w, run_seconds, available_now)


def topic_to_bronze_stream(spark: SparkSession, data_dir: str, topic: str = "pos-transactions",
                           out_root: str | None = None, available_now: bool = True,
                           run_seconds: int = DEFAULT_RUN_SECONDS) -> DataFrame:
    """Stream one topic of the landed log into its bronze table and return the table.

    A checkpoint under ``out_root`` makes restarts neither lose nor repeat a message.
    """
    if topic not in PAYLOAD_DDL:
        raise ValueError(f"unknown topic {topic!r}")
    root = out_root or run_folder(spark, "topic_to_bronze")
    stream_to_bronze(read_log_stream(spark, data_dir), topic, f"{root}/bronze", f"{root}/_checkpoint",
                     run_seconds=run_seconds, available_now=available_now)
    return spark.read.parquet(f"{root}/bronze")


def drain_topics_archive(spark: SparkSession, data_dir: str, out_root: str | None = None,
                         idle_seconds: float = 5) -> DataFrame:
    """Archive every message of all topics from the earliest unread offset, then stop.

    The archive is partitioned by topic and arrival date; consumed offsets live in the
    checkpoint, so a rerun reads only new messages. The run ends once no message came for ``idle_seconds``.
    """
    root = out_root or run_folder(spark, "archive")
    rows = archive_rows(read_log_stream(spark, data_dir))
    w = (rows.writeStream.format("parquet").outputMode("append").partitionBy("topic", "arrival_date")
         .option("checkpointLocation", f"{root}/_checkpoint").option("path", f"{root}/archive"))
    run_stream(w, idle_seconds=idle_seconds)
    return spark.read.parquet(f"{root}/archive").select(
        "topic", "partition", "offset", "arrival_date", "record_id", "payload", "bytes")


def land_jsonl_by_day(spark: SparkSession, data_dir: str, out_root: str | None = None,
                      max_records: int = 100) -> DataFrame:
    """Land messages as JSON-lines files of at most ``max_records`` under topic/year/month/day.

    The file sink commits each micro-batch atomically through its metadata log; a failed
    batch is re-run from the checkpoint rather than lost.
    """
    root = out_root or run_folder(spark, "landing")
    rows = landing_rows(read_log_stream(spark, data_dir))
    w = (rows.writeStream.format("json").outputMode("append").partitionBy("topic", "year", "month", "day")
         .option("maxRecordsPerFile", max_records).option("checkpointLocation", f"{root}/_checkpoint")
         .option("path", f"{root}/landed"))
    run_stream(w, None, available_now=True)
    landed = spark.read.schema("partition int, offset bigint, payload string, topic string, year int, month int, day int") \
        .json(f"{root}/landed")
    return landed.select("topic", "partition", "offset", "year", "month", "day", "payload")


def landed_file_sizes(spark: SparkSession, landed_root: str) -> DataFrame:
    """Records per landed file (for checking the per-file limit)."""
    return (spark.read.json(landed_root).groupBy(F.input_file_name().alias("file")).agg(F.count(F.lit(1)).alias("records")))
