"""Exactly-once stateful stream jobs built on ``foreachBatch`` and append-only batch folders.

State lives in tables under the job folder, one sub-folder per micro-batch id
(``.../batch=<id>/``): batch k reads only folders of batches < k and overwrites its own, so
a replayed batch reproduces the same output and state, and nothing is written twice. State
reads are pruned by batch id and by event date.

* :func:`stream_dedupe` keeps each transaction's first arrival (by ingestion time, partition,
  offset) with state bounded by the allowed delay: ids older than the watermark are no
  longer looked up, and rows older than the watermark are dropped.
* :func:`silver_stream_upsert` keeps the latest copy of each booking: every batch appends the
  ids whose winning copy changed, with their silver routing; the current silver table is the
  latest entry per id whose route is ``silver``.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopreel import DEFAULT_AS_OF
from shopreel.functions.times import event_time
from shopreel.plans.silver import SILVER_SCREENING_COLUMNS, project_screenings, route_bookings
from shopreel.session import run_folder
from shopreel.streaming.ingest import run_stream
from shopreel.streaming.lateness import read_table_stream



def arrival():
    """Arrival order of a message: ingestion time, then partition, then offset."""
    return F.struct("ingestion_timestamp", "partition", "offset")


def _earlier_batches(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame | None:
    try:
        df = spark.read.schema(f"{schema}, batch long").parquet(path)
    except AnalysisException:
        return None
    return df.where(F.col("batch") < batch_id)


# --------------------------------------------------------------------------- first arrivals
DEDUPE_COLUMNS = ["transaction_id", "customer_id", "product_id", "quantity", "unit_price", "sale_ts", "partition",
                  "offset", "ingestion_timestamp"]
DEDUPE_SCHEMA = ("transaction_id string, customer_id string, product_id string, quantity int, unit_price double, "
                 "sale_ts timestamp, partition int, offset bigint, ingestion_timestamp timestamp")


def dedupe_batch(batch: DataFrame, batch_id: int, root: str, delay_hours: int) -> None:
    spark = batch.sparkSession
    meta = _earlier_batches(spark, f"{root}/meta", batch_id, "max_ts timestamp")
    max_prev = meta.agg(F.max("max_ts")).first()[0] if meta is not None else None
    b = batch.withColumn("sale_ts", event_time("timestamp")).where(F.col("sale_ts").isNotNull())
    if max_prev is not None:
        wm = F.lit(max_prev).cast("timestamp") - F.expr(f"INTERVAL {delay_hours} HOURS")
        b = b.where(F.col("sale_ts") >= wm)
    b = b.persist()
    try:
        firsts = (b.groupBy("transaction_id").agg(F.min_by(F.struct(*DEDUPE_COLUMNS), arrival()).alias("r"))
                  .select("r.*"))
        seen = _earlier_batches(spark, f"{root}/seen", batch_id, "transaction_id string, sale_date date")
        if seen is not None and max_prev is not None:
            horizon = F.to_date(F.lit(max_prev).cast("timestamp") - F.expr(f"INTERVAL {delay_hours} HOURS"))
            seen = seen.where(F.col("sale_date") >= horizon).select("transaction_id")
            firsts = firsts.join(seen, "transaction_id", "left_anti")
        firsts = firsts.persist()
        firsts.write.mode("overwrite").parquet(f"{root}/out/batch={batch_id}")
        (firsts.select("transaction_id", F.to_date("sale_ts").alias("sale_date")).hint("rebalance", "sale_date").write.mode("overwrite")
         .partitionBy("sale_date").parquet(f"{root}/seen/batch={batch_id}"))
        batch_max = b.agg(F.max("sale_ts")).first()[0]
        new_max = max([t for t in (max_prev, batch_max) if t is not None], default=None)
        spark.createDataFrame([(new_max,)], "max_ts timestamp").write.mode("overwrite").parquet(f"{root}/meta/batch={batch_id}")
        firsts.unpersist()
    finally:
        b.unpersist()


def stream_dedupe(spark: SparkSession, data_dir: str, out_root: str | None = None, delay_hours: int = 48,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Drop redelivered sales from the stream, keeping each transaction's first arrival."""
    root = out_root or run_folder(spark, "stream_dedupe")
    src = read_table_stream(spark, data_dir, "pos_bronze", max_files_per_trigger)
    w = (src.writeStream.foreachBatch(lambda b, i: dedupe_batch(b, i, root, delay_hours))
         .option("checkpointLocation", f"{root}/_checkpoint"))
    run_stream(w, None, available_now=True)
    return spark.read.schema(f"{DEDUPE_SCHEMA}, batch long").parquet(f"{root}/out").select(*DEDUPE_COLUMNS)


# --------------------------------------------------------------------------- silver upsert
def upsert_batch(batch: DataFrame, batch_id: int, root: str, as_of: str) -> None:
    spark = batch.sparkSession
    cols = batch.columns
    b = batch.persist()
    try:
        cand = b.groupBy("booking_id").agg(F.max_by(F.struct(*cols), arrival()).alias("r")).select("r.*")
        log = _earlier_batches(spark, f"{root}/changes", batch_id,
                               "booking_id string, ingestion_timestamp timestamp, partition int, offset bigint")
        if log is not None:
            prev = (log.join(cand.select("booking_id"), "booking_id", "left_semi").groupBy("booking_id")
                    .agg(F.max(arrival()).alias("_prev")))
            cand = cand.join(prev, "booking_id", "left").where(F.col("_prev").isNull() | (arrival() > F.col("_prev"))).drop("_prev")
        routed = route_bookings(cand, superseded=False)
        silver = project_screenings(routed, as_of).drop("processed_at")
        changes = routed.select("booking_id", "ingestion_timestamp", "partition", "offset", "route", "failed_rules") \
            .join(silver, "booking_id", "left")
        changes.write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}")
        for side in ("quarantine", "rejected"):
            (routed.where(F.col("route") == side).drop("_is_latest", "delay_us").write.mode("overwrite")
             .parquet(f"{root}/{side}/batch={batch_id}"))
    finally:
        b.unpersist()


def current_silver(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The silver screenings implied by the change log: the latest entry per booking, if valid."""
    log = spark.read.parquet(f"{root}/changes")
    latest = log.groupBy("booking_id").agg(F.max_by(F.struct(*[c for c in log.columns if c != "booking_id"]), arrival()).alias("r"))
    cur = latest.select("booking_id", "r.*").where(F.col("route") == "silver")
    return cur.withColumn("processed_at", F.lit(as_of).cast("timestamp")).select(*SILVER_SCREENING_COLUMNS)


def silver_stream_upsert(spark: SparkSession, data_dir: str, out_root: str | None = None, as_of: str = DEFAULT_AS_OF,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep silver screenings current from the streaming booking feed, upserting by booking id."""
    root = out_root or run_folder(spark, "silver_stream_upsert")
    src = read_table_stream(spark, data_dir, "booking_bronze", max_files_per_trigger)
    w = (src.writeStream.foreachBatch(lambda b, i: upsert_batch(b, i, root, as_of))
         .option("checkpointLocation", f"{root}/_checkpoint"))
    run_stream(w, None, available_now=True)
    return current_silver(spark, root, as_of)


