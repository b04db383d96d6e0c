"""Streaming lateness routing, de-duplication and windowed volumes over the sales feed."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.functions.times import HOUR_MICROS, delay_seconds, event_time
from shopreel.session import run_folder
from shopreel.sources.tables import landed_paths
from shopreel.streaming.ingest import run_stream

ROUTES = ("normal", "late", "quarantine")


def read_table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a landed table of a data folder: files named ``<table>*.parquet``, or folders of such a name.

    New files landing there are picked up by later micro-batches.
    """
    paths = landed_paths(data_dir, table)
    r = spark.readStream.schema(spark.read.parquet(paths).schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(paths)


def route_sales_stream(sales: DataFrame) -> DataFrame:
    """sale_ts, delay in whole seconds and route (normal, late, quarantine) per row; stateless."""
    ts = event_time("timestamp")
    d_us = F.unix_micros("ingestion_timestamp") - F.unix_micros(ts)
    route = (F.when(ts.isNull() | (d_us > 48 * HOUR_MICROS), "quarantine").when(d_us > 2 * HOUR_MICROS, "late")
             .otherwise("normal"))
    return sales.select("transaction_id", "partition", "offset", ts.alias("sale_ts"), "ingestion_timestamp",
                        delay_seconds("ingestion_timestamp", ts).alias("delay_seconds"), route.alias("route"))


def write_routes(batch: DataFrame, batch_id: int, root: str) -> None:
    """Each route to its own sink, in a folder per batch id: a replayed batch overwrites itself."""
    batch.persist()
    try:
        for r in ROUTES:
            (batch.where(F.col("route") == r).write.mode("overwrite")
             .parquet(f"{root}/{r}/batch={batch_id}"))
    finally:
        batch.unpersist()


def sales_lateness_stream_router(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Route streaming sales into normal, late and quarantine sinks before any stateful step."""
    root = out_root or run_folder(spark, "lateness_router")
    routed = route_sales_stream(read_table_stream(spark, data_dir, "pos_bronze"))
    w = (routed.writeStream.foreachBatch(lambda b, i: write_routes(b, i, root))
         .option("checkpointLocation", f"{root}/_checkpoint"))
    run_stream(w, None, available_now=True)
    schema = "transaction_id string, partition int, offset bigint, sale_ts timestamp, ingestion_timestamp timestamp, " \
             "delay_seconds bigint, route string"
    out = None
    for r in ROUTES:
        part = spark.read.schema(schema + ", batch int").parquet(f"{root}/{r}").drop("batch")
        out = part if out is None else out.unionByName(part)
    return out


def stream_volumes(spark: SparkSession, data_dir: str, out_root: str | None = None, delay: str = "48 hours",
                   size: str = "1 hour") -> DataFrame:
    """Transactions and revenue per tumbling event-time window, written once per window when it closes."""
    root = out_root or run_folder(spark, "stream_volumes")
    s = read_table_stream(spark, data_dir, "pos_bronze")
    s = s.withColumn("sale_ts", event_time("timestamp")).where(F.col("sale_ts").isNotNull())
    line = F.coalesce(F.col("quantity"), F.lit(0)) * F.coalesce(F.col("unit_price"), F.lit(0.0))
    agg = (s.withWatermark("sale_ts", delay).groupBy(F.window("sale_ts", size).alias("w"))
           .agg(F.count(F.lit(1)).alias("transactions"), F.sum(line).alias("revenue")))
    out = agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "transactions", "revenue")
    w = (out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{root}/_checkpoint")
         .option("path", f"{root}/volumes"))
    run_stream(w, None, available_now=True)
    return spark.read.parquet(f"{root}/volumes")
