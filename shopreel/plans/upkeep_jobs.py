"""Jobs that write and maintain tables: late-arrival side tables, upserts, compaction,
retention, exports, incremental day rebuilds and topic-log checks.

Each job takes ``out_root``, the folder it writes under; by default a new folder under the
cluster's shared checkpoint folder.
"""
from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import as_cents_decimal, cents
from shopreel.functions.times import HOUR_MICROS, as_date, as_timestamp, date_key, delay_micros, delay_seconds, event_time
from shopreel.operators.dedupe import latest_copy
from shopreel.plans.silver import (SILVER_INVENTORY_COLUMNS, project_inventory, project_transactions,
                                   route_deliveries, route_sales, silver_inventory, silver_transactions)
from shopreel.session import run_folder, stored
from shopreel.sources import catalog, files, topics, upkeep
from shopreel.sources.schemas import bronze_schema
from shopreel.sources.tables import TOPIC_TABLES, read_table

SILVER_EXPORT_SCHEMA = ("transaction_id string, customer_id string, product_id string, quantity int, unit_price double, "
                        "final_amount double, sale_ts timestamp")


# --------------------------------------------------------------------------- topic log
def conform_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant cinema payloads of the topic log mapped onto the booking bronze columns."""
    return topics.conform_bookings(topics.read_log(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unexpected, missing and uncastable fields per topic, and undecodable messages ('*')."""
    return topics.drift_report(topics.read_log(spark, data_dir))


# --------------------------------------------------------------------------- bronze catalog
def bronze_catalog_load(spark: SparkSession, data_dir: str, database: str | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Load the landed rows of all feeds into catalog tables, one batch per feed and day of arrival.

    The tables are created from the feeds' declared schemas in ``database`` (a new one under
    ``out_root`` by default), unless they exist. Rows that don't fit are refused with an error, and
    days that a table holds already are not loaded again. Returns a row per batch: its rows, and
    the rows of the table once it was loaded, both read back from the table.
    """
    root = out_root or run_folder(spark, "bronze_catalog")
    database = database or f"shopreel_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}'")
    day = F.to_date("ingestion_timestamp")
    batches = []
    for topic, feed in TOPIC_TABLES.items():
        name = topic.replace("-", "_")
        catalog.create_table(spark, f"{database}.{name}", bronze_schema(topic))
        catalog.append_batches(read_table(spark, data_dir, feed), f"{database}.{name}", day)
        batches.append(spark.table(f"{database}.{name}").groupBy(F.lit(name).alias("table_name"), day.alias("batch_date"))
                       .agg(F.count("*").alias("rows_appended")))
    in_order = Window.partitionBy("table_name").orderBy("batch_date")
    return reduce(DataFrame.unionByName, batches).withColumn("rows_total", F.sum("rows_appended").over(in_order))


# --------------------------------------------------------------------------- late arrivals
def late_deliveries(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Latest deliveries shipped more than ``hours`` before arrival, conformed for silver inventory."""
    d = latest_copy(bronze, ["update_id"]).withColumn("ship_ts", event_time("shipment_date"))
    late = d.where(delay_micros("ingestion_timestamp", "ship_ts") > hours * HOUR_MICROS)
    secs = delay_seconds("ingestion_timestamp", "ship_ts")
    return late.select(
        "update_id", "product_id", "supplier_id", "quantity_received", "unit_cost",
        cents(F.col("quantity_received") * F.col("unit_cost")).alias("total_cost"),
        F.col("ship_ts").alias("shipment_ts"), "warehouse_location", "quality_status",
        (secs / 3600.0).alias("late_arrival_hours"), F.lit("late_arrival").alias("processing_type"),
        F.lit("high").alias("priority"), as_timestamp(as_of).alias("processed_at"))


def late_inventory_upsert(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                          out_root: str | None = None) -> DataFrame:
    """Record late deliveries in a side table and upsert them into silver inventory by update_id.

    Silver inventory is created from bronze on the first run. Late rows that pass the silver rules
    replace matching ids or are inserted; a late id whose latest copy no longer passes (re-sent as
    rejected, for example) leaves silver. Only the days that change are rewritten, so rerunning
    changes nothing.
    """
    root = out_root or run_folder(spark, "late_inventory")
    bronze = read_table(spark, data_dir, "delivery_bronze")
    late = stored(late_deliveries(bronze, as_of), "late-deliveries")
    side = upkeep.upsert_table(spark, f"{root}/late_arrivals", late, "update_id")
    silver_path = f"{root}/silver_inventory"
    if upkeep.read_or_none(spark, silver_path) is None:
        upkeep.replace_days(silver_inventory(bronze, as_of), silver_path)
    late_ids = late.select("update_id")
    routed = route_deliveries(latest_copy(bronze, ["update_id"]).join(late_ids, "update_id", "left_semi"), superseded=False)
    updates = stored(project_inventory(routed, as_of).select(*SILVER_INVENTORY_COLUMNS), "updates")
    upkeep.upsert_days(silver_path, updates, late_ids, "update_id", {})
    return side.select(*late.columns)


def late_sales(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, hours: int = 2) -> DataFrame:
    s = latest_copy(bronze, ["transaction_id"]).withColumn("sale_ts", event_time("timestamp"))
    late = s.where(delay_micros("ingestion_timestamp", "sale_ts") > hours * HOUR_MICROS)
    return late.select("transaction_id", "customer_id", "product_id", "quantity", "unit_price", "sale_ts",
                       "ingestion_timestamp", "channel", "store_location", F.lit(True).alias("is_late_arrival"),
                       F.lit(True).alias("reconciliation_required"), as_timestamp(as_of).alias("processed_at"))


def late_sales_reconciliation(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                              out_root: str | None = None, since: str | None = None) -> DataFrame:
    """Sales that arrived more than 2 hours after their event, upserted into a reconciliation side table.

    The table is partitioned by the day of the sale, and a run rewrites only the days it changes. With
    ``since``, only sales that arrived after that time are looked at: what was read before is older
    than any new copy, so the new copies decide.
    """
    path = f"{out_root or run_folder(spark, 'late_sales')}/reconciliation"
    landed = read_table(spark, data_dir, "pos_bronze")
    if since is not None:
        landed = landed.where(F.col("ingestion_timestamp") > as_timestamp(since))
    late = stored(late_sales(landed, as_of).withColumn("date_key", date_key("sale_ts")), "late-sales")
    if upkeep.read_or_none(spark, path) is None:
        upkeep.replace_days(late, path)
    else:
        upkeep.upsert_days(path, late, late, "transaction_id", {})
    return upkeep.read_written(late, path).drop("date_key")


# --------------------------------------------------------------------------- incremental days
def daily_sales(silver: DataFrame) -> DataFrame:
    return silver.groupBy("date_key").agg(F.count(F.lit(1)).alias("transactions"),
                                          F.sum(as_cents_decimal("final_amount")).cast("double").alias("revenue"))


def touched_days(bronze: DataFrame, cutoff: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days whose silver rows change when rows ingested after ``cutoff`` arrive.

    They are the days of the new winning copies and the days that lose a row to a newer
    copy; both come from ids that have a copy ingested after the cut-off.
    """
    cut = as_timestamp(cutoff)
    new_ids = bronze.where(F.col("ingestion_timestamp") > cut).select("transaction_id").distinct()
    full = project_transactions(route_sales(bronze.join(new_ids, "transaction_id", "left_semi"), superseded=False), as_of)
    old = project_transactions(route_sales(bronze.where(F.col("ingestion_timestamp") <= cut)
                                           .join(new_ids, "transaction_id", "left_semi"), superseded=False), as_of)
    return full.select("date_key").unionByName(old.select("date_key")).distinct()


def sales_of_days(bronze: DataFrame, days: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver sales of the given days. Only sales with a copy on one of them are searched for their latest copy."""
    on_days = bronze.withColumn("date_key", date_key(event_time("timestamp"))).join(days, "date_key", "left_semi")
    candidates = bronze.join(on_days.select("transaction_id").distinct(), "transaction_id", "left_semi")
    return silver_transactions(candidates, as_of).join(days, "date_key", "left_semi")


def reprocess_late_days(spark: SparkSession, data_dir: str, cutoff: str = "2025-06-15 00:00:00",
                        as_of: str = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Rebuild only the daily-sales partitions touched by sales ingested after ``cutoff``.

    The earlier state (built from rows ingested up to the cut-off) is written partitioned by
    date_key; the touched days are recomputed from all rows and overwrite just their
    partitions; a day that lost its last sale becomes empty. The returned rows are the touched days,
    equal to a full rebuild.
    """
    root = out_root or run_folder(spark, "reprocess_days")
    bronze = read_table(spark, data_dir, "pos_bronze")
    cut = as_timestamp(cutoff)
    earlier = daily_sales(project_transactions(route_sales(bronze.where(F.col("ingestion_timestamp") <= cut), superseded=False), as_of))
    earlier.write.mode("overwrite").partitionBy("date_key").parquet(f"{root}/daily_sales")
    days = stored(touched_days(bronze, cutoff, as_of), "touched-days")
    upkeep.replace_days(stored(daily_sales(sales_of_days(bronze, days, as_of)), "daily-sales"), f"{root}/daily_sales", days)
    return spark.read.parquet(f"{root}/daily_sales").join(days, "date_key", "left_semi").select(
        "date_key", "transactions", "revenue")


# --------------------------------------------------------------------------- upkeep
def compact_table(spark: SparkSession, data_dir: str, table: str = "pos_bronze",
                  cluster_by: tuple[str, ...] = ("customer_id", "ingestion_timestamp"),
                  bloom_columns: tuple[str, ...] = ("transaction_id",), out_root: str | None = None,
                  rows_per_file: int = 2_000_000) -> DataFrame:
    """Rewrite a table into fewer range-clustered files with Bloom filters and fresh statistics."""
    root = out_root or run_folder(spark, "compact")
    name = f"compacted_{uuid.uuid4().hex[:12]}"
    return upkeep.compact(spark, read_table(spark, data_dir, table), f"{root}/{table}", list(cluster_by),
                          list(bloom_columns), rows_per_file, table_name=name)


RETENTION_YEARS = {"bronze": 2, "silver": 5, "gold": 10}


def apply_retention(spark: SparkSession, data_dir: str, as_of: str = "2025-07-03", layer: str = "bronze",
                    years: int | None = None, out_root: str | None = None) -> DataFrame:
    """Load bronze sales into a table partitioned by ingestion date and drop partitions past retention.

    ``years`` defaults to the layer's retention. The landed sales are one unpartitioned file set, so
    they are loaded first; ``upkeep.apply_retention`` drops partitions of an existing table.
    """
    root = out_root or run_folder(spark, "retention")
    years = RETENTION_YEARS[layer] if years is None else years
    cutoff = str(spark.range(1).select(F.add_months(as_date(as_of), -12 * years)).first()[0])
    db = f"shopreel_{uuid.uuid4().hex[:12]}"
    cols = ["transaction_id", "customer_id", "quantity", "unit_price", "timestamp", "partition", "offset",
            "ingestion_timestamp"]
    src = read_table(spark, data_dir, "pos_bronze").select(*cols)
    table = upkeep.partitioned_table(spark, src, db, f"{root}/db", "pos_bronze", "ingest_date",
                                     F.to_date("ingestion_timestamp"))
    upkeep.apply_retention(spark, table, "ingest_date", cutoff)
    return spark.table(table).select(*cols)


def export_by_date(spark: SparkSession, data_dir: str, fmt: str = "json", as_of: str = DEFAULT_AS_OF,
                   out_root: str | None = None) -> DataFrame:
    """Export silver sales under one folder per sale date (JSON or headed CSV) and read it back."""
    root = out_root or run_folder(spark, "export")
    silver = project_transactions(route_sales(read_table(spark, data_dir, "pos_bronze"), superseded=False), as_of)
    cols = [c.split(" ")[0] for c in SILVER_EXPORT_SCHEMA.split(", ")]
    files.export_by_date(silver.select(*cols), "sale_ts", f"{root}/export", fmt)
    return files.read_export(spark, f"{root}/export", SILVER_EXPORT_SCHEMA, fmt)
