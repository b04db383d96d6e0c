"""Upserts, incremental day rebuilds and file round trips."""
import glob
import os

import pytest
from pyspark.sql import functions as F

from shopreel.plans import upkeep_jobs
from shopreel.plans.upkeep_jobs import daily_sales, reprocess_late_days
from shopreel.plans.silver import project_transactions, route_sales
from shopreel.sources import catalog, files, upkeep
from shopreel.sources.tables import read_table


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_upsert_replaces_inserts_and_is_idempotent(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    base = spark.createDataFrame([("a", 1, 20250101), ("b", 2, 20250101), ("c", 3, 20250102)], "k string, v int, date_key int")
    upkeep.upsert_table(spark, path, base, "k", partition_by="date_key")
    upd = spark.createDataFrame([("b", 20, 20250103), ("d", 4, 20250102)], "k string, v int, date_key int")
    once = rows_of(upkeep.upsert_table(spark, path, upd, "k", partition_by="date_key").select("k", "v", "date_key"))
    twice = rows_of(upkeep.upsert_table(spark, path, upd, "k", partition_by="date_key").select("k", "v", "date_key"))
    assert once == twice
    got = sorted((r.k, r.v, r.date_key) for r in spark.read.parquet(path).collect())
    assert got == [("a", 1, 20250101), ("b", 20, 20250103), ("c", 3, 20250102), ("d", 4, 20250102)]
    # moving the only row of a day away empties that day
    upkeep.upsert_table(spark, path, spark.createDataFrame([("c", 3, 20250101)], "k string, v int, date_key int"), "k",
                        partition_by="date_key")
    days = sorted({r.date_key for r in spark.read.parquet(path).where("k = 'c'").collect()})
    assert days == [20250101]


def test_reprocessed_days_equal_full_rebuild(spark, sf001, scratch_dir):
    got = reprocess_late_days(spark, sf001, out_root=scratch_dir)
    full = daily_sales(project_transactions(route_sales(read_table(spark, sf001, "pos_bronze"))))
    assert got.count() > 0
    assert got.exceptAll(full.join(got.select("date_key"), "date_key", "left_semi")).count() == 0
    written = spark.read.parquet(os.path.join(scratch_dir, "daily_sales"))
    assert written.select("date_key", "transactions", "revenue").exceptAll(full).count() == 0


def test_export_round_trip_csv_and_json(spark, sf0001, scratch_dir):
    silver = project_transactions(route_sales(read_table(spark, sf0001, "pos_bronze")))
    cols = ["transaction_id", "customer_id", "product_id", "quantity", "unit_price", "final_amount", "sale_ts"]
    schema = ("transaction_id string, customer_id string, product_id string, quantity int, unit_price double, "
              "final_amount double, sale_ts timestamp")
    for fmt in ("json", "csv"):
        root = os.path.join(scratch_dir, fmt)
        files.export_by_date(silver.select(*cols), "sale_ts", root, fmt)
        back = files.read_export(spark, root, schema, fmt)
        want = silver.select(*cols, F.date_format("sale_ts", "yyyy-MM-dd").alias("date"))
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def land_deliveries(spark, folder, rows):
    """Landed deliveries, all shipped on 2025-03-01, from (id, status, arrival)."""
    landed = spark.createDataFrame(rows, "update_id string, quality_status string, arrival string").selectExpr(
        "update_id", "'P1' AS product_id", "'p' AS product_name", "'SUP001' AS supplier_id", "2 AS quantity_received", "1.5D AS unit_cost",
        "'2025-03-01T10:00:00' AS shipment_date", "'2025-03-01T12:00:00' AS expected_delivery", "'WH-A1' AS warehouse_location", "quality_status",
        "'2026-01-01' AS expiry_date", "'k' AS message_key", "CAST(arrival AS timestamp) AS kafka_timestamp", "0 AS partition",
        "monotonically_increasing_id() AS offset", "CAST(arrival AS timestamp) AS ingestion_timestamp")
    landed.write.mode("overwrite").parquet(os.path.join(folder, "delivery_bronze.parquet"))


def test_late_delivery_leaves_silver_once_rejected(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    rows = [("a", "approved", "2025-03-04 10:00:00"), ("b", "Approved ", "2025-03-04 10:00:00"), ("c", "approved", "2025-03-01 10:30:00")]

    def ids():
        spark.catalog.clearCache()
        late = upkeep_jobs.late_inventory_upsert(spark, scratch_dir, out_root=out)
        return sorted(r.update_id for r in late.collect()), sorted(r.update_id for r in spark.read.parquet(f"{out}/silver_inventory").collect())

    land_deliveries(spark, scratch_dir, rows)
    assert ids() == (["a", "b"], ["a", "b", "c"])
    land_deliveries(spark, scratch_dir, [*rows, ("a", "rejected", "2025-03-06 10:00:00"), ("d", "approved", "2025-03-06 10:00:00")])
    assert ids() == (["a", "b", "d"], ["b", "c", "d"])
    files_before = sorted(glob.glob(f"{out}/silver_inventory/*/*.parquet"))
    assert ids() == (["a", "b", "d"], ["b", "c", "d"]) and sorted(glob.glob(f"{out}/silver_inventory/*/*.parquet")) == files_before


def test_late_sales_rewrite_only_their_days(spark, sf0001, scratch_dir):
    def files_by_day():
        return {d: set(os.listdir(d)) for d in glob.glob(f"{scratch_dir}/reconciliation/date_key=*")}

    upkeep_jobs.late_sales_reconciliation(spark, sf0001, out_root=scratch_dir)
    before = files_by_day()
    data = os.path.join(scratch_dir, "data")
    new = (read_table(spark, sf0001, "pos_bronze").limit(1).drop("transaction_id", "timestamp", "ingestion_timestamp")
           .crossJoin(spark.createDataFrame([("new-1", "2025-03-01T10:00:00"), ("new-2", "2025-03-02T10:00:00")], "transaction_id string, timestamp string"))
           .withColumn("ingestion_timestamp", F.lit("2025-12-01 00:00:00").cast("timestamp")))
    read_table(spark, sf0001, "pos_bronze").unionByName(new).write.parquet(f"{data}/pos_bronze.parquet")
    got = upkeep_jobs.late_sales_reconciliation(spark, data, out_root=scratch_dir, since="2025-11-30 00:00:00")
    assert {d[-8:] for d, f in files_by_day().items() if before.get(d) != f} == {"20250301", "20250302"}
    full = upkeep_jobs.late_sales(read_table(spark, data, "pos_bronze"))
    assert got.exceptAll(full).isEmpty() and full.exceptAll(got).isEmpty()


def test_catalog_tables_take_each_batch_once_and_refuse_misfits(spark, sf0001, scratch_dir):
    day = F.to_date("ingestion_timestamp")
    sales = read_table(spark, sf0001, "pos_bronze")
    data = os.path.join(scratch_dir, "data")
    for table in ("booking_bronze", "delivery_bronze", "review_bronze"):
        read_table(spark, sf0001, table).write.parquet(f"{data}/{table}.parquet")
    sales.where(day < "2025-04-01").write.parquet(f"{data}/pos_bronze.parquet")
    upkeep_jobs.bronze_catalog_load(spark, data, "bronze_test", f"{scratch_dir}/db")
    report = upkeep_jobs.bronze_catalog_load(spark, sf0001, "bronze_test", f"{scratch_dir}/db")  # adds the later days
    table = spark.table("bronze_test.pos_transactions")
    assert table.exceptAll(sales).isEmpty() and sales.exceptAll(table).isEmpty()
    assert report.where("table_name = 'pos_transactions'").agg(F.max("rows_total")).first()[0] == sales.count()
    for wrong, why in ((sales.drop("channel"), "channel is missing"), (sales.withColumn("more", F.lit(1)), "more is not declared"),
                       (sales.withColumn("quantity", F.col("quantity").cast("string")), "quantity is string instead of int")):
        with pytest.raises(ValueError, match=why):
            catalog.append_batches(wrong.withColumn("ingestion_timestamp", F.lit("2026-01-01").cast("timestamp")), "bronze_test.pos_transactions", day)
    assert spark.table("bronze_test.pos_transactions").count() == sales.count()


def test_feed_follows_from_the_path_below_the_landing_zone(spark):
    paths = spark.createDataFrame([("file:///repository/raw/cinema/1.json",), ("file:///repository/raw/pos/1.json",), ("file:///repository/raw/x.json",)], "source_file string")
    assert [r[0] for r in paths.select(files.route_by_path(root="/repository/raw/")).collect()] == ["cinema", "pos", "other"]
