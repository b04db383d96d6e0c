"""Rebuilding written tables after corrections, and what a default run leaves behind."""
import glob
import os

import pytest
from pyspark.sql import functions as F

from shopreel.functions.json import is_json_object
from shopreel.plans import dimensions, facts, reports, silver
from shopreel.plans.quarantine import quarantine_release
from shopreel.plans.review_text import review_language, review_sentiment
from shopreel.plans.upkeep_jobs import reprocess_late_days
from shopreel.session import shared_root
from shopreel.sources.topics import decode_topic


def land_sales(spark, folder, rows):
    """Landed sales from (id, event time, arrival) with a quantity of 1."""
    landed = spark.createDataFrame(rows, "transaction_id string, timestamp string, arrival string").select(
        "transaction_id", F.lit("C1").alias("customer_id"), F.lit("P1").alias("product_id"), F.lit("p").alias("product_name"), F.lit(1).alias("quantity"),
        F.lit(5.0).alias("unit_price"), "timestamp", F.lit("web").alias("channel"), F.lit("sale").alias("event_type"), F.lit("x").alias("store_location"),
        F.lit("k").alias("message_key"), F.col("arrival").cast("timestamp").alias("kafka_timestamp"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.col("arrival").cast("timestamp").alias("ingestion_timestamp"))
    landed.write.mode("overwrite").parquet(os.path.join(folder, "pos_bronze.parquet"))


FIRST = [("a", "2025-03-01T10:00:00", "2025-03-01 10:05:00"), ("b", "2025-03-02T10:00:00", "2025-03-02 10:05:00")]
MOVED = [*FIRST, ("a", "2025-03-02T09:00:00", "2025-03-02 11:00:00")]


def test_corrected_sale_is_found_once_after_a_rebuild(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    land_sales(spark, scratch_dir, FIRST)
    assert silver.silver_transactions_build(spark, scratch_dir, out_root=out).count() == 2
    land_sales(spark, scratch_dir, MOVED)
    spark.catalog.clearCache()
    days = {(r.transaction_id, r.date_key) for r in silver.silver_transactions_build(spark, scratch_dir, out_root=out).collect()}
    assert days == {("a", 20250302), ("b", 20250302)}


def test_emptied_day_disappears_when_late_days_are_reprocessed(spark, scratch_dir):
    land_sales(spark, scratch_dir, MOVED)
    got = reprocess_late_days(spark, scratch_dir, cutoff="2025-03-02 10:30:00", out_root=os.path.join(scratch_dir, "days"))
    assert [tuple(r) for r in got.collect()] == [(20250302, 2, 10.0)]


def test_released_sales_leave_quarantine_once(spark, scratch_dir):
    land_sales(spark, scratch_dir, [*FIRST, ("c", "2025-03-02T10:00:00", "2025-03-09 10:00:00"), ("d", "at noon", "2025-03-02 10:05:00"),
                                    ("e", "2025-03-03T10:00:00", "2025-03-09 10:00:00")])
    out = os.path.join(scratch_dir, "out")
    days = sorted(tuple(r) for r in quarantine_release(spark, scratch_dir, out_root=out).collect())
    assert days == [(20250302, 1, 5.0, 1, 5.0), (20250303, 0, 0.0, 1, 5.0)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/quarantine").select("transaction_id").collect()] == [("d",)]
    assert quarantine_release(spark, scratch_dir, out_root=out).isEmpty()
    assert sorted(r[0] for r in spark.read.parquet(f"{out}/silver").select("transaction_id").collect()) == ["a", "b", "c", "e"]


def test_release_adds_to_a_day_without_rewriting_it(spark, scratch_dir):
    late = [("c", "2025-03-02T10:00:00", "2025-03-09 10:00:00"), ("d", "2025-03-01T11:00:00", "2025-03-09 10:00:00")]
    land_sales(spark, scratch_dir, [*FIRST, *late, *late, (None, "2025-03-02T11:00:00", "2025-03-02 11:05:00")])
    out = os.path.join(scratch_dir, "out")
    silver.silver_transactions_build(spark, scratch_dir, out_root=out)
    held = spark.createDataFrame(spark.read.parquet(f"{out}/quarantine").collect(), spark.read.parquet(f"{out}/quarantine").schema)
    built = set(glob.glob(f"{out}/silver/*/*.parquet"))
    days = sorted(tuple(r) for r in quarantine_release(spark, scratch_dir, out_root=out).collect())
    assert days == [(20250301, 1, 5.0, 1, 5.0), (20250302, 2, 10.0, 1, 5.0)]
    released = set(glob.glob(f"{out}/silver/*/*.parquet"))
    assert built < released
    # A release that stopped after it wrote one of the two days, and before the sales left quarantine.
    day = f"{out}/silver/date_key=20250301"
    spark.createDataFrame(spark.read.parquet(day).where("transaction_id = 'a'").collect(), spark.read.parquet(day).schema).write.mode("overwrite").parquet(day)
    held.write.mode("overwrite").parquet(f"{out}/quarantine")
    assert [tuple(r) for r in quarantine_release(spark, scratch_dir, out_root=out).collect()] == [(20250301, 1, 5.0, 1, 5.0)]
    assert sorted((r[0] for r in spark.read.parquet(f"{out}/silver").select("transaction_id").collect()), key=str) == [None, "a", "b", "c", "d"]


@pytest.mark.parametrize("job, parts", [
    (silver.silver_transactions_build, {"silver", "quarantine", "rejected", "late"}), (silver.silver_screenings_build, {"silver", "quarantine", "rejected"}),
    (silver.silver_inventory_build, {"silver", "rejected", "filtered_statuses"}), (silver.silver_reviews_build, {"silver", "rejected"}),
    (facts.fact_sales_build, {"date_key="}), (facts.fact_cinema_attendance_build, {"date_key="}),
    (dimensions.dim_products_build, {"_SUCCESS"}), (dimensions.title_schedule_scd2_job, {"_SUCCESS"}),
    (dimensions.customer_scd2_job, {"dimension", "version_counts"}), (reports.business_kpi_report, {"_SUCCESS"})])
def test_default_run_writes_its_tables(spark, sf0001, job, parts):
    root = shared_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/shopreel-runs/*/*"))
    assert job(spark, sf0001).count() > 0
    new = set(glob.glob(f"{root}/shopreel-runs/*/*")) - before
    assert any(all(any(f.startswith(part) for f in os.listdir(folder)) for part in parts) for folder in new)


def test_version_counts_add_up(spark, sf0001):
    dim = dimensions.customer_scd2_job(spark, sf0001)
    row = dimensions.version_counts(dim, "customer_id").agg(F.sum("new"), F.sum("updated"), F.sum("expired")).first()
    assert row[0] == dim.select("customer_id").distinct().count() and row[0] + row[1] == dim.count() and row[1] == row[2]


def test_only_whole_json_objects_count(spark):
    texts = {'{"a":1}': True, '{"a":1}\n ': True, ' {}': True, '{"a":1} x}': False, "{'a':1}": False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
             '{"a":1},null': False, '[{}]': False, '{"a":1': False, '"x"': False, '': False, 'null': False}
    df = spark.createDataFrame([(t, bytearray(t.encode())) for t in texts] + [("bad", bytearray(b'{"a":"\xff"}')), ("none", None)], "t string, value binary")
    assert {r.t: r.ok for r in df.select("t", is_json_object("value").alias("ok")).collect()} == {**texts, "bad": False, "none": False}


def test_wrong_typed_values_are_null(spark):
    value = b'{"transaction_id": 7, "customer_id": "C", "quantity": "2", "unit_price": 3, "channel": true, "more": 1}\n'
    log = spark.createDataFrame([("pos-transactions", 0, 1, None, bytearray(value))], "topic string, partition int, offset long, key binary, value binary")
    r = decode_topic(log.withColumn("timestamp", F.current_timestamp()), "pos-transactions").first()
    assert (r.transaction_id, r.customer_id, r.quantity, r.unit_price, r.channel) == (None, "C", None, 3.0, None)


def test_lexicon_may_be_large(spark, sf0001, scratch_dir):
    lexicon = spark.read.parquet(os.path.join(sf0001, "text_lexicon.parquet"))
    more = spark.range(30_000).select(F.concat(F.lit("zz"), F.col("id").cast("string")).alias("term"), F.lit("positive").alias("kind"), F.lit(None).cast("string").alias("label"))
    lexicon.select("term", "kind", "label").unionByName(more).write.parquet(os.path.join(scratch_dir, "text_lexicon.parquet"))
    spark.read.parquet(os.path.join(sf0001, "review_bronze.parquet")).write.parquet(os.path.join(scratch_dir, "review_bronze.parquet"))
    for job in (review_sentiment, review_language):
        assert sorted(map(str, job(spark, scratch_dir).collect())) == sorted(map(str, job(spark, sf0001).collect()))
