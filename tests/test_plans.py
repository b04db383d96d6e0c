"""Physical-plan properties the jobs rely on at scale."""
import collections
import re

from pyspark.sql import functions as F

from shopreel.operators.dedupe import latest_copy
from shopreel.plans import facts, reports
from shopreel.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _scans(plan):
    return collections.Counter(re.findall(r"/([a-z_]+)\.parquet", plan))


def test_latest_copy_keeps_one_copy_per_id_before_the_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 3).cast("string").alias("k"), F.col("id").cast("timestamp").alias("ingestion_timestamp"),
                                 F.lit(0).alias("partition"), F.col("id").alias("offset"))
    lines = _plan(latest_copy(df, ["k"])).splitlines()
    shuffle = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    partial = next(i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line)
    assert partial > shuffle  # printed below the exchange: it runs on the map side


def test_daily_summary_scans_each_feed_once(spark, sf001):
    df = facts.fact_daily_summary_build(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    scans = _scans(_plan(df))
    assert all(n == 1 for n in scans.values()), scans
    assert "pos_bronze" not in scans and "booking_bronze" not in scans  # read once, into the stored aggregates


def test_kpi_report_reads_stored_name_aggregates(spark, sf001):
    feeds = [("pos_bronze", "transaction_id"), ("booking_bronze", "booking_id"), ("delivery_bronze", "update_id")]
    df = reports.kpi_report(*[latest_copy(read_table(spark, sf001, table), [key]) for table, key in feeds])
    df.write.format("noop").mode("overwrite").save()
    scans = _scans(_plan(df))
    assert scans == {"delivery_bronze": 1}, scans
