"""Layer runs for scheduling: bronze → silver → gold, each writing tables under a lake folder.

    python -m shopreel.pipeline silver --data /landed --lake /lake --as-of "2025-07-03 00:00:00"
    python -m shopreel.pipeline gold   --data /landed --lake /lake
    python -m shopreel.pipeline stream --data /landed --lake /lake --brokers host:9092

Silver tables are written partitioned by ``date_key`` (touched days replaced) with their
quarantine and rejected side tables; gold writes the dimensions, facts, daily summary and
the KPI report. The stream layer carries all topics into silver tables under ``<lake>/live``, from Kafka if
``--brokers`` is given, else from the landed log. Facts are built from the silver tables of the lake, so run silver first.
"""
from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from shopreel import DEFAULT_AS_OF
from shopreel.plans import dimensions, facts, reports, silver
from shopreel.session import build_session
from shopreel.sources.tables import TOPIC_TABLES, read_table
from shopreel.sources.topics import read_kafka_stream, read_log_stream
from shopreel.streaming.silver import stream_to_silver


def run_silver(spark: SparkSession, data_dir: str, lake: str, as_of: str = DEFAULT_AS_OF) -> None:
    silver.silver_transactions_build(spark, data_dir, as_of, out_root=f"{lake}/silver/transactions")
    silver.silver_screenings_build(spark, data_dir, as_of, out_root=f"{lake}/silver/screenings")
    silver.silver_inventory_build(spark, data_dir, as_of, out_root=f"{lake}/silver/inventory")
    silver.silver_reviews_build(spark, data_dir, as_of, out_root=f"{lake}/silver/reviews")


def run_gold(spark: SparkSession, data_dir: str, lake: str, as_of: str = DEFAULT_AS_OF) -> None:
    silver_root = f"{lake}/silver"
    dimensions.customer_scd2_job(spark, data_dir, out_path=f"{lake}/gold/dim_customers")
    dimensions.title_schedule_scd2_job(spark, data_dir, as_of, out_path=f"{lake}/gold/dim_titles")
    dimensions.dim_products_build(spark, data_dir, as_of, out_path=f"{lake}/gold/dim_products")
    dimensions.dim_calendar_build(spark, data_dir).write.mode("overwrite").parquet(f"{lake}/gold/dim_calendar")
    facts.fact_sales_build(spark, data_dir, as_of, out_path=f"{lake}/gold/fact_sales", silver=silver_root)
    facts.fact_cinema_attendance_build(spark, data_dir, as_of, out_path=f"{lake}/gold/fact_cinema_attendance", silver=silver_root)
    facts.fact_review_engagement_build(spark, data_dir, as_of, out_path=f"{lake}/gold/fact_review_engagement", silver=silver_root)
    facts.fact_customer_engagement_build(spark, data_dir, as_of, out_path=f"{lake}/gold/fact_customer_engagement", silver=silver_root)
    (facts.fact_daily_summary_build(spark, data_dir, as_of, silver=silver_root).write.mode("overwrite")
     .partitionBy("date_key").parquet(f"{lake}/gold/fact_daily_summary"))
    reports.business_kpi_report(spark, data_dir, as_of, out_root=f"{lake}/gold/kpi_reports")


def run_topics(spark: SparkSession, data_dir: str, lake: str, as_of: str = DEFAULT_AS_OF, brokers: str | None = None) -> None:
    log = read_kafka_stream(spark, brokers, list(TOPIC_TABLES)) if brokers else read_log_stream(spark, data_dir)
    stream_to_silver(log, read_table(spark, data_dir, "text_lexicon"), f"{lake}/live", as_of)


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Run one layer of the shop and cinema pipeline.")
    p.add_argument("layer", choices=["silver", "gold", "stream"])
    p.add_argument("--data", required=True, help="folder of landed bronze and reference tables")
    p.add_argument("--lake", required=True, help="folder the layer's tables are written under")
    p.add_argument("--as-of", default=DEFAULT_AS_OF)
    p.add_argument("--master", default=None)
    p.add_argument("--brokers", default=None, help="Kafka servers to stream from")
    a = p.parse_args(argv)
    spark = build_session(a.master)
    if a.layer == "stream":
        run_topics(spark, a.data, a.lake, a.as_of, a.brokers)
    else:
        (run_silver if a.layer == "silver" else run_gold)(spark, a.data, a.lake, a.as_of)


if __name__ == "__main__":
    main()
