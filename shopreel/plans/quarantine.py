"""Releasing quarantined sales after review."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import as_cents_decimal
from shopreel.plans.silver import project_transactions, route_sale_copies, silver_transactions_build, write_side_table
from shopreel.session import run_folder, stored
from shopreel.sources.upkeep import read_or_none, upsert_days


def quarantine_release(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_root: str | None = None) -> DataFrame:
    """Move the sales that are quarantined only for arriving late into silver; report what each day gains.

    Works on the ``silver`` and ``quarantine`` tables that the silver build keeps under ``out_root``, and
    builds them first if they are missing. Sales with an unreadable time, or that break a rule, stay in
    quarantine. Sales join silver before they leave quarantine, so a run that stopped half-way loses
    none and is finished by the next one. Another run releases nothing.
    """
    root = out_root or run_folder(spark, "quarantine_release")
    if read_or_none(spark, f"{root}/quarantine") is None:
        silver_transactions_build(spark, data_dir, as_of, root)
    held = spark.read.parquet(f"{root}/quarantine")
    reviewed = route_sale_copies(held.withColumn("_is_latest", F.lit(True)))
    approved = reviewed.where(F.col("sale_ts").isNotNull() & (F.size("failed_rules") == 0)).withColumn("route", F.lit("silver"))
    released = stored(project_transactions(approved, as_of), "released")
    days = upsert_days(f"{root}/silver", released, released, "transaction_id", {"revenue": F.sum(as_cents_decimal("final_amount"))}, add_files=True)
    if not released.isEmpty():
        write_side_table(stored(held.join(released, "transaction_id", "left_anti").select(*held.columns), "still-held"), f"{root}/quarantine")
    before, after = (F.coalesce(f"revenue_{when}", F.lit(0)) for when in ("before", "after"))
    return days.select("date_key", F.col("rows_before").alias("sales_before"), before.cast("double").alias("revenue_before"),
                       (F.col("rows_after") - F.col("rows_before")).alias("sales_released"), (after - before).cast("double").alias("revenue_released"))
