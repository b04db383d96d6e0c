"""Bringing the written sales and cinema tables up to date with newly landed messages.

A new message arrives after all copies of its id that were read before, so it wins over them. A
refresh therefore reads only the new messages, works out the silver rows of their ids, and replaces
just the days in which those rows differ from the stored ones. The facts follow from the written
silver rows of the same ids. A refresh that stopped half-way is finished by running it again.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import as_cents_decimal
from shopreel.functions.times import as_timestamp
from shopreel.plans.dimensions import title_dimension
from shopreel.plans.facts import attendance_fact, sales_fact
from shopreel.plans.silver import silver_screenings, silver_transactions
from shopreel.session import run_folder, stored
from shopreel.sources.tables import FEED_IDS, read_table
from shopreel.sources.upkeep import in_partitions, read_or_none, read_written, replace_days, upsert_days


@dataclass(frozen=True)
class Line:
    """A feed with its silver table and the fact built from it."""
    feed: str
    silver: str
    fact: str
    amount: str


LINES = (Line("pos_bronze", "silver_transactions", "fact_sales", "final_amount"),
         Line("booking_bronze", "silver_screenings", "fact_cinema_attendance", "total_amount"))


def _silver(line: Line, bronze: DataFrame, as_of: str) -> DataFrame:
    return (silver_transactions if line.feed == "pos_bronze" else silver_screenings)(bronze, as_of)


def _fact(line: Line, silver: DataFrame, data_dir: str, as_of: str) -> DataFrame:
    spark = silver.sparkSession
    if line.feed == "pos_bronze":
        return sales_fact(silver, read_table(spark, data_dir, "product_catalog"))
    return attendance_fact(silver, title_dimension(read_table(spark, data_dir, "title_schedule"), as_of))


def build_warehouse(spark: SparkSession, data_dir: str, root: str, until: str, as_of: str = DEFAULT_AS_OF) -> None:
    """Write the silver and fact tables under ``root`` from all messages that arrived up to ``until``."""
    for line in LINES:
        landed = read_table(spark, data_dir, line.feed).where(F.col("ingestion_timestamp") <= as_timestamp(until))
        silver = _silver(line, landed, as_of)
        replace_days(silver, f"{root}/{line.silver}")
        replace_days(_fact(line, read_written(silver, f"{root}/{line.silver}"), data_dir, as_of), f"{root}/{line.fact}")


def refresh_warehouse(spark: SparkSession, data_dir: str, root: str, since: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply the messages that arrived after ``since``, the time up to which the tables under ``root`` were built.

    Returns a row per table and changed day, with its rows and amount before and after. Ids that move
    to another day leave their old one, and ids whose newest message is invalid leave the table.
    """
    parts = []
    for line in LINES:
        key = FEED_IDS[line.feed]
        landed = read_table(spark, data_dir, line.feed).where(F.col("ingestion_timestamp") > as_timestamp(since))
        ids = stored(landed.select(key).distinct(), "new-ids")
        silver = stored(_silver(line, landed, as_of), "new-silver")
        amount = {"amount": F.sum(as_cents_decimal(line.amount))}
        days = upsert_days(f"{root}/{line.silver}", silver, ids, key, amount)
        written = read_written(silver, f"{root}/{line.silver}").where(in_partitions(silver)).join(ids, key, "left_semi").select(*silver.columns)
        fact = stored(_fact(line, written, data_dir, as_of), "new-facts")
        fact_days = upsert_days(f"{root}/{line.fact}", fact, ids, key, amount)
        parts += [days.withColumn("table_name", F.lit(line.silver)), fact_days.withColumn("table_name", F.lit(line.fact))]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "emptied").otherwise("changed")
    return changes.select("table_name", "date_key", "rows_before", "rows_after",
                          *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("amount_before", "amount_after")],
                          change.alias("change"))


def warehouse_refresh(spark: SparkSession, data_dir: str, cutoff: str = "2025-06-15 00:00:00", as_of: str = DEFAULT_AS_OF,
                      out_root: str | None = None) -> DataFrame:
    """Refresh the warehouse with what arrived after ``cutoff`` and report the days that changed.

    Tables that ``out_root`` (a new shared folder by default) doesn't hold yet are first built from
    everything up to the cut-off. A second run over the same messages changes nothing.
    """
    root = out_root or run_folder(spark, "warehouse")
    if any(read_or_none(spark, f"{root}/{table}") is None for line in LINES for table in (line.silver, line.fact)):
        build_warehouse(spark, data_dir, root, cutoff, as_of)
    return refresh_warehouse(spark, data_dir, root, cutoff, as_of)
