"""Data-quality profiles, each a single aggregate over the table (one scan, no driver loop).

Percentages are 0-100, rounded half up to 2 places, and 0 on empty input.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopreel.functions.money import percent
from shopreel.operators.stats import exact_quantiles


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, null_count, null_percentage``: one fused aggregate, then an unpivot."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"))
                                for i, c in enumerate(columns)]))
    return counts.select("_rows", stack.alias("s")).select(
        "s.column_name", F.col("s.null_count").cast("long").alias("null_count"),
        percent("s.null_count", "_rows").alias("null_percentage"))


def duplicate_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Total, unique (NULL keys form a group) and duplicate records, and duplicate percentage."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_c"))
    return per_key.agg(F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("total_records"),
                       F.count(F.lit(1)).alias("unique_records")).select(
        "total_records", "unique_records",
        (F.col("total_records") - F.col("unique_records")).alias("duplicate_records"),
        percent(F.col("total_records") - F.col("unique_records"), "total_records").alias("duplicate_percentage"))


def freshness_profile(df: DataFrame, ts: str, as_of: Column, hours: int = 24) -> DataFrame:
    """Fresh = ts ≥ as_of − hours (future is fresh, NULL is stale)."""
    fresh = F.col(ts) >= as_of - F.expr(f"INTERVAL {int(hours)} HOURS")
    return df.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(fresh).alias("fresh_records")).select(
        "total_records", "fresh_records", (F.col("total_records") - F.col("fresh_records")).alias("stale_records"),
        percent("fresh_records", "total_records").alias("freshness_percentage"))


def range_profile(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Valid = lo ≤ value ≤ hi (inclusive); NULL is invalid."""
    valid = F.col(column).between(lo, hi)
    return df.agg(F.count(F.lit(1)).alias("total_records"), F.count_if(valid).alias("valid_records")).select(
        "total_records", "valid_records", (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        percent("valid_records", "total_records").alias("valid_percentage"))


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, distinct, min, max, mean, sample deviation and exact quartiles per numeric column."""
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v"))
                                         for c in columns])).alias("s")).select("s.*")
    basic = long.groupBy("column_name").agg(
        F.count("v").alias("count"), F.count_distinct("v").alias("distinct_count"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.avg("v").alias("mean"),
        F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("stddev"))
    q = exact_quantiles(long, ["column_name"], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    return basic.join(q, "column_name", "left").select(
        "column_name", "count", "distinct_count", "min", "max", "mean", "stddev", "q1", "median", "q3")
