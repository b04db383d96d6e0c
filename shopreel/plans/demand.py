"""Demand and pricing marts, outlier flags and approximate dashboard aggregates."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.text import strip
from shopreel.operators.stats import exact_quantiles, guarded_corr, guarded_slope
from shopreel.plans.facts import known_customer, star_inputs
from shopreel.plans.silver import load_silver
from shopreel.session import materialize
from shopreel.sources.tables import read_table


def demand_grid(tx: DataFrame, holidays: DataFrame) -> DataFrame:
    """Zero-filled daily units per product over the whole sales span, with lags and a trailing mean.

    The grid is generated per product with ``sequence`` (the span is a one-row aggregate), and
    the lag windows are partitioned by product, each holding one row per day of the span.
    """
    s = tx.where(F.col("product_id").isNotNull()).withColumn("day", F.to_date("sale_ts"))
    daily = materialize(s.groupBy("product_id", "day").agg(F.sum("quantity").alias("units")))
    span = daily.agg(F.min("day").alias("_a"), F.max("day").alias("_b"))
    products = daily.select("product_id").distinct()
    grid = products.join(F.broadcast(span), how="inner", on=F.lit(True)).select(
        "product_id", F.explode(F.sequence("_a", "_b")).alias("day"))
    hol = holidays.select(F.col("holiday_date").alias("day")).distinct().withColumn("is_holiday", F.lit(True))
    g = grid.join(daily, ["product_id", "day"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
    w = Window.partitionBy("product_id").orderBy("day")
    g = (g.withColumn("lag_1", F.lag("units", 1).over(w)).withColumn("lag_7", F.lag("units", 7).over(w))
         .withColumn("mean_7", F.avg("units").over(w.rowsBetween(-7, -1))))
    g = g.join(hol, "day", "left")
    return g.select("product_id", "day", "units", "lag_1", "lag_7", "mean_7", F.dayofweek("day").alias("day_of_week"),
                    F.coalesce("is_holiday", F.lit(False)).alias("is_holiday"))


def demand_features(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Zero-filled daily units per product with 1- and 7-day lags and a trailing 7-day mean."""
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    return demand_grid(tx, read_table(spark, data_dir, "holiday_dates"))


def seasonal_index(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly units per category ÷ the category's mean monthly units, and units adjusted by it."""
    f = star_inputs(spark, data_dir, as_of)["sales_fact"].where(F.col("category").isNotNull())
    m = f.withColumn("month", F.trunc(F.to_date("sale_ts"), "month"))
    units = materialize(m.groupBy("category", "month").agg(F.sum("quantity").alias("units")))
    span = units.agg(F.min("month").alias("_a"), F.max("month").alias("_b"))
    cats = units.select("category").distinct()
    grid = cats.join(F.broadcast(span), how="inner", on=F.lit(True)).select(
        "category", F.explode(F.sequence("_a", "_b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    g = grid.join(units, ["category", "month"], "left").withColumn("units", F.coalesce("units", F.lit(0)).cast("long"))
    g = g.withColumn("_mean", F.avg("units").over(Window.partitionBy("category")))
    idx = F.when(F.col("_mean") != 0, F.col("units") / F.col("_mean"))
    g = g.withColumn("seasonal_index", idx)
    adj = F.when(F.col("seasonal_index").isNotNull() & (F.col("seasonal_index") != 0), F.col("units") / F.col("seasonal_index"))
    return g.select("category", "month", "units", "seasonal_index", adj.alias("adjusted_units"))


def price_sensitivity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Least-squares slope of log quantity on log price per category, with their correlation."""
    f = star_inputs(spark, data_dir, as_of)["sales_fact"].where(F.col("category").isNotNull())
    x, y = F.ln("unit_price"), F.ln("quantity")
    return f.groupBy("category").agg(F.count(F.lit(1)).alias("n"), guarded_slope(x, y).alias("slope"),
                                     guarded_corr(x, y).alias("correlation"))


def flag_outliers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: float = 1.5) -> DataFrame:
    """Sales whose amount lies outside their category's interquartile fences (exact quartiles)."""
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    cat = read_table(spark, data_dir, "product_catalog").select("product_id", F.lower(strip("category")).alias("category"))
    s = materialize(tx.join(cat, "product_id", "left").select("transaction_id", "category", "final_amount"))
    q = exact_quantiles(s, ["category"], "final_amount", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(F.col("category").alias("_c"), (F.col("q1") - k * iqr).alias("lower_fence"),
                      (F.col("q3") + k * iqr).alias("upper_fence"))
    j = s.join(fences, s.category.eqNullSafe(fences._c))
    return j.where((F.col("final_amount") < F.col("lower_fence")) | (F.col("final_amount") > F.col("upper_fence"))).select(
        "transaction_id", "category", "final_amount", "lower_fence", "upper_fence")


def approx_daily_unique_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                  rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per day across shop and cinema."""
    s = load_silver(spark, data_dir, as_of)
    ids = (s["transactions"].select("date_key", "customer_id")
           .unionByName(s["screenings"].select("date_key", "customer_id")).where(known_customer()))
    return ids.groupBy("date_key").agg(F.approx_count_distinct("customer_id", rsd).alias("customers_est"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of sale amounts per channel (exact counts)."""
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    g = tx.groupBy("channel").agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx("final_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return g.select("channel", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
