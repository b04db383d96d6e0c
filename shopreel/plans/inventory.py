"""Stock marts: snapshot, running position, turnover and reorder alerts."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.text import norm_label
from shopreel.functions.times import event_time
from shopreel.operators.stats import exact_quantiles
from shopreel.plans.silver import load_silver
from shopreel.session import materialize
from shopreel.sources.tables import read_table


def movements(stock: DataFrame) -> DataFrame:
    """One row per update_id (repeated rows are copies), with a parsed time; unparsable times dropped."""
    return stock.dropDuplicates(["update_id"]).withColumn("ts", event_time("timestamp")).where(F.col("ts").isNotNull())


def snapshot(mv: DataFrame) -> DataFrame:
    order = F.struct("ts", "update_id")
    is_delivery = norm_label("update_reason") == "delivery"
    g = mv.groupBy("product_id", "warehouse_id").agg(
        F.max_by(F.struct("current_stock", "reorder_level"), order).alias("_l"),
        F.coalesce(F.sum("stock_change"), F.lit(0)).cast("long").alias("net_change"),
        F.count(F.lit(1)).alias("movements"),
        F.max_by(F.col("supplier_id"), F.when(is_delivery, order)).alias("last_supplier_id"))
    return g.select("product_id", "warehouse_id", F.col("_l.current_stock").alias("latest_stock"),
                    F.col("_l.reorder_level").alias("reorder_level"), "net_change", "movements", "last_supplier_id",
                    (F.col("_l.current_stock") <= F.col("_l.reorder_level")).alias("needs_reorder"))


def inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported stock, net movement and reorder status per product and warehouse."""
    return snapshot(movements(read_table(spark, data_dir, "stock_movements")))


def running_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net stock position after each movement per product and warehouse, with the reported-stock gap.

    Running sums are taken per (product, warehouse, hour) and offset by the totals of earlier
    hours, so a product with a very large share of movements is still spread over many tasks.
    The opening stock (reported stock minus the change of the first movement) is a
    combinable ``min_by`` aggregate.
    """
    mv = materialize(movements(read_table(spark, data_dir, "stock_movements")).withColumn("_hour", F.date_trunc("hour", "ts")))
    key = ["product_id", "warehouse_id"]
    change = F.coalesce("stock_change", F.lit(0))
    in_hour = Window.partitionBy(*key, "_hour").orderBy("ts", "update_id").rowsBetween(Window.unboundedPreceding, 0)
    mv = mv.withColumn("_in_hour", F.sum(change).over(in_hour))
    hours = mv.groupBy(*key, "_hour").agg(F.sum(change).alias("_hour_total"))
    before = Window.partitionBy(*key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*key, "_hour", F.coalesce(F.sum("_hour_total").over(before), F.lit(0)).alias("_earlier"))
    opening = mv.groupBy(*key).agg(F.min_by(F.col("current_stock") - F.col("stock_change"),
                                            F.struct("ts", "update_id")).alias("_open"))
    r = mv.join(hours, [*key, "_hour"]).join(opening, key)
    r = r.withColumn("running_net", (F.col("_earlier") + F.col("_in_hour")).cast("long"))
    return r.select("update_id", "product_id", "warehouse_id", "ts", "stock_change", "running_net",
                    F.col("current_stock").alias("reported_stock"),
                    (F.col("current_stock") - (F.col("_open") + F.col("running_net"))).cast("long").alias("discrepancy"))


def inventory_turnover(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Units sold ÷ mean reported stock per product; top and bottom quartiles are fast and slow movers."""
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    sold = tx.groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    mv = read_table(spark, data_dir, "stock_movements").dropDuplicates(["update_id"])
    stock = mv.groupBy("product_id").agg(F.avg("current_stock").alias("mean_stock"))
    j = stock.join(sold, "product_id", "left").withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("long"))
    j = materialize(j.withColumn("turnover", F.when(F.col("mean_stock") > 0, F.col("units_sold") / F.col("mean_stock"))))
    q = exact_quantiles(j, [], "turnover", {"q1": 0.25, "q3": 0.75}).drop("n")
    j = j.join(F.broadcast(q), how="inner", on=F.lit(True))
    mover = (F.when(F.col("turnover").isNull(), F.lit(None).cast("string")).when(F.col("turnover") >= F.col("q3"), "fast")
             .when(F.col("turnover") <= F.col("q1"), "slow").otherwise("normal"))
    return j.select("product_id", "units_sold", "mean_stock", "turnover", mover.alias("mover"))


def stock_alerts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, lead_days: int = 7,
                 max_days: int = 90) -> DataFrame:
    """Products below their reorder point or above ``max_days`` of cover, with a suggested order."""
    snap = inventory_snapshot(spark, data_dir)
    stock = snap.groupBy("product_id").agg(F.sum(F.coalesce("latest_stock", F.lit(0))).cast("long").alias("stock"))
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    per_day = materialize(tx.groupBy("product_id", F.to_date("sale_ts").alias("day")).agg(F.sum("quantity").alias("q")))
    span = per_day.agg((F.datediff(F.max("day"), F.min("day")) + 1).alias("_days"))
    sold = per_day.groupBy("product_id").agg(F.sum("q").alias("_units"))
    j = stock.join(sold, "product_id", "left").join(F.broadcast(span), how="inner", on=F.lit(True))
    demand = F.coalesce(F.col("_units"), F.lit(0)) / F.col("_days")
    j = j.withColumn("daily_demand", demand.cast("double")).withColumn("reorder_point", F.col("daily_demand") * lead_days)
    status = (F.when(F.col("stock") < F.col("reorder_point"), "low")
              .when(F.col("stock") > F.col("daily_demand") * max_days, "overstocked").otherwise("ok"))
    return j.select("product_id", "stock", "daily_demand", "reorder_point", status.alias("status"),
                    F.when(status == "low", F.ceil(F.col("reorder_point") - F.col("stock"))).otherwise(F.lit(0))
                    .cast("long").alias("suggested_order"))
