"""Day, period and category summaries over silver sales, screenings and reviews."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import as_cents_decimal, cents, decimal_ratio
from shopreel.functions.text import strip
from shopreel.functions.times import date_key
from shopreel.plans.facts import known_customer, star_inputs
from shopreel.plans.silver import load_silver, route_sale_copies
from shopreel.session import materialize
from shopreel.sources.tables import read_table


def _money(c) -> F.Column:
    return F.round(F.col(c).cast("double"), 2)


def _change_pct(cur: str, prev: str):
    return F.when(F.col(prev).isNotNull() & (F.col(prev) != 0),
                  decimal_ratio(F.col(cur).cast("decimal(30,2)") - F.col(prev).cast("decimal(30,2)"), prev, 100))


def distinct_customers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct customer ids in silver sales (NULL is one value, the empty string another)."""
    return load_silver(spark, data_dir, as_of)["transactions"].select("customer_id").distinct()


def daily_snapshot(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per day: shop revenue, transactions, average value, cinema revenue and tickets."""
    s = load_silver(spark, data_dir, as_of)
    shop = s["transactions"].groupBy("date_key").agg(F.sum(as_cents_decimal("final_amount")).alias("rev"),
                                                     F.count(F.lit(1)).alias("tx"))
    cin = s["screenings"].groupBy("date_key").agg(F.sum(as_cents_decimal("total_amount")).alias("crev"),
                                                  F.sum("seats_booked").alias("tickets"))
    j = shop.join(cin, "date_key", "full_outer")
    return j.select(
        "date_key", F.coalesce(_money("rev"), F.lit(0.0)).alias("revenue"),
        F.coalesce("tx", F.lit(0)).cast("long").alias("transactions"),
        decimal_ratio("rev", "tx").alias("avg_transaction_value"),
        F.coalesce(_money("crev"), F.lit(0.0)).alias("cinema_revenue"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"))


def combined_kpis(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Shop plus cinema revenue, sales plus bookings, and mean review rating (one row)."""
    s = load_silver(spark, data_dir, as_of)
    shop = s["transactions"].agg(F.sum(as_cents_decimal("final_amount")).alias("a"), F.count(F.lit(1)).alias("n"))
    cin = s["screenings"].agg(F.sum(as_cents_decimal("total_amount")).alias("a"), F.count(F.lit(1)).alias("n"))
    rev = s["reviews"].agg(F.avg("rating").alias("r"))
    u = (shop.select("a", "n", F.lit(None).cast("double").alias("r"))
         .unionByName(cin.select("a", "n", F.lit(None).cast("double").alias("r")))
         .unionByName(rev.select(F.lit(None).cast("decimal(30,2)").alias("a"), F.lit(None).cast("long").alias("n"), "r")))
    return u.agg(F.coalesce(F.sum("a").cast("double"), F.lit(0.0)).alias("total_revenue"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_transactions"),
                 F.coalesce(F.round(F.max("r"), 2), F.lit(0.0)).alias("customer_satisfaction"))


def period_revenue(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily, weekly (Monday start) and monthly revenue, transactions and customers in one result.

    Each sale is expanded to its three periods and aggregated once (one shuffle for all grains).
    """
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    d = F.to_date("sale_ts")
    periods = F.array(
        F.struct(F.lit("day").alias("grain"), d.alias("period_start")),
        F.struct(F.lit("week").alias("grain"), F.date_trunc("week", "sale_ts").cast("date").alias("period_start")),
        F.struct(F.lit("month").alias("grain"), F.trunc(d, "month").alias("period_start")))
    e = tx.select(F.explode(periods).alias("p"), "final_amount", "customer_id").select("p.*", "final_amount", "customer_id")
    return e.groupBy("grain", "period_start").agg(
        F.round(F.sum(as_cents_decimal("final_amount")).cast("double"), 2).alias("revenue"),
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct(F.when(known_customer(), F.col("customer_id"))).alias("customers"))


def growth_trends(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Month-over-month change of revenue, customers and units, months without sales filled with 0."""
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    m = tx.withColumn("month", F.trunc(F.to_date("sale_ts"), "month"))
    g = materialize(m.groupBy("month").agg(F.sum(as_cents_decimal("final_amount")).alias("rev"),
                                           F.count_distinct(F.when(known_customer(), F.col("customer_id"))).alias("customers"),
                                           F.sum("quantity").alias("units")))
    span = g.agg(F.min("month").alias("a"), F.max("month").alias("b"))
    months = span.select(F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    j = months.join(g, "month", "left").select(
        "month", F.coalesce(F.col("rev").cast("double"), F.lit(0.0)).alias("revenue"),
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"))
    # One row per month remains, so this single ordered window is bounded by the month count.
    w = Window.orderBy("month")
    for c in ("revenue", "customers", "units"):
        j = j.withColumn(f"_p_{c}", F.lag(c).over(w))
    return j.select("month", "revenue", "customers", "units",
                    _change_pct("revenue", "_p_revenue").alias("revenue_change_pct"),
                    _change_pct("customers", "_p_customers").alias("customers_change_pct"),
                    _change_pct("units", "_p_units").alias("units_change_pct"))


def product_performance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Units and revenue by category and title with category subtotals and a grand total (rollup)."""
    f = star_inputs(spark, data_dir, as_of)["sales_fact"]
    r = f.rollup("category", "anime_title_id").agg(
        F.grouping_id().alias("_g"), F.sum("quantity").cast("long").alias("units"),
        F.sum(as_cents_decimal("final_amount")).alias("rev"), F.count(F.lit(1)).alias("transactions"))
    level = F.when(F.col("_g") == 0, 0).when(F.col("_g") == 1, 1).otherwise(2)
    return r.select(level.alias("level"), "category", "anime_title_id", "units",
                    F.round(F.col("rev").cast("double"), 2).alias("revenue"), "transactions")


def review_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Review count, mean rating and sentiment counts by product category and overall."""
    s = load_silver(spark, data_dir, as_of)
    cat = read_table(spark, data_dir, "product_catalog").select("product_id", strip("category").alias("category"))
    r = s["reviews"].join(cat, "product_id", "left")
    lab = F.col("sentiment_label")
    g = r.rollup("category").agg(
        F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("reviews"), F.round(F.avg("rating"), 2).alias("avg_rating"),
        F.count_if(lab == "positive").alias("positive"), F.count_if(lab == "negative").alias("negative"),
        F.count_if(lab == "neutral").alias("neutral"))
    return g.select(F.col("_g").cast("int").alias("level"), "category", "reviews", "avg_rating", "positive", "negative", "neutral")


def daily_sales_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, transactions, units and basket size by date, product category and customer segment."""
    from shopreel.plans.customers import enriched_sales
    e = enriched_sales(spark, data_dir, as_of)
    g = e.groupBy("date_key", "category", "segment").agg(
        F.sum(as_cents_decimal("final_amount")).alias("rev"), F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("long").alias("units"))
    return g.select("date_key", "category", "segment", F.col("rev").cast("double").alias("revenue"), "transactions",
                    "units", F.round(F.col("units") / F.col("transactions"), 2).alias("basket_size"))


def sales_by_store_channel(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, transactions and units per day, store location and channel."""
    tx = load_silver(spark, data_dir, as_of)["transactions"]
    return tx.groupBy("date_key", "store_location", "channel").agg(
        F.sum(as_cents_decimal("final_amount")).cast("double").alias("revenue"), F.count("*").alias("transactions"), F.sum("quantity").alias("units"))


def revenue_restatement(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each day's revenue as known when the day closed, against its final value.

    A copy of a sale stands from its arrival until the next copy arrives. It counts as known at the
    close of its own day if the day's end lies in that span, and as final if no copy follows.
    """
    order = Window.partitionBy("transaction_id").orderBy("ingestion_timestamp", "partition", "offset")
    copies = read_table(spark, data_dir, "pos_bronze").withColumns({
        "_next": F.lead("ingestion_timestamp").over(order), "_is_latest": F.lit(True)})
    routed = route_sale_copies(copies).withColumn("_last", F.col("_next").isNull())
    close = F.date_trunc("day", "sale_ts") + F.expr("INTERVAL 1 DAY")
    known = (F.col("ingestion_timestamp") < close) & (F.col("_last") | (F.col("_next") >= close))
    valid = routed.where("route = 'silver'").select(
        date_key("sale_ts").alias("date_key"), known.alias("first"), F.col("_last").alias("final"),
        as_cents_decimal(cents(F.col("quantity") * cents("unit_price"))).alias("amount"))

    def total(state: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(state), F.col("amount"))), F.lit(0).cast("decimal(30,2)"))

    days = valid.where("first OR final").groupBy("date_key").agg(
        F.count_if("first").alias("first_transactions"), total("first").alias("a"), F.count_if("final").alias("final_transactions"), total("final").alias("b"))
    change = (F.col("b") - F.col("a")).cast("double")
    return days.select("date_key", "first_transactions", F.col("a").cast("double").alias("first_revenue"), "final_transactions",
                       F.col("b").cast("double").alias("final_revenue"), change.alias("restated_revenue"),
                       F.when(F.col("a") != 0, change / F.col("a").cast("double") * 100).alias("restated_pct"))
