"""Gold facts: sales, cinema attendance, review engagement, customer engagement, daily summary.

Facts are built from silver rows. Dimension look-ups join small, fixed reference tables
(Spark broadcasts them when their measured size is under the broadcast threshold and falls
back to a sort-merge join otherwise). Facts are aggregated before they meet each other.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import as_cents_decimal
from shopreel.functions.text import sha256_hex, strip
from shopreel.functions.times import date_key
from shopreel.operators.asof import join_as_of
from shopreel.plans.dimensions import calendar, title_dimension, title_lookup, title_name_key
from shopreel.plans.silver import LazyFrames, load_silver
from shopreel.session import materialize, run_folder
from shopreel.sources.tables import read_table
from shopreel.sources.upkeep import read_written, replace_days


def _written(spark: SparkSession, df: DataFrame, out_path: str | None, name: str) -> DataFrame:
    """Write a fact partitioned by ``date_key`` (to a new shared folder by default) and read it back."""
    path = out_path or run_folder(spark, name)
    replace_days(df, path)
    return read_written(df, path)


def known_customer(c: str = "customer_id") -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


# --------------------------------------------------------------------------- sales
FACT_SALES_COLUMNS = ["sales_key", "transaction_id", "customer_id", "product_id", "anime_title_id", "date_key",
                      "quantity", "unit_price", "total_amount", "discount_amount", "final_amount", "channel",
                      "store_location", "sale_ts", "processed_at"]


def sales_fact(transactions: DataFrame, catalog: DataFrame, with_category: bool = False) -> DataFrame:
    prod = catalog.select("product_id", "anime_title_id", strip("category").alias("category"))
    j = transactions.join(prod, "product_id", "left")
    cols = [sha256_hex("transaction_id").alias("sales_key"), *FACT_SALES_COLUMNS[1:]]
    return j.select(*cols, "category") if with_category else j.select(*cols)


def fact_sales_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, out_path: str | None = None,
                     silver: str | None = None) -> DataFrame:
    """One row per silver transaction with its product's title id and a hashed key.

    Like all fact builds, it reads written silver tables from the folder ``silver`` if given, else bronze.
    """
    s = load_silver(spark, data_dir, as_of, silver)["transactions"]
    return _written(spark, sales_fact(s, read_table(spark, data_dir, "product_catalog")), out_path, "fact_sales")


# --------------------------------------------------------------------------- attendance
FACT_ATTENDANCE_COLUMNS = ["attendance_key", "booking_id", "customer_id", "anime_title_id", "date_key", "theater_id",
                           "ticket_type", "seats_booked", "ticket_price", "total_ticket_amount", "concession_amount",
                           "total_amount", "payment_method", "screening_ts"]


def attendance_with_titles(screenings: DataFrame, titles: DataFrame) -> DataFrame:
    """Silver screenings with the title version valid at screening time (plus its genre, studio, season)."""
    lookup = title_lookup(titles)
    j = join_as_of(screenings, lookup, title_name_key("anime_title"), F.col("screening_ts"), "_name")
    return j.withColumn("attendance_key", sha256_hex("booking_id"))


def attendance_fact(screenings: DataFrame, titles: DataFrame) -> DataFrame:
    return attendance_with_titles(screenings, titles).select(*FACT_ATTENDANCE_COLUMNS)


def fact_cinema_attendance_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                 out_path: str | None = None, silver: str | None = None) -> DataFrame:
    """One row per silver booking, its title name resolved to the version valid at screening time."""
    scr = load_silver(spark, data_dir, as_of, silver)["screenings"]
    titles = title_dimension(read_table(spark, data_dir, "title_schedule"), as_of)
    return _written(spark, attendance_fact(scr, titles), out_path, "fact_attendance")


# --------------------------------------------------------------------------- reviews
def review_engagement_fact(reviews: DataFrame) -> DataFrame:
    title = strip("anime_title")
    return reviews.select(
        sha256_hex("review_id").alias("engagement_key"), "review_id", "customer_id",
        F.when(F.col("product_id").isNotNull(), "product").when(F.col("anime_title").isNotNull(), "title")
        .otherwise("none").alias("target_type"),
        F.when(F.col("product_id").isNotNull(), F.col("product_id")).otherwise(title).alias("target_id"),
        "rating", "sentiment_score", "sentiment_label",
        F.coalesce("helpful_votes", F.lit(0)).alias("helpful_votes"),
        "verified_purchase", "date_key", "review_ts",
    )


def fact_review_engagement_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                 out_path: str | None = None, silver: str | None = None) -> DataFrame:
    """One row per silver review as a customer-product or customer-title interaction."""
    rev = load_silver(spark, data_dir, as_of, silver)["reviews"]
    return _written(spark, review_engagement_fact(rev), out_path, "fact_reviews")


# --------------------------------------------------------------------------- activity log
ACTIVITY_COLUMNS = ["customer_id", "ts", "feed", "event_id", "anime_title_id", "amount", "rating"]


def activity_log(sales_f: DataFrame, attendance_f: DataFrame, reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Purchases, screenings and reviews as one log (a union; no fact meets another in a join)."""
    purchases = sales_f.select("customer_id", F.col("sale_ts").alias("ts"), F.lit("purchase").alias("feed"),
                               F.col("transaction_id").alias("event_id"), "anime_title_id",
                               F.col("final_amount").alias("amount"), F.lit(None).cast("int").alias("rating"))
    screenings = attendance_f.select("customer_id", F.col("screening_ts").alias("ts"), F.lit("screening").alias("feed"),
                                     F.col("booking_id").alias("event_id"), "anime_title_id",
                                     F.col("total_amount").alias("amount"), F.lit(None).cast("int").alias("rating"))
    prod = catalog.select("product_id", "anime_title_id")
    revs = reviews.join(prod, "product_id", "left").select(
        "customer_id", F.col("review_ts").alias("ts"), F.lit("review").alias("feed"),
        F.col("review_id").alias("event_id"), "anime_title_id",
        F.lit(None).cast("double").alias("amount"), "rating")
    return purchases.unionByName(screenings).unionByName(revs)


def star_inputs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, written: str | None = None) -> LazyFrames:
    """Silver tables, facts and the title dimension, each planned on first use."""
    silver = load_silver(spark, data_dir, as_of, written)
    frames: LazyFrames | None = None

    def get(name: str) -> DataFrame:
        return frames[name]

    frames = LazyFrames({
        "transactions": lambda: silver["transactions"],
        "screenings": lambda: silver["screenings"],
        "inventory": lambda: silver["inventory"],
        "reviews": lambda: silver["reviews"],
        "catalog": lambda: read_table(spark, data_dir, "product_catalog"),
        "titles": lambda: title_dimension(read_table(spark, data_dir, "title_schedule"), as_of),
        "sales_fact": lambda: sales_fact(get("transactions"), get("catalog"), with_category=True),
        "attendance_titled": lambda: attendance_with_titles(get("screenings"), get("titles")),
        "attendance_fact": lambda: get("attendance_titled").select(*FACT_ATTENDANCE_COLUMNS),
    })
    return frames


def customer_activity_log(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, silver: str | None = None) -> DataFrame:
    """One log of purchases, screenings and reviews with time, feed, event id, title, amount and rating."""
    s = star_inputs(spark, data_dir, as_of, silver)
    return activity_log(s["sales_fact"], s["attendance_fact"], s["reviews"], s["catalog"])


def activity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return customer_activity_log(spark, data_dir, as_of)


# --------------------------------------------------------------------------- engagement
def engagement_fact(log: DataFrame) -> DataFrame:
    """Per customer and day: counts, spend, rating, score, type and the dominant title.

    Two combinable aggregations: first per (customer, day, title), then per (customer, day).
    A hot customer (such as a shared walk-in account) is reduced map-side in both.
    """
    a = log.where(known_customer()).withColumn("date_key", date_key("ts"))
    is_p, is_s, is_r = (F.col("feed") == "purchase"), (F.col("feed") == "screening"), (F.col("feed") == "review")
    stage1 = a.groupBy("customer_id", "date_key", "anime_title_id").agg(
        F.count_if(is_p).alias("p"), F.count_if(is_s).alias("s"), F.count_if(is_r).alias("r"),
        F.sum(F.when(is_p, as_cents_decimal("amount"))).alias("ps"),
        F.sum(F.when(is_s, as_cents_decimal("amount"))).alias("ss"),
        F.sum(F.when(is_r, F.col("rating"))).alias("rs"), F.count(F.when(is_r, F.col("rating"))).alias("rn"),
    )
    title_n = F.col("p") + F.col("s")
    rank_key = F.when(F.col("anime_title_id").isNotNull() & (title_n > 0), F.struct((-title_n).alias("n"), F.col("anime_title_id")))
    g = stage1.groupBy("customer_id", "date_key").agg(
        F.sum("p").alias("purchase_count"), F.sum("s").alias("screening_count"), F.sum("r").alias("review_count"),
        F.sum("ps").alias("ps"), F.sum("ss").alias("ss"), F.sum("rs").alias("rs"), F.sum("rn").alias("rn"),
        F.min_by("anime_title_id", rank_key).alias("anime_title_id"),
    )
    feeds = (F.when(F.col("purchase_count") > 0, 1).otherwise(0) + F.when(F.col("screening_count") > 0, 1).otherwise(0)
             + F.when(F.col("review_count") > 0, 1).otherwise(0))
    etype = (F.when(feeds > 1, "multi").when(F.col("purchase_count") > 0, "purchase")
             .when(F.col("screening_count") > 0, "screening").otherwise("review"))
    return g.select(
        sha256_hex("customer_id", "date_key").alias("engagement_key"), "customer_id", "date_key", "anime_title_id",
        etype.alias("engagement_type"),
        F.col("purchase_count").cast("long"), F.coalesce(F.col("ps").cast("double"), F.lit(0.0)).alias("total_spent"),
        F.col("screening_count").cast("long"), F.coalesce(F.col("ss").cast("double"), F.lit(0.0)).alias("total_cinema_spent"),
        F.col("review_count").cast("long"),
        F.when(F.col("rn") > 0, F.col("rs") / F.col("rn")).alias("avg_rating"),
        (3 * F.col("purchase_count") + 2 * F.col("screening_count") + F.col("review_count")).cast("long").alias("engagement_score"),
    )


def fact_customer_engagement_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                   out_path: str | None = None, silver: str | None = None) -> DataFrame:
    """Per customer and day: purchases, spend, screenings, cinema spend, reviews, rating, score, title."""
    return _written(spark, engagement_fact(customer_activity_log(spark, data_dir, as_of, silver)), out_path, "fact_engagement")


# --------------------------------------------------------------------------- daily summary
def _day_sets(fact: DataFrame, item: str, sums: dict[str, Column], qty: Column) -> dict[str, DataFrame]:
    """Per-day totals, per-(day, item) quantities and per-(day, customer) rows of one fact.

    One ``GROUPING SETS`` aggregation: the fact is scanned once and its rows cross one
    shuffle after map-side partial aggregation of all three groupings. The aggregate (narrow,
    at most one row per day, (day, item) and (day, customer)) is stored once in the shared
    checkpoint folder; otherwise each of the three consumers would prune it differently and
    rescan the fact.
    """
    g = materialize(fact.groupingSets([["date_key"], ["date_key", item], ["date_key", "customer_id"]], "date_key", item, "customer_id").agg(
        F.grouping_id().alias("_g"), *[c.alias(n) for n, c in sums.items()], F.sum(qty).alias("_q")))
    # grouping_id bits, highest first, are set for the columns rolled up: (date_key, item, customer_id).
    return {
        "day": g.where(F.col("_g") == 3).select("date_key", *sums),
        "item": g.where((F.col("_g") == 1) & F.col(item).isNotNull()).select("date_key", item, "_q"),
        "customer": g.where((F.col("_g") == 2) & known_customer()).select("date_key", "customer_id"),
    }


def _top_per_day(per_item: DataFrame, item: str, out: str) -> DataFrame:
    """The item with the greatest quantity each day (ties: smallest item)."""
    return per_item.groupBy("date_key").agg(F.min_by(item, F.struct((-F.col("_q")).alias("q"), F.col(item))).alias(out))


def daily_summary(spark: SparkSession, sales_f: DataFrame, att_f: DataFrame, inventory: DataFrame, reviews: DataFrame,
                  holidays: DataFrame, start: str = "2025-01-01", end: str = "2025-06-30") -> DataFrame:
    """Every calendar day with shop, cinema, cross-channel, delivery and review measures.

    Each source is reduced to one row per day before the calendar join; customer overlap is
    computed from one (day, customer) aggregate with per-channel flags.
    """
    cal = calendar(spark, holidays, start, end).select("date_key", "full_date", "day_name", "is_weekend")
    shop_sets = _day_sets(sales_f, "product_id", {
        "shop_amt": F.sum(as_cents_decimal("final_amount")), "total_transactions": F.count(F.lit(1))}, F.col("quantity"))
    cin_sets = _day_sets(att_f, "anime_title_id", {
        "total_tickets_sold": F.sum(F.coalesce("seats_booked", F.lit(0))).cast("long"),
        "conc": F.sum(as_cents_decimal("concession_amount")), "cin_amt": F.sum(as_cents_decimal("total_amount"))},
        F.col("seats_booked"))
    shop, cin = shop_sets["day"], cin_sets["day"]
    top_p = _top_per_day(shop_sets["item"], "product_id", "top_selling_product")
    top_t = _top_per_day(cin_sets["item"], "anime_title_id", "top_anime_title")
    people = (shop_sets["customer"].select("date_key", "customer_id", F.lit(1).alias("shop"), F.lit(0).alias("cine"))
              .unionByName(cin_sets["customer"].select("date_key", "customer_id", F.lit(0).alias("shop"), F.lit(1).alias("cine")))
              .groupBy("date_key", "customer_id").agg(F.max("shop").alias("shop"), F.max("cine").alias("cine"))
              .groupBy("date_key").agg(F.sum("shop").cast("long").alias("unique_customers"),
                                       F.sum("cine").cast("long").alias("unique_cinema_customers"),
                                       F.count_if((F.col("shop") == 1) & (F.col("cine") == 1)).alias("cross_channel_customers"),
                                       F.count(F.lit(1)).alias("total_unique_customers")))
    inv = inventory.groupBy("date_key").agg(F.sum("quantity_received").cast("long").alias("inventory_received"),
                                            F.sum(as_cents_decimal("total_cost")).alias("inv_val"))
    rev = reviews.groupBy("date_key").agg(F.count(F.lit(1)).alias("total_reviews"), F.avg("rating").alias("avg_rating"))
    j = cal
    for part in (shop, cin, top_p, top_t, people, inv, rev):
        j = j.join(part, "date_key", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def zd(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return j.select(
        "date_key", "full_date", "day_name", "is_weekend",
        zd("shop_amt").alias("total_sales_amount"), z("total_transactions").alias("total_transactions"),
        z("unique_customers").alias("unique_customers"),
        F.when(F.col("total_transactions") > 0, F.col("shop_amt").cast("double") / F.col("total_transactions")).alias("avg_order_value"),
        "top_selling_product",
        z("total_tickets_sold").alias("total_tickets_sold"), zd("conc").alias("total_concessions"),
        zd("cin_amt").alias("total_cinema_revenue"), z("unique_cinema_customers").alias("unique_cinema_customers"),
        "top_anime_title",
        z("cross_channel_customers").alias("cross_channel_customers"),
        F.when(F.col("unique_customers") > 0, F.col("cross_channel_customers") / F.col("unique_customers")).alias("store_to_cinema_conversion_rate"),
        z("inventory_received").alias("inventory_received"), zd("inv_val").alias("inventory_value"),
        z("total_reviews").alias("total_reviews"), "avg_rating",
        (F.coalesce(F.col("shop_amt"), F.lit(0)) + F.coalesce(F.col("cin_amt"), F.lit(0))).cast("double").alias("total_revenue"),
        z("total_unique_customers").alias("total_unique_customers"),
    )


def fact_daily_summary_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             start: str = "2025-01-01", end: str = "2025-06-30", silver: str | None = None) -> DataFrame:
    """The daily business summary for every calendar day between ``start`` and ``end``."""
    s = star_inputs(spark, data_dir, as_of, silver)
    return daily_summary(spark, s["sales_fact"], s["attendance_fact"], s["inventory"], s["reviews"],
                         read_table(spark, data_dir, "holiday_dates"), start, end)
