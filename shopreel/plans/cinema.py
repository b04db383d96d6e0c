"""Cinema marts: capacity, peak hours, occupancy, genres, popularity and show performance."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import as_cents_decimal, decimal_ratio
from shopreel.functions.text import strip
from shopreel.operators.ranking import top_k, top_k_per_group
from shopreel.operators.stats import guarded_corr
from shopreel.plans.dimensions import title_name_key
from shopreel.plans.facts import star_inputs
from shopreel.plans.silver import load_silver
from shopreel.sources.tables import read_table


def first_genre(genre: str = "genre") -> F.Column:
    g = strip(F.split(F.col(genre), r"\|").getItem(0))
    return F.when(g != "", g)


def capacity_check(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Screenings (theater and start time) that sold more seats than the theater holds."""
    scr = load_silver(spark, data_dir, as_of)["screenings"]
    th = read_table(spark, data_dir, "theaters").select("theater_id", "capacity")
    g = scr.groupBy("theater_id", "screening_ts").agg(F.sum("seats_booked").cast("long").alias("seats_sold"))
    j = g.join(th, "theater_id")
    return j.where(F.col("seats_sold") > F.col("capacity")).select(
        "theater_id", "screening_ts", "seats_sold", "capacity", (F.col("seats_sold") - F.col("capacity")).alias("excess"))


def peak_slots(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 2) -> DataFrame:
    """Each theater's k busiest hours of the day by seats sold (ties by earlier hour)."""
    scr = load_silver(spark, data_dir, as_of)["screenings"]
    g = scr.groupBy("theater_id", F.hour("screening_ts").alias("hour_of_day")).agg(
        F.sum("seats_booked").cast("long").alias("seats"))
    t = top_k_per_group(g, k, ["theater_id"], [F.col("seats").desc(), F.col("hour_of_day").asc()])
    return t.select("theater_id", "rank", "hour_of_day", "seats")


def hourly_cinema_metrics(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tickets, revenue and seat occupancy by hour, theater and genre."""
    att = star_inputs(spark, data_dir, as_of)["attendance_titled"]
    th = read_table(spark, data_dir, "theaters").select("theater_id", "capacity")
    a = att.join(th, "theater_id").withColumn("hour", F.date_trunc("hour", "screening_ts")).withColumn("g", first_genre())
    grp = a.groupBy("hour", "theater_id", F.col("g").alias("genre")).agg(
        F.sum("seats_booked").cast("long").alias("tickets"), F.sum(as_cents_decimal("total_amount")).alias("rev"),
        F.count_distinct("screening_ts").alias("shows"), F.max("capacity").alias("capacity"))
    return grp.select("hour", "theater_id", "genre", "tickets", F.col("rev").cast("double").alias("revenue"),
                      F.round(F.col("tickets") / (F.col("capacity") * F.col("shows")), 4).alias("occupancy"))


def genre_rankings(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Genres ranked by seats sold (dense rank), each booking counted once per distinct genre."""
    att = star_inputs(spark, data_dir, as_of)["attendance_titled"].where(F.col("anime_title_id").isNotNull())
    pieces = F.array_distinct(F.filter(F.transform(F.split("genre", r"\|"), lambda x: strip(x)), lambda x: x != ""))
    e = att.select("seats_booked", F.explode(pieces).alias("genre"))
    g = e.groupBy("genre").agg(F.sum("seats_booked").cast("long").alias("seats"), F.count(F.lit(1)).alias("bookings"))
    # One row per genre remains; the ranking window runs over that small aggregate.
    w = Window.orderBy(F.col("seats").desc())
    return g.withColumn("rank", F.dense_rank().over(w).cast("int"))


def popularity_score(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Titles scored 0-100 by seats sold relative to the other titles of the same month."""
    att = star_inputs(spark, data_dir, as_of)["attendance_titled"].where(F.col("anime_title_id").isNotNull())
    g = att.groupBy(F.trunc(F.to_date("screening_ts"), "month").alias("month"), "anime_title_id").agg(
        F.sum("seats_booked").cast("long").alias("seats")).where(F.col("seats") > 0)
    w = Window.partitionBy("month").orderBy("seats")
    r = g.withColumn("_r", F.rank().over(w)).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("month")))
    score = F.when(F.col("_n") == 1, F.lit(100)).otherwise(F.round(100.0 * (F.col("_r") - 1) / (F.col("_n") - 1), 0))
    return r.select("month", "anime_title_id", "seats", score.cast("int").alias("score"))


def top_rated_titles(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 3) -> DataFrame:
    """The k titles with the best mean review rating, with tickets sold."""
    s = star_inputs(spark, data_dir, as_of)
    names = (read_table(spark, data_dir, "title_schedule").groupBy(title_name_key("title").alias("_name"))
             .agg(F.min("anime_id").alias("anime_title_id")))
    rev = s["reviews"].join(names, title_name_key("anime_title") == F.col("_name"))
    r = rev.groupBy("anime_title_id").agg(F.round(F.avg("rating"), 2).alias("avg_rating"), F.count(F.lit(1)).alias("reviews"))
    tickets = s["attendance_fact"].where(F.col("anime_title_id").isNotNull()).groupBy("anime_title_id").agg(
        F.sum("seats_booked").cast("long").alias("tickets"))
    j = r.join(tickets, "anime_title_id", "left").withColumn("tickets", F.coalesce("tickets", F.lit(0)).cast("long"))
    t = top_k(j, k, [F.col("avg_rating").desc(), F.col("reviews").desc(), F.col("anime_title_id").asc()])
    return t.select("rank", "anime_title_id", "avg_rating", "reviews", "tickets")


def show_performance(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Attendance, revenue, concessions per seat and the seats-to-concessions correlation by genre and title."""
    att = star_inputs(spark, data_dir, as_of)["attendance_titled"].where(F.col("anime_title_id").isNotNull())
    a = att.withColumn("g", first_genre())
    g = a.groupBy(F.col("g").alias("genre"), "anime_title_id").agg(
        F.count(F.lit(1)).alias("bookings"), F.sum("seats_booked").cast("long").alias("seats"),
        F.sum(as_cents_decimal("total_amount")).alias("rev"),
        F.sum(F.coalesce(as_cents_decimal("concession_amount"), F.lit(0))).alias("conc"),
        guarded_corr(F.col("seats_booked"), F.col("concession_amount")).alias("seat_concession_corr"))
    return g.select("genre", "anime_title_id", "bookings", "seats", F.col("rev").cast("double").alias("revenue"),
                    decimal_ratio("conc", "seats").alias("concessions_per_seat"),
                    "seat_concession_corr")
