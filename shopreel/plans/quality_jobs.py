"""Data-quality jobs over the landed feeds: profiles, scorecard, reconciliation and monitoring."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.json import is_json_object
from shopreel.functions.money import percent
from shopreel.functions.times import HOUR_MICROS, as_timestamp, delay_micros, event_time
from shopreel.operators import quality
from shopreel.plans.silver import booking_rules, delivery_rules, review_rules, route_bookings, route_deliveries, \
    route_reviews, route_sales, sales_rules
from shopreel.sources.tables import FEED_EVENT_TIME, FEED_IDS, FEED_TABLES, TOPIC_TABLES, read_table

FEEDS = list(FEED_TABLES)  # sales, bookings, deliveries, reviews


def null_profile(spark: SparkSession, data_dir: str, table: str = "pos_bronze") -> DataFrame:
    """NULL count and percentage of every column of a table."""
    return quality.null_profile(read_table(spark, data_dir, table))


def duplicate_profile(spark: SparkSession, data_dir: str, table: str = "pos_bronze",
                      keys: tuple[str, ...] = ("transaction_id",)) -> DataFrame:
    """Total, unique and duplicate records of a table by its key columns."""
    return quality.duplicate_profile(read_table(spark, data_dir, table), list(keys))


def freshness_profile(spark: SparkSession, data_dir: str, table: str = "pos_bronze", ts: str = "ingestion_timestamp",
                      as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """Share of records within the last ``hours`` before ``as_of``."""
    return quality.freshness_profile(read_table(spark, data_dir, table), ts, as_timestamp(as_of), hours)


def range_profile(spark: SparkSession, data_dir: str, table: str = "review_bronze", column: str = "rating",
                  lo: int = 1, hi: int = 5) -> DataFrame:
    """Valid and invalid counts of a column against inclusive bounds."""
    return quality.range_profile(read_table(spark, data_dir, table), column, lo, hi)


def column_profile(spark: SparkSession, data_dir: str, table: str = "pos_bronze",
                   columns: tuple[str, ...] = ("quantity", "unit_price")) -> DataFrame:
    """Count, distinct, min, max, mean, deviation and exact quartiles of numeric columns."""
    return quality.column_profile(read_table(spark, data_dir, table), list(columns))


# --------------------------------------------------------------------------- scorecard
# The accuracy rules of each feed that read bronze columns only (event times belong to timeliness).
ACCURACY_RULES = {
    "sales": (sales_rules, ["quantity_positive", "unit_price_positive"]),
    "bookings": (booking_rules, ["seats_booked_1_to_10", "ticket_price_positive"]),
    "deliveries": (delivery_rules, ["quantity_received_positive", "unit_cost_positive"]),
    "reviews": (review_rules, ["rating_1_to_5"]),
}
METRICS = ["completeness", "accuracy", "consistency", "timeliness"]


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def _share(c: str):
    return F.when(F.col("n") > 0, F.col(c) * 100.0 / F.col("n")).otherwise(F.lit(0.0))


def feed_scores(bronze: DataFrame, feed: str) -> DataFrame:
    table = FEED_TABLES[feed]
    idc, tsc = FEED_IDS[table], FEED_EVENT_TIME[table]
    ok = F.lit(True)
    rules, names = ACCURACY_RULES[feed]
    for name in names:
        ok = ok & F.coalesce(rules()[name], F.lit(False))
    ts = event_time(tsc)
    timely = ts.isNotNull() & (delay_micros("ingestion_timestamp", ts) <= 48 * HOUR_MICROS)
    # One scan: distinct ids count NULL as one more group, as the duplicate profile does.
    j = bronze.agg(F.count(F.lit(1)).alias("n"), F.count_if(_filled(idc) & _filled(tsc)).alias("c"),
                   F.count_if(ok).alias("a"), F.count_if(timely).alias("t"),
                   (F.count_distinct(idc) + F.max(F.col(idc).isNull().cast("int"))).alias("u"))
    dup = F.when(F.col("n") > 0, (F.col("n") - F.col("u")) * 100.0 / F.col("n")).otherwise(F.lit(0.0))
    return j.select(F.lit(feed).alias("feed"), _share("c").alias("completeness"), _share("a").alias("accuracy"),
                    (100.0 - dup).alias("consistency"), _share("t").alias("timeliness"))


def scorecard(feeds: dict[str, DataFrame], threshold: float = 95.0) -> DataFrame:
    parts = [feed_scores(df, f) for f, df in feeds.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    overall = sum(F.col(m) for m in METRICS) / len(METRICS)
    u = u.withColumn("overall", overall)
    for m in METRICS + ["overall"]:
        u = u.withColumn(m, F.round(m, 2))
    failing = F.array_sort(F.array_compact(F.array(*[F.when(F.col(m) < threshold, F.lit(m)) for m in METRICS])))
    return u.withColumn("failing", failing).withColumn(
        "status", F.when(F.size("failing") > 0, "warning").otherwise("passed"))


def quality_scorecard_gate(spark: SparkSession, data_dir: str, threshold: float = 95.0) -> DataFrame:
    """Completeness, accuracy, consistency and timeliness per bronze feed, with a warning gate."""
    return scorecard({f: read_table(spark, data_dir, t) for f, t in FEED_TABLES.items()}, threshold)


# --------------------------------------------------------------------------- reconciliation
def route_counts(routed: DataFrame, feed: str) -> DataFrame:
    r = F.col("route")
    return routed.agg(
        F.count(F.lit(1)).alias("bronze_rows"), F.count_if(r == "superseded").alias("superseded"),
        F.count_if(r == "silver").alias("silver_rows"), F.count_if(r == "quarantine").alias("quarantined"),
        F.count_if(r == "rejected").alias("rejected"), F.count_if(r == "filtered").alias("filtered"),
    ).select(F.lit(feed).alias("feed"), "*")


def latest_route_counts(bronze: DataFrame, latest_routed: DataFrame, feed: str) -> DataFrame:
    """``route_counts`` from the routes of latest copies only.

    Every id has one latest copy, so the superseded count is the bronze row count minus the
    latest-copy count. Both come from one aggregation over the two inputs side by side; no
    row is ranked against the other copies of its id.
    """
    tagged = (bronze.select(F.lit(True).alias("_bronze"), F.lit(None).cast("string").alias("route"))
              .unionByName(latest_routed.select(F.lit(False).alias("_bronze"), "route")))
    r = F.col("route")
    c = tagged.agg(
        F.count_if(F.col("_bronze")).alias("bronze_rows"), F.count_if(~F.col("_bronze")).alias("_latest"),
        F.count_if(r == "silver").alias("silver_rows"), F.count_if(r == "quarantine").alias("quarantined"),
        F.count_if(r == "rejected").alias("rejected"), F.count_if(r == "filtered").alias("filtered"))
    return c.select(F.lit(feed).alias("feed"), "bronze_rows", (F.col("bronze_rows") - F.col("_latest")).alias("superseded"),
                    "silver_rows", "quarantined", "rejected", "filtered")


def reconcile(routed: dict[str, DataFrame], counted: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per-feed route counts (from fully routed feeds, or counts already taken) and their total."""
    parts = [route_counts(df, f) for f, df in routed.items()] + list((counted or {}).values())
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    cols = ["bronze_rows", "superseded", "silver_rows", "quarantined", "rejected", "filtered"]
    total = u.agg(*[F.sum(c).alias(c) for c in cols]).select(F.lit(None).cast("string").alias("feed"), *cols)
    u = u.unionByName(total)
    law = F.col("bronze_rows") == (F.col("superseded") + F.col("silver_rows") + F.col("quarantined")
                                   + F.col("rejected") + F.col("filtered"))
    return u.select("feed", *[F.col(c).cast("long") for c in cols], law.alias("balanced"))


# --------------------------------------------------------------------------- orphans
STAR_EDGES = [
    ("pos_bronze", "product_id", "product_catalog", "product_id"),
    ("delivery_bronze", "product_id", "product_catalog", "product_id"),
    ("review_bronze", "product_id", "product_catalog", "product_id"),
    ("stock_movements", "product_id", "product_catalog", "product_id"),
    ("pos_bronze", "customer_id", "customer_snapshots", "customer_id"),
    ("booking_bronze", "customer_id", "customer_snapshots", "customer_id"),
    ("review_bronze", "customer_id", "customer_snapshots", "customer_id"),
    ("booking_bronze", "theater_id", "theaters", "theater_id"),
    ("product_catalog", "anime_title_id", "title_schedule", "anime_id"),
]


def edge_values(df: DataFrame, edges: list[tuple[str, str]]) -> DataFrame:
    """(edge, key_value) for every non-NULL value of the listed columns: one pass over the table."""
    pairs = F.explode(F.array(*[F.struct(F.lit(name).alias("edge"), F.col(col).cast("string").alias("key_value"))
                                for name, col in edges]))
    return df.select(pairs.alias("p")).select("p.*").where(F.col("key_value").isNotNull())


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign-key values with no reference row, per edge of the star.

    Each table is scanned once, its foreign-key columns unpivoted into (edge, value) pairs and
    counted per pair (a combinable aggregate); one anti-join against the reference keys of
    every edge then keeps the orphans.
    """
    by_table: dict[str, list[tuple[str, str]]] = {}
    refs: dict[tuple[str, str], list[str]] = {}
    for t, c, rt, rc in STAR_EDGES:
        by_table.setdefault(t, []).append((f"{t}.{c}", c))
        refs.setdefault((rt, rc), []).append(f"{t}.{c}")
    facts = None
    for t, edges in by_table.items():
        part = edge_values(read_table(spark, data_dir, t), edges)
        facts = part if facts is None else facts.unionByName(part)
    counts = facts.groupBy("edge", "key_value").agg(F.count(F.lit(1)).alias("rows"))
    keys = None
    for (rt, rc), edge_names in refs.items():
        vals = read_table(spark, data_dir, rt).select(F.col(rc).cast("string").alias("key_value")).where(
            F.col("key_value").isNotNull()).distinct()
        part = vals.select(F.explode(F.array(*[F.lit(e) for e in edge_names])).alias("edge"), "key_value")
        keys = part if keys is None else keys.unionByName(part)
    return counts.join(keys, ["edge", "key_value"], "left_anti").select("edge", "key_value", "rows")


# --------------------------------------------------------------------------- lateness
def lateness_rows(bronze: DataFrame, feed: str) -> DataFrame:
    table = FEED_TABLES[feed]
    ts = event_time(FEED_EVENT_TIME[table])
    d = delay_micros("ingestion_timestamp", ts)
    route = (F.when(ts.isNull() | (d > 48 * HOUR_MICROS), "quarantine").when(d > 2 * HOUR_MICROS, "late")
             .otherwise("on_time"))
    return bronze.select(F.lit(feed).alias("feed"), F.to_date("ingestion_timestamp").alias("arrival_date"),
                         route.alias("route"), d.alias("delay_us"))


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and quarantine rates, worst delay and on-time share per feed and arrival day."""
    parts = [lateness_rows(read_table(spark, data_dir, t), f) for f, t in FEED_TABLES.items()]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    g = u.groupBy("feed", "arrival_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("route") == "late").alias("l"),
        F.count_if(F.col("route") == "quarantine").alias("q"), F.count_if(F.col("route") == "on_time").alias("o"),
        F.max("delay_us").alias("w"))
    return g.select("feed", "arrival_date", "rows", percent("l", "rows").alias("late_pct"),
                    percent("q", "rows").alias("quarantine_pct"), percent("o", "rows").alias("on_time_pct"),
                    F.round(F.col("w") / F.lit(float(HOUR_MICROS)), 2).alias("worst_delay_hours"))


# --------------------------------------------------------------------------- topic log
def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and undecodable messages per topic, plus a total row (topic NULL)."""
    log = read_table(spark, data_dir, "topic_messages")
    return (log.rollup("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes"),
        F.count_if(~is_json_object("value")).alias("errors")))


def topic_health(spark: SparkSession, data_dir: str, max_lag: int = 100) -> DataFrame:
    """Per topic: messages, lag of bronze behind the log (Σ over partitions) and a status."""
    log = read_table(spark, data_dir, "topic_messages")
    newest = log.groupBy("topic", "partition").agg(F.max("offset").alias("newest"), F.count(F.lit(1)).alias("n"))
    ingested = None
    for topic, table in TOPIC_TABLES.items():
        part = (read_table(spark, data_dir, table).groupBy("partition").agg(F.max("offset").alias("ingested"))
                .select(F.lit(topic).alias("topic"), "partition", "ingested"))
        ingested = part if ingested is None else ingested.unionByName(part)
    j = newest.join(ingested, ["topic", "partition"], "left")
    lag = F.greatest(F.col("newest") - F.coalesce("ingested", F.lit(-1)), F.lit(0))
    per_topic = j.groupBy("topic").agg(F.sum(lag).alias("lag"), F.sum("n").alias("messages"))
    topics = spark.createDataFrame([(t,) for t in TOPIC_TABLES], "topic string")
    out = topics.join(per_topic, "topic", "left").select(
        "topic", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
        F.coalesce("lag", F.lit(0)).cast("long").alias("lag"))
    return out.withColumn("status", F.when((F.col("messages") > 0) & (F.col("lag") < max_lag), "healthy").otherwise("warning"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row accounted for as superseded, silver, quarantined, rejected or filtered."""
    feeds = {"sales": ("pos_bronze", route_sales), "bookings": ("booking_bronze", route_bookings),
             "deliveries": ("delivery_bronze", route_deliveries), "reviews": ("review_bronze", route_reviews)}
    counted = {}
    for feed, (table, route) in feeds.items():
        bronze = read_table(spark, data_dir, table)
        counted[feed] = latest_route_counts(bronze, route(bronze, superseded=False), feed)
    return reconcile({}, counted)
