"""Bronze → silver: de-duplicate, parse event times, route by lateness, validate, compute.

Each feed is routed in one pass over its latest-copy window. Every bronze row ends in exactly
one place, which makes the layers reconcilable:

    bronze rows = superseded copies + silver + quarantined + rejected + filtered

* ``superseded``: not the latest copy of its id.
* ``quarantine``: event time unparsable or more than 48 hours before arrival (sales, bookings).
* ``filtered``: a delivery whose status is not accepted.
* ``rejected``: fails a validation rule; ``failed_rules`` lists every failed rule.
* ``silver``: the rest, projected to the silver schema.
"""
from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.lexicon import sentiment_hits
from shopreel.functions.money import cents
from shopreel.functions.text import canonical_label, norm_label, squeeze_spaces, strip, trimmed_or_unknown
from shopreel.functions.times import HOUR_MICROS, as_timestamp, date_key, delay_micros, event_time
from shopreel.operators.dedupe import flag_latest, latest_copy
from shopreel.session import run_folder, stored
from shopreel.sources.tables import read_table
from shopreel.sources.upkeep import read_written, replace_days

QUARANTINE_HOURS = 48
LATE_HOURS = 2


def _failed_rules(rules: dict[str, Column]) -> Column:
    """Array of the names of the rules whose predicate fails (a NULL predicate fails)."""
    return F.array_compact(F.array(*[F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()]))


def apply_rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Add ``failed_rules`` (names of failed rules; a NULL predicate fails) and ``passes_rules``."""
    return df.withColumn("failed_rules", _failed_rules(rules)).withColumn("passes_rules", F.size("failed_rules") == 0)


def copies(bronze: DataFrame, key: str, superseded: bool | None) -> DataFrame:
    """The rows to route, with ``_is_latest``.

    With ``superseded`` every bronze row is kept and the latest copy of each id is flagged.
    Without, only latest copies are kept: silver, quarantine and rejected rows are all latest
    copies, and the top-1 selection is pruned map-side before its single shuffle. With None, the rows
    are taken for latest copies as they are.
    """
    if superseded is None:
        return bronze.withColumn("_is_latest", F.lit(True))
    if superseded:
        return flag_latest(bronze, [key])
    return latest_copy(bronze, [key]).withColumn("_is_latest", F.lit(True))


def _route(latest: Column, quarantine: Column | None, rules: Column, filtered: Column | None = None) -> Column:
    r = F.when(~latest, F.lit("superseded"))
    if filtered is not None:
        r = r.when(filtered, F.lit("filtered"))
    if quarantine is not None:
        r = r.when(quarantine, F.lit("quarantine"))
    return r.when(F.size(rules) > 0, F.lit("rejected")).otherwise(F.lit("silver"))


# --------------------------------------------------------------------------- sales
def sales_rules() -> dict[str, Column]:
    return {
        "quantity_positive": F.col("quantity") > 0,
        "unit_price_positive": F.col("unit_price") > 0,
    }

SILVER_TRANSACTION_COLUMNS = [
    "transaction_id", "customer_id", "product_id", "quantity", "unit_price", "total_amount",
    "discount_amount", "final_amount", "sale_ts", "date_key", "channel", "store_location",
    "is_late_arrival", "processed_at",
]


def route_sales(bronze: DataFrame, superseded: bool | None = True) -> DataFrame:
    """Every bronze sales row with ``sale_ts``, ``delay_us``, ``failed_rules`` and ``route``."""
    return route_sale_copies(copies(bronze, "transaction_id", superseded))


def route_sale_copies(df: DataFrame) -> DataFrame:
    """``route_sales`` for copies that carry ``_is_latest`` already."""
    df = df.withColumn("sale_ts", event_time("timestamp"))
    df = df.withColumn("delay_us", delay_micros("ingestion_timestamp", "sale_ts"))
    df = df.withColumn("failed_rules", _failed_rules(sales_rules()))
    quarantine = F.col("sale_ts").isNull() | (F.col("delay_us") > QUARANTINE_HOURS * HOUR_MICROS)
    return df.withColumn("route", _route(F.col("_is_latest"), quarantine, F.col("failed_rules")))


def project_transactions(routed: DataFrame, as_of: str = DEFAULT_AS_OF, also: Iterable[str] = ()) -> DataFrame:
    """The silver rows among routed sales, with the bronze columns ``also`` at the end."""
    price = cents("unit_price")
    total = cents(F.col("quantity") * price)
    return routed.where(F.col("route") == "silver").select(
        "transaction_id", "customer_id", "product_id", "quantity",
        price.alias("unit_price"),
        total.alias("total_amount"),
        F.lit(0.0).alias("discount_amount"),
        total.alias("final_amount"),
        "sale_ts",
        date_key("sale_ts").alias("date_key"),
        trimmed_or_unknown("channel").alias("channel"),
        trimmed_or_unknown("store_location").alias("store_location"),
        (F.col("delay_us") > LATE_HOURS * HOUR_MICROS).alias("is_late_arrival"),
        as_timestamp(as_of).alias("processed_at"), *also,
    )


def silver_transactions(bronze: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return project_transactions(route_sales(bronze, superseded=False), as_of)


# --------------------------------------------------------------------------- bookings
def booking_rules() -> dict[str, Column]:
    return {
        "seats_booked_1_to_10": F.col("seats_booked").between(1, 10),
        "ticket_price_positive": F.col("ticket_price") > 0,
    }

SILVER_SCREENING_COLUMNS = [
    "booking_id", "customer_id", "anime_title", "screening_ts", "date_key", "ticket_type",
    "seats_booked", "ticket_price", "total_ticket_amount", "concession_amount", "total_amount",
    "theater_id", "payment_method", "processed_at",
]


def route_bookings(bronze: DataFrame, superseded: bool | None = True) -> DataFrame:
    df = copies(bronze, "booking_id", superseded)
    df = df.withColumn("screening_ts", event_time("screening_time"))
    df = df.withColumn("delay_us", delay_micros("ingestion_timestamp", "screening_ts"))
    df = df.withColumn("failed_rules", _failed_rules(booking_rules()))
    quarantine = F.col("screening_ts").isNull() | (F.col("delay_us") > QUARANTINE_HOURS * HOUR_MICROS)
    return df.withColumn("route", _route(F.col("_is_latest"), quarantine, F.col("failed_rules")))


def project_screenings(routed: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    price = cents("ticket_price")
    concession = cents("concession_amount")
    ticket_total = cents(F.col("seats_booked") * price)
    return routed.where(F.col("route") == "silver").select(
        "booking_id", "customer_id", "anime_title", "screening_ts",
        date_key("screening_ts").alias("date_key"),
        canonical_label("ticket_type").alias("ticket_type"),
        "seats_booked",
        price.alias("ticket_price"),
        ticket_total.alias("total_ticket_amount"),
        concession.alias("concession_amount"),
        cents(ticket_total + F.coalesce(concession, F.lit(0.0))).alias("total_amount"),
        "theater_id",
        canonical_label("payment_method").alias("payment_method"),
        as_timestamp(as_of).alias("processed_at"),
    )


def silver_screenings(bronze: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return project_screenings(route_bookings(bronze, superseded=False), as_of)


# --------------------------------------------------------------------------- deliveries
def delivery_rules() -> dict[str, Column]:
    return {
        "shipment_time_parsable": F.col("shipment_ts").isNotNull(),
        "quantity_received_positive": F.col("quantity_received") > 0,
        "unit_cost_positive": F.col("unit_cost") > 0,
    }

SILVER_INVENTORY_COLUMNS = [
    "update_id", "product_id", "supplier_id", "quantity_received", "unit_cost", "total_cost",
    "shipment_ts", "delivery_ts", "date_key", "warehouse_location", "is_late_arrival", "processed_at",
]


def route_deliveries(bronze: DataFrame, accepted: Iterable[str] = ("approved",), superseded: bool | None = True) -> DataFrame:
    accepted = [a.lower() for a in accepted]
    df = copies(bronze, "update_id", superseded)
    df = df.withColumn("shipment_ts", event_time("shipment_date"))
    df = df.withColumn("delivery_ts", event_time("expected_delivery"))
    df = df.withColumn("delay_us", delay_micros("ingestion_timestamp", "shipment_ts"))
    df = df.withColumn("failed_rules", _failed_rules(delivery_rules()))
    not_accepted = ~F.coalesce(norm_label("quality_status").isin(accepted), F.lit(False))
    return df.withColumn("route", _route(F.col("_is_latest"), None, F.col("failed_rules"), not_accepted))


def standard_supplier(c: str | Column) -> Column:
    """Supplier spellings such as ``sup001`` and ``SUP-001`` → ``SUP001``."""
    return F.regexp_replace(F.upper(F.col(c) if isinstance(c, str) else c), "-", "")


def project_inventory(routed: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return routed.where(F.col("route") == "silver").select(
        "update_id", "product_id",
        standard_supplier("supplier_id").alias("supplier_id"),
        "quantity_received", "unit_cost",
        cents(F.col("quantity_received") * F.col("unit_cost")).alias("total_cost"),
        "shipment_ts", "delivery_ts",
        date_key("shipment_ts").alias("date_key"),
        F.upper(strip("warehouse_location")).alias("warehouse_location"),
        (F.col("delay_us") > LATE_HOURS * HOUR_MICROS).alias("is_late_arrival"),
        as_timestamp(as_of).alias("processed_at"),
    )


def silver_inventory(bronze: DataFrame, as_of: str = DEFAULT_AS_OF, accepted: Iterable[str] = ("approved",)) -> DataFrame:
    return project_inventory(route_deliveries(bronze, accepted, superseded=False), as_of)


# --------------------------------------------------------------------------- reviews
def review_rules() -> dict[str, Column]:
    return {
        "rating_1_to_5": F.col("rating").between(1, 5),
        "review_time_parsable": F.col("review_ts").isNotNull(),
    }

SILVER_REVIEW_COLUMNS = [
    "review_id", "customer_id", "product_id", "anime_title", "rating", "review_text",
    "sentiment_score", "sentiment_label", "review_ts", "date_key", "verified_purchase",
    "helpful_votes", "processed_at",
]


def route_reviews(bronze: DataFrame, superseded: bool | None = True) -> DataFrame:
    df = copies(bronze, "review_id", superseded)
    df = df.withColumn("review_ts", event_time("review_date"))
    df = df.withColumn("failed_rules", _failed_rules(review_rules()))
    return df.withColumn("route", _route(F.col("_is_latest"), None, F.col("failed_rules")))


def score_and_label(pos: str = "positive_hits", neg: str = "negative_hits") -> tuple[Column, Column]:
    """Score = (pos − neg) ÷ (pos + neg), 0 without hits, and its sign as a label."""
    p, n = F.col(pos), F.col(neg)
    score = F.when(p + n > 0, (p - n).cast("double") / (p + n)).otherwise(F.lit(0.0))
    label = F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")
    return score, label


def project_reviews(routed: DataFrame, lexicon: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    df = sentiment_hits(routed.where(F.col("route") == "silver"), "review_id", "review_text", lexicon)
    score, label = score_and_label()
    return df.select(
        "review_id", "customer_id", "product_id", "anime_title", "rating",
        squeeze_spaces("review_text").alias("review_text"),
        score.alias("sentiment_score"), label.alias("sentiment_label"),
        "review_ts", date_key("review_ts").alias("date_key"),
        "verified_purchase", "helpful_votes",
        as_timestamp(as_of).alias("processed_at"),
    )


def silver_reviews(bronze: DataFrame, lexicon: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return project_reviews(route_reviews(bronze, superseded=False), lexicon, as_of)


# --------------------------------------------------------------------------- writing
def side_tables(routed: DataFrame) -> dict[str, DataFrame]:
    """Quarantine and rejected side tables of one routed feed (bronze columns kept)."""
    drop = ["_is_latest", "delay_us"]
    quarantine = routed.where(F.col("route") == "quarantine").drop(*drop, "failed_rules")
    rejected = routed.where(F.col("route") == "rejected").drop(*drop)
    return {"quarantine": quarantine, "rejected": rejected}


def write_silver(silver: DataFrame, path: str) -> None:
    """Write (or rewrite) a silver table partitioned by ``date_key``; days that lost all rows become empty."""
    replace_days(silver, path)


def write_side_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


# --------------------------------------------------------------------------- jobs
def _publish(silver: DataFrame, routed: DataFrame, out_root: str, columns: list[str]) -> DataFrame:
    write_silver(silver, f"{out_root}/silver")
    for name, df in side_tables(routed).items():
        write_side_table(df, f"{out_root}/{name}")
    return read_written(silver, f"{out_root}/silver").select(*columns)


def silver_transactions_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                              out_root: str | None = None) -> DataFrame:
    """Silver transactions from bronze sales.

    The job writes ``silver`` (partitioned by date_key), ``quarantine``, ``rejected`` (with
    ``failed_rules``) and ``late`` (2-48 h rows for reconciliation) under ``out_root``, by default
    a new folder in the cluster's shared folder, and returns the written silver table.
    """
    out_root = out_root or run_folder(spark, "silver_transactions")
    routed = stored(route_sales(read_table(spark, data_dir, "pos_bronze"), superseded=False), "routed")
    silver = project_transactions(routed, as_of)
    write_side_table(silver.where("is_late_arrival"), f"{out_root}/late")
    return _publish(silver, routed, out_root, SILVER_TRANSACTION_COLUMNS)


def silver_screenings_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            out_root: str | None = None) -> DataFrame:
    """Silver screenings from bronze bookings, with quarantine and rejected side tables."""
    out_root = out_root or run_folder(spark, "silver_screenings")
    routed = stored(route_bookings(read_table(spark, data_dir, "booking_bronze"), superseded=False), "routed")
    return _publish(project_screenings(routed, as_of), routed, out_root, SILVER_SCREENING_COLUMNS)


def silver_inventory_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                           accepted: Iterable[str] = ("approved",), out_root: str | None = None) -> DataFrame:
    """Silver inventory from bronze deliveries: accepted statuses only, validated.

    Deliveries of other statuses are counted per status in ``filtered_statuses``.
    """
    out_root = out_root or run_folder(spark, "silver_inventory")
    routed = stored(route_deliveries(read_table(spark, data_dir, "delivery_bronze"), accepted, superseded=False), "routed")
    filtered = routed.where("route = 'filtered'").groupBy(norm_label("quality_status").alias("quality_status"))
    write_side_table(filtered.agg(F.count("*").alias("deliveries")), f"{out_root}/filtered_statuses")
    return _publish(project_inventory(routed, as_of), routed, out_root, SILVER_INVENTORY_COLUMNS)


def silver_reviews_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         out_root: str | None = None) -> DataFrame:
    """Silver reviews with cleaned text and a lexicon sentiment score."""
    out_root = out_root or run_folder(spark, "silver_reviews")
    routed = stored(route_reviews(read_table(spark, data_dir, "review_bronze"), superseded=False), "routed")
    lexicon = read_table(spark, data_dir, "text_lexicon")
    return _publish(project_reviews(routed, lexicon, as_of), routed, out_root, SILVER_REVIEW_COLUMNS)


class LazyFrames(Mapping):
    """A mapping of named DataFrames, each planned only when first asked for."""

    def __init__(self, builders: dict[str, Callable[[], DataFrame]]):
        self._builders = builders
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def load_silver(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, written: str | None = None) -> LazyFrames:
    """The four silver tables, planned on first use.

    With ``written``, the folder that holds the builds' output (``<table>/silver``), they are read from
    there; otherwise they are plans over the landed bronze tables.
    """
    planned = LazyFrames({
        "transactions": lambda: silver_transactions(read_table(spark, data_dir, "pos_bronze"), as_of),
        "screenings": lambda: silver_screenings(read_table(spark, data_dir, "booking_bronze"), as_of),
        "inventory": lambda: silver_inventory(read_table(spark, data_dir, "delivery_bronze"), as_of),
        "reviews": lambda: silver_reviews(read_table(spark, data_dir, "review_bronze"),
                                          read_table(spark, data_dir, "text_lexicon"), as_of),
    })
    if written is None:
        return planned
    return LazyFrames({name: lambda name=name: read_written(planned[name], f"{written}/{name}/silver") for name in planned})
