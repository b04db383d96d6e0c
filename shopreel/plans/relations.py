"""How suppliers, titles, products and sign-up cohorts do over time, and how sales, screenings and reviews relate."""
from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import as_cents_decimal
from shopreel.functions.text import norm_label
from shopreel.functions.times import delay_micros, event_time
from shopreel.operators.dedupe import latest_copy
from shopreel.plans.columns import catalog_labels
from shopreel.plans.dimensions import latest_profiles, title_dimension
from shopreel.plans.facts import known_customer, review_engagement_fact, star_inputs
from shopreel.plans.silver import load_silver, project_transactions, route_sales, standard_supplier
from shopreel.session import stored
from shopreel.sources.tables import read_table

WALK_IN = "CU0000000000"


def supplier_scorecard(spark: SparkSession, data_dir: str, accepted: Iterable[str] = ("approved",)) -> DataFrame:
    """Deliveries, approval and rejection rates, mean lateness and mean unit cost per supplier."""
    d = latest_copy(read_table(spark, data_dir, "delivery_bronze"), ["update_id"])
    status = norm_label("quality_status")
    late = delay_micros("ingestion_timestamp", event_time("shipment_date")) / 3.6e9
    bought = (F.col("quantity_received") > 0) & (F.col("unit_cost") > 0)
    share = lambda ok: F.count_if(ok) / F.count("*") * 100
    return d.groupBy(standard_supplier("supplier_id").alias("supplier_id")).agg(
        F.count("*").alias("deliveries"), share(status.isin([a.lower() for a in accepted])).alias("approval_pct"),
        share(status == "rejected").alias("rejection_pct"), F.avg(late).alias("mean_late_hours"),
        (F.sum(F.when(bought, F.col("quantity_received") * F.col("unit_cost"))) / F.sum(F.when(bought, F.col("quantity_received")))).alias("mean_unit_cost"))


def title_lifecycle_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Bookings and seats of each title version before, during and after its broadcast window.

    Bookings are first added up per title and screening time, so only those totals meet the versions.
    """
    versions = title_dimension(read_table(spark, data_dir, "title_schedule"), as_of).select(
        "anime_title_id", "title_name", "effective_start", "effective_end", "broadcast_start_date", "broadcast_end_date")
    shows = (star_inputs(spark, data_dir, as_of)["attendance_fact"].where("anime_title_id IS NOT NULL")
             .groupBy(F.col("anime_title_id").alias("_id"), "screening_ts").agg(F.count("*").alias("bookings"), F.sum("seats_booked").alias("seats")))
    valid = (F.col("_id") == F.col("anime_title_id")) & (F.col("screening_ts") >= F.col("effective_start")) & (
        F.col("effective_end").isNull() | (F.col("screening_ts") < F.col("effective_end")))
    day = F.to_date("screening_ts")
    phase = (F.when(day < F.col("broadcast_start_date"), "before").when(day > F.col("broadcast_end_date"), "after")
             .when(day.isNotNull(), "during"))
    totals = [F.coalesce(F.sum(F.when(F.col("phase") == p, F.col(n))), F.lit(0)).alias(f"{n}_{p}")
              for p in ("before", "during", "after") for n in ("bookings", "seats")]
    return (versions.join(shows, valid, "left").withColumn("phase", phase)
            .groupBy("anime_title_id", "title_name", "effective_start", "broadcast_start_date", "broadcast_end_date").agg(*totals))


def cross_sell_pairs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, walk_in: str = WALK_IN) -> DataFrame:
    """Products bought together by one customer on one day, with rates in both directions and lift.

    A sale without a customer of its own is a basket by itself; it holds one product and so never
    enters the join that forms pairs.
    """
    tx = load_silver(spark, data_dir, as_of)["transactions"].where("product_id IS NOT NULL AND product_id != ''")
    own = F.coalesce(known_customer() & (F.col("customer_id") != walk_in), F.lit(False))
    tx = stored(tx.select("customer_id", "date_key", "product_id", own.alias("own")), "basket-sales")
    items = tx.where("own").select("customer_id", "date_key", "product_id").distinct()
    single = tx.where("NOT own")
    n_baskets = items.select("customer_id", "date_key").distinct().count() + single.count()
    baskets = items.select("product_id").unionByName(single.select("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    key = ["customer_id", "date_key"]
    pairs = (items.withColumnRenamed("product_id", "product_a").join(items.withColumnRenamed("product_id", "product_b"), key)
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("baskets_both")))
    for side in ("a", "b"):
        pairs = pairs.join(baskets.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"baskets_{side}")), f"product_{side}")
    a, b, both = (F.col(f"baskets_{x}") for x in ("a", "b", "both"))
    return pairs.select("product_a", "product_b", a, b, both, (both / a).alias("rate_a_to_b"), (both / b).alias("rate_b_to_a"),
                        (both * F.lit(n_baskets) / (a * b)).alias("lift"))


def cohort_retention(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of each sign-up cohort that is active in shop, cinema or reviews in each later month."""
    def month(c: str) -> F.Column:
        return F.trunc(F.to_date(c), "month")

    silver = load_silver(spark, data_dir, as_of)
    times = {"transactions": "sale_ts", "screenings": "screening_ts", "reviews": "review_ts"}
    active = None
    for table, ts in times.items():
        part = silver[table].select("customer_id", month(ts).alias("month")).distinct()
        active = part if active is None else active.unionByName(part)
    active = stored(active.distinct(), "active-months")
    members = latest_profiles(read_table(spark, data_dir, "customer_snapshots")).select("customer_id", month("signup_date").alias("cohort"))
    members = stored(members, "members")
    # Both sides hold one row per calendar month.
    grid = members.groupBy("cohort").agg(F.count("*").alias("members")).join(active.select("month").distinct(), F.col("month") >= F.col("cohort"))
    counts = active.join(members, "customer_id").groupBy("cohort", "month").agg(F.count("*").alias("active"))
    n = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(counts, ["cohort", "month"], "left").select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "members", n.alias("active"),
        (n / F.col("members") * 100).alias("retention_pct"))


def resolve_named_sales(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What the catalog knows about sales that name a product but carry no product id.

    A name may fit several products. A sale gets what all of them share: always the product if there is
    only one, often the title and category otherwise. Case and outer white space of names don't count.
    """
    routed = route_sales(read_table(spark, data_dir, "pos_bronze"), superseded=False)
    sales = project_transactions(routed, as_of, also=["product_name"]).where("product_id IS NULL OR product_id = ''")
    catalog = read_table(spark, data_dir, "product_catalog").select("product_id", "anime_title_id", norm_label("category").alias("category"))
    shared = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in ("product_id", "anime_title_id", "category")]
    names = (catalog.join(catalog_labels(spark, data_dir).select("product_id", norm_label("display_name").alias("_name")), "product_id")
             .where("_name IS NOT NULL").groupBy("_name").agg(F.count("*").alias("candidates"), *shared))
    return (sales.select("transaction_id", "product_name", "final_amount").join(names, norm_label("product_name") == F.col("_name"), "left")
            .select("transaction_id", "product_name", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                    "product_id", "anime_title_id", "category", "final_amount"))


def own_customer(walk_in: str) -> F.Column:
    """True for sales and bookings of a known customer, other than the account that walk-in customers share."""
    return known_customer() & (F.col("customer_id") != walk_in)


def verify_review_purchases(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, walk_in: str = WALK_IN) -> DataFrame:
    """Each review's claim to a verified purchase, against what its customer had bought or seen by then."""
    silver = load_silver(spark, data_dir, as_of)
    bought = silver["transactions"].where(own_customer(walk_in)).select(
        F.col("customer_id").alias("_customer"), F.lit("product").alias("_type"), F.col("product_id").alias("_target"), F.col("sale_ts").alias("_ts"))
    seen = silver["screenings"].where(own_customer(walk_in)).select(
        F.col("customer_id").alias("_customer"), F.lit("title").alias("_type"), norm_label("anime_title").alias("_target"), F.col("screening_ts").alias("_ts"))
    proofs = bought.unionByName(seen).where("_target != ''")
    target = F.when(F.col("target_type") == "title", norm_label("target_id")).otherwise(F.col("target_id"))
    proves = ((F.col("customer_id") == F.col("_customer")) & (F.col("target_type") == F.col("_type")) & (target == F.col("_target"))
              & (F.col("_ts") <= F.col("review_ts")))
    claimed = F.coalesce("verified_purchase", F.lit(False))
    proven = F.col("last_purchase_ts").isNotNull()
    verdict = (F.when(F.col("claimed") & proven, "confirmed").when(F.col("claimed"), "unproven").when(proven, "unclaimed").otherwise("none"))
    return (review_engagement_fact(silver["reviews"]).join(proofs, proves, "left")
            .groupBy("review_id", "customer_id", "target_type", "target_id", claimed.alias("claimed"))
            .agg(F.max("_ts").alias("last_purchase_ts")).withColumn("verdict", verdict))


def screening_merch_conversion(spark: SparkSession, data_dir: str, days: int = 30, as_of: str = DEFAULT_AS_OF,
                               walk_in: str = WALK_IN) -> DataFrame:
    """Per title, the share of its cinema visitors who buy its merchandise within ``days`` after a screening."""
    facts = star_inputs(spark, data_dir, as_of)
    own = own_customer(walk_in) & F.col("anime_title_id").isNotNull()
    visits = stored(facts["attendance_fact"].where(own).select("anime_title_id", "customer_id", "screening_ts"), "visits")
    seen = visits.select(F.col("anime_title_id").alias("_title"), F.col("customer_id").alias("_customer"), "screening_ts")
    follows = ((F.col("anime_title_id") == F.col("_title")) & (F.col("customer_id") == F.col("_customer")) & (F.col("screening_ts") < F.col("sale_ts"))
               & (F.col("sale_ts") <= F.col("screening_ts") + F.expr(f"INTERVAL {24 * days} HOURS")))
    sales = facts["sales_fact"].where(own).join(seen, follows, "left_semi").groupBy("anime_title_id").agg(
        F.countDistinct("customer_id").alias("buyers"), F.count("*").alias("purchases"),
        F.sum(as_cents_decimal("final_amount")).cast("double").alias("revenue"))
    return (visits.groupBy("anime_title_id").agg(F.countDistinct("customer_id").alias("visitors")).join(sales, "anime_title_id", "left")
            .na.fill(0, ["buyers", "purchases", "revenue"])
            .select("anime_title_id", "visitors", "buyers", (F.col("buyers") / F.col("visitors") * 100).alias("conversion_pct"), "purchases", "revenue"))
