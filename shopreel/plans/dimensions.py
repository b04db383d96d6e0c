"""Gold dimensions: versioned customers and titles, products and the calendar."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.text import strip
from shopreel.functions.times import as_date, as_timestamp, date_key
from shopreel.operators.asof import elementary_intervals
from shopreel.operators.dedupe import latest_copy
from shopreel.operators.scd import OPEN_START, scd2_from_extracts, touched_versions, validate_versions, version_key
from shopreel.session import run_folder, stored
from shopreel.sources.tables import read_table
from shopreel.sources.versions import VersionTable

CUSTOMER_TRACKED = ["segment", "loyalty_tier"]
CUSTOMER_ATTRS = ["name", "email", "signup_date", "preferred_genres"]
TITLE_TRACKED = ["broadcast_start_date", "broadcast_end_date"]
TITLE_ATTRS = ["title", "genre", "season", "studio", "release_date", "popularity_score"]


# --------------------------------------------------------------------------- customers
def customer_dimension(snapshots: DataFrame) -> DataFrame:
    """Type-2 customers: segment and loyalty tier are versioned, other columns updated in place."""
    return with_customer_keys(scd2_from_extracts(snapshots, "customer_id", CUSTOMER_TRACKED, CUSTOMER_ATTRS))


def with_customer_keys(versions: DataFrame) -> DataFrame:
    return versions.select(
        version_key("customer_id", "effective_start").alias("customer_key"),
        "customer_id", "name", "email", "signup_date", "segment", "loyalty_tier", "preferred_genres",
        "effective_start", "effective_end", F.col("effective_end").isNull().alias("is_current"),
    )


def apply_customer_extract(table: VersionTable, extract: DataFrame) -> DataFrame:
    """Apply one customer extract to the stored dimension and return the versions that it touched.

    Customers of the very first extract are valid from :data:`~shopreel.operators.scd.OPEN_START`.
    """
    current = table.current()
    start = F.lit(OPEN_START).cast("timestamp") if current.isEmpty() else None
    return table.apply(touched_versions(current, extract, "customer_id", CUSTOMER_TRACKED, CUSTOMER_ATTRS, open_start=start))


def customer_extract_apply(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Apply the newest customer extract (the latest day's rows) to the stored customer dimension.

    Returns one row per version touched: 'new', 'opened', 'expired' or 'updated'. If ``out_root`` (a new
    shared folder by default) holds no dimension yet, it is first built from all earlier extracts.
    Applying an extract again changes nothing.
    """
    snapshots = read_table(spark, data_dir, "customer_snapshots")
    newest = snapshots.agg(F.max(F.to_date("extracted_at"))).first()[0]
    is_new = F.to_date("extracted_at") == F.lit(newest)
    earlier = scd2_from_extracts(snapshots.where(~is_new), "customer_id", CUSTOMER_TRACKED, CUSTOMER_ATTRS).drop("is_current")
    table = VersionTable(spark, out_root or run_folder(spark, "customer_versions"), "customer_id", earlier.schema)
    if not table.exists():
        table.create(earlier)
    return apply_customer_extract(table, snapshots.where(is_new)).select(
        "customer_id", "action", "segment", "loyalty_tier", "effective_start", "effective_end")


def customer_scd2_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Apply every customer extract in order to the versioned customer dimension.

    Writes ``dimension`` and ``version_counts`` under ``out_path`` (a new shared folder by default)
    and returns the dimension.
    """
    out_path = out_path or run_folder(spark, "dim_customers")
    dim = _written(customer_dimension(read_table(spark, data_dir, "customer_snapshots")), f"{out_path}/dimension")
    version_counts(dim, "customer_id").write.mode("overwrite").parquet(f"{out_path}/version_counts")
    return dim


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def version_counts(dim: DataFrame, key: str) -> DataFrame:
    """Per day of change: versions of new keys, versions that update a known key, and versions that expired."""
    first = F.min("effective_start").over(Window.partitionBy(key)) == F.col("effective_start")
    opened = dim.select(F.to_date("effective_start").alias("day"), first.alias("is_first"), F.lit(False).alias("expired"))
    closed = dim.where("effective_end IS NOT NULL").select(F.to_date("effective_end").alias("day"), F.lit(False).alias("is_first"), F.lit(True).alias("expired"))
    return opened.unionByName(closed).groupBy("day").agg(
        F.count_if("is_first").alias("new"), F.count_if(~F.col("is_first") & ~F.col("expired")).alias("updated"), F.count_if("expired").alias("expired"))


def validate_scd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrity findings of the customer dimension (no rows when it is well formed)."""
    dim = customer_dimension(read_table(spark, data_dir, "customer_snapshots"))
    return validate_versions(dim, "customer_id")


def census(dim: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Current and newly added members per segment of the open versions."""
    first = dim.groupBy("customer_id").agg(F.min("effective_start").alias("_first_start"))
    cur = dim.where(F.col("effective_end").isNull()).select("customer_id", "segment")
    since = as_timestamp(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (cur.join(first, "customer_id", "left").groupBy("segment")
            .agg(F.count(F.lit(1)).alias("current_members"),
                 F.count_if(F.col("_first_start") >= since).alias("new_members")))


def dimension_census(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Current and new customers per segment in the versioned customer dimension."""
    return census(customer_dimension(read_table(spark, data_dir, "customer_snapshots")), as_of, days)


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """Each customer's latest extract row (greatest ``extracted_at``; copies are identical)."""
    return (snapshots.groupBy("customer_id")
            .agg(F.max_by(F.struct(*[c for c in snapshots.columns if c != "customer_id"]), "extracted_at").alias("_p"))
            .select("customer_id", "_p.*"))


# --------------------------------------------------------------------------- titles
def title_dimension(schedule: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Type-2 titles: broadcast start and end are versioned; status is taken at ``as_of``."""
    v = scd2_from_extracts(schedule, "anime_id", TITLE_TRACKED, TITLE_ATTRS)
    day = as_date(as_of)
    status = (F.when(day < F.col("broadcast_start_date"), "upcoming")
              .when(F.col("broadcast_end_date").isNotNull() & (F.col("broadcast_end_date") < day), "ended")
              .otherwise("airing"))
    return v.select(
        version_key("anime_id", "effective_start").alias("title_key"),
        F.col("anime_id").alias("anime_title_id"), F.col("title").alias("title_name"),
        "genre", "season", "studio", "release_date", "popularity_score", status.alias("status"),
        "broadcast_start_date", "broadcast_end_date", "effective_start", "effective_end", "is_current",
    )


def title_schedule_scd2_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                            out_path: str | None = None) -> DataFrame:
    """Apply every title extract in order to the versioned title dimension (changes are written)."""
    return _written(title_dimension(read_table(spark, data_dir, "title_schedule"), as_of), out_path or run_folder(spark, "dim_titles"))


def title_name_key(c):
    """Normalised title text used to resolve free-text titles: stripped and lower-cased."""
    return F.lower(strip(c))


def title_lookup(titles: DataFrame) -> DataFrame:
    """Elementary intervals per normalised title name carrying the smallest matching title id.

    They are stored, so that Spark knows how few they are when it plans a join with the facts.
    """
    keyed = titles.withColumn("_name", title_name_key("title_name"))
    return stored(elementary_intervals(keyed, "_name", "anime_title_id", extra=("genre", "studio", "season")), "title-intervals")


def current_titles(schedule: DataFrame) -> DataFrame:
    """Latest row per title id (greatest ``extracted_at``)."""
    return (schedule.groupBy("anime_id")
            .agg(F.max_by(F.struct(*[c for c in schedule.columns if c != "anime_id"]), "extracted_at").alias("_p"))
            .select("anime_id", "_p.*"))


# --------------------------------------------------------------------------- products
def product_dimension(catalog: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return catalog.select(
        "product_id", "product_name", strip("category").alias("category"), "format", "anime_title_id",
        "base_price", "supplier_id",
        F.coalesce(F.col("created_date"), as_date(as_of)).alias("created_date"),
    )


def dim_products_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       out_path: str | None = None) -> DataFrame:
    """The gold product dimension; products without a creation date get the load date."""
    return _written(product_dimension(read_table(spark, data_dir, "product_catalog"), as_of), out_path or run_folder(spark, "dim_products"))


# --------------------------------------------------------------------------- calendar
def calendar(spark: SparkSession, holidays: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """One row per day in [start, end] with date parts, names, weekend and holiday flags.

    Days come from ``sequence`` exploded over ``range`` so the frame is generated on the
    executors; holidays are reduced to one row per date before the join.
    """
    days = spark.range(1).select(F.explode(F.sequence(as_date(start), as_date(end))).alias("full_date"))
    hol = holidays.groupBy("holiday_date").agg(F.min("holiday_name").alias("holiday_name"))
    j = days.join(hol, days.full_date == hol.holiday_date, "left")
    dow = F.dayofweek("full_date")
    return j.select(
        date_key("full_date").alias("date_key"), "full_date",
        F.year("full_date").alias("year"), F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"), F.quarter("full_date").alias("quarter"),
        F.weekofyear("full_date").alias("week_of_year"), dow.alias("day_of_week"),
        F.date_format("full_date", "EEEE").alias("day_name"), F.date_format("full_date", "MMMM").alias("month_name"),
        dow.isin(1, 7).alias("is_weekend"), F.col("holiday_date").isNotNull().alias("is_holiday"),
        "holiday_name",
    )


def dim_calendar_build(spark: SparkSession, data_dir: str, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """The calendar dimension between two dates, with holidays from the holiday table."""
    return calendar(spark, read_table(spark, data_dir, "holiday_dates"), start, end)


def attribute_changes(snapshots: DataFrame, key: str, entity: str) -> DataFrame:
    """Every attribute that differs between an id's rows in consecutive extracts, with both values as text.

    An extract is all rows of one day; the last row of an id on that day counts. The comparison is
    exact, and tells NULL from empty text.
    """
    attributes = [c for c in snapshots.columns if c not in (key, "extracted_at")]
    sent = latest_copy(snapshots.withColumn("_extract", F.to_date("extracted_at")), [key, "_extract"], ["extracted_at"])
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in attributes])
    pairs = sent.select(key, "extracted_at", values.alias("new")).withColumn("old", F.lag("new").over(Window.partitionBy(key).orderBy("extracted_at")))
    compared = F.array(*[F.struct(F.lit(c).alias("attribute"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value")) for c in attributes])
    return pairs.where("old IS NOT NULL").select(
        F.lit(entity).alias("entity"), F.col(key).alias("entity_id"), F.col("extracted_at").alias("changed_at"),
        F.inline(F.filter(compared, lambda c: ~c.old_value.eqNullSafe(c.new_value)))).select(
        "entity", "entity_id", "attribute", "old_value", "new_value", "changed_at")


def dimension_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the customer and title master data: what changed between extracts, and from what to what."""
    return attribute_changes(read_table(spark, data_dir, "customer_snapshots"), "customer_id", "customer").unionByName(
        attribute_changes(read_table(spark, data_dir, "title_schedule"), "anime_id", "title"))
