"""Business reports: top sellers, the KPI document and day / period summaries."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.money import cents
from shopreel.functions.times import as_timestamp
from shopreel.operators.dedupe import latest_copy
from shopreel.operators.ranking import ordered_array, top_k
from shopreel.session import materialize, run_folder, stored
from shopreel.sources.tables import read_table


# --------------------------------------------------------------------------- top products
def line_total(qty: str, price: str):
    """quantity × price with the price rounded half up to cents; a NULL factor counts 0."""
    q = F.coalesce(F.col(qty), F.lit(0)).cast("decimal(12,0)")
    p = F.coalesce(cents(price), F.lit(0.0)).cast("decimal(20,2)")
    return q * p


def top_products(sales: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Top products by units with the revenue they earned.

    Sales are first aggregated per (product_id, product_name) on the map side, so the join to
    the catalog sees one row per distinct product, not one per sale.
    """
    per_product = (sales.groupBy("product_id", "product_name")
                   .agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"),
                        F.sum(line_total("quantity", "unit_price")).alias("revenue")))
    names = catalog.select("product_id", F.col("product_name").alias("catalog_name"))
    resolved = per_product.join(names, "product_id", "left").select(
        F.coalesce("catalog_name", "product_name", F.lit("Unknown")).alias("product_name"), "units", "revenue")
    totals = resolved.groupBy("product_name").agg(F.sum("units").cast("long").alias("units"),
                                                  F.sum("revenue").alias("revenue"))
    top = top_k(totals, k, [F.col("units").desc(), F.col("product_name").asc()])
    return top.select("rank", "product_name", "units", F.round(F.col("revenue").cast("double"), 2).alias("revenue"))


def top_products_by_units(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Five products that sold the most units (latest copy of each sale), with their revenue."""
    sales = latest_copy(read_table(spark, data_dir, "pos_bronze"), ["transaction_id"])
    return top_products(sales, read_table(spark, data_dir, "product_catalog"), k)


# --------------------------------------------------------------------------- KPI document
def per_name(df: DataFrame, name_col: str, qty_col: str, price_col: str) -> DataFrame:
    """Rows, line-total revenue and units per name (NULL names as 'Unknown').

    Stored once in the shared checkpoint folder: it feeds both a section's totals and its top
    list, and it holds one row per distinct name rather than one per sale.
    """
    return materialize(df.groupBy(F.coalesce(F.col(name_col), F.lit("Unknown")).alias("name")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(line_total(qty_col, price_col)).alias("t"),
        F.sum(F.coalesce(F.col(qty_col), F.lit(0))).cast("long").alias("q")))


def _top_names(names: DataFrame, out_name: str, out_qty: str, k: int = 5):
    totals = names.select(F.col("name").alias(out_name), F.col("q").alias(out_qty))
    top = top_k(totals, k, [F.col(out_qty).desc(), F.col(out_name).asc()], "r")
    return top.agg(ordered_array(top, "r", [out_name, out_qty]).alias("top"))


def kpi_report(pos: DataFrame, cinema: DataFrame, inventory: DataFrame, as_of: str = DEFAULT_AS_OF,
               k: int = 5) -> DataFrame:
    """The one-row business report over the latest copies of the three feeds.

    Each section is a one-row aggregate; the sections are combined by a union and a single
    global aggregate, so no section ever joins another. Sales and bookings are reduced to one
    row per product or title name once, and both their totals and top lists read that.
    """
    pos_names = per_name(pos, "product_name", "quantity", "unit_price")
    cin_names = per_name(cinema, "anime_title", "seats_booked", "ticket_price")
    shop = pos_names.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("pos_records"),
        F.sum("t").alias("shop_rev"),
    ).select(
        "pos_records",
        F.when(F.col("pos_records") > 0, F.round(F.col("shop_rev").cast("double"), 2)).alias("total_revenue"),
        F.when(F.col("pos_records") > 0,
               F.round((F.col("shop_rev") / F.col("pos_records")).cast("double"), 2)).alias("average_transaction_value"),
    )
    cine = cin_names.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("cinema_records"),
        F.sum("q").cast("long").alias("seats"),
        F.sum("t").alias("cin_rev"),
    ).select(
        "cinema_records",
        F.when(F.col("cinema_records") > 0, F.col("seats")).alias("total_tickets_sold"),
        F.when(F.col("cinema_records") > 0, F.round(F.col("cin_rev").cast("double"), 2)).alias("total_cinema_revenue"),
        F.when(F.col("cinema_records") > 0,
               F.coalesce(F.round(F.try_divide(F.col("cin_rev"), F.col("seats")).cast("double"), 2),
                          F.lit(0.0))).alias("average_ticket_price"),
    )
    inv_t = inventory.select(line_total("quantity_received", "unit_cost").alias("t"), "quantity_received")
    inv = inv_t.agg(
        F.count(F.lit(1)).alias("inventory_records"),
        F.sum(F.coalesce("quantity_received", F.lit(0))).cast("long").alias("items"),
        F.sum("t").alias("value"),
    ).select(
        "inventory_records",
        F.when(F.col("inventory_records") > 0, F.round(F.col("value").cast("double"), 2)).alias("total_inventory_value"),
        F.when(F.col("inventory_records") > 0, F.col("items")).alias("total_items_received"),
        F.when(F.col("inventory_records") > 0,
               F.coalesce(F.round(F.try_divide(F.col("value"), F.col("items")).cast("double"), 2),
                          F.lit(0.0))).alias("average_unit_cost"),
    )
    tp = _top_names(pos_names, "product_name", "units", k).select(F.col("top").alias("top_products"))
    tt = _top_names(cin_names, "anime_title", "seats", k).select(F.col("top").alias("top_titles"))
    parts = [shop, cine, inv, tp, tt]
    merged = parts[0]
    for p in parts[1:]:
        merged = merged.unionByName(p, allowMissingColumns=True)
    cols = ["pos_records", "total_revenue", "average_transaction_value", "top_products", "total_tickets_sold",
            "total_cinema_revenue", "average_ticket_price", "top_titles", "total_inventory_value",
            "total_items_received", "average_unit_cost", "cinema_records", "inventory_records"]
    one = merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
    return one.select(
        as_timestamp(as_of).alias("generated_at"),
        F.col("pos_records").cast("long"), F.col("cinema_records").cast("long"), F.col("inventory_records").cast("long"),
        "total_revenue", "average_transaction_value",
        F.when(F.col("pos_records") > 0, F.col("top_products")).alias("top_products"),
        "total_tickets_sold", "total_cinema_revenue", "average_ticket_price",
        F.when(F.col("cinema_records") > 0, F.col("top_titles")).alias("top_titles"),
        "total_inventory_value", "total_items_received", "average_unit_cost",
    )


def publish_report(report: DataFrame, root: str) -> None:
    """Store the report as JSON under ``run=<generated_at>``; earlier runs are kept."""
    run = F.date_format("generated_at", "yyyyMMdd'T'HHmmss")
    (report.withColumn("run", run).coalesce(1).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").json(root))


def business_kpi_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        out_root: str | None = None) -> DataFrame:
    """Counts, shop revenue, top products, cinema tickets and revenue, top titles, inventory value.

    The report is also published as one JSON document per run under ``out_root``, by default a new
    shared folder.
    """
    pos = latest_copy(read_table(spark, data_dir, "pos_bronze"), ["transaction_id"])
    cinema = latest_copy(read_table(spark, data_dir, "booking_bronze"), ["booking_id"])
    inventory = latest_copy(read_table(spark, data_dir, "delivery_bronze"), ["update_id"])
    report = stored(kpi_report(pos, cinema, inventory, as_of), "kpi-report")
    publish_report(report, out_root or run_folder(spark, "kpi_reports"))
    return report
