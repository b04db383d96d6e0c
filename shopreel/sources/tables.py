"""Reading the landed tables.

Every table is one Parquet dataset under a data folder. Readers return lazy DataFrames, so
column pruning and filter push-down reach the Parquet scan.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = {
    "sales": "pos_bronze",
    "bookings": "booking_bronze",
    "deliveries": "delivery_bronze",
    "reviews": "review_bronze",
}

# Topic name → bronze table, as the feeds are published.
TOPIC_TABLES = {
    "pos-transactions": "pos_bronze",
    "cinema-sales": "booking_bronze",
    "inventory-updates": "delivery_bronze",
    "customer-reviews": "review_bronze",
}

FEED_IDS = {
    "pos_bronze": "transaction_id",
    "booking_bronze": "booking_id",
    "delivery_bronze": "update_id",
    "review_bronze": "review_id",
}

FEED_EVENT_TIME = {
    "pos_bronze": "timestamp",
    "booking_bronze": "screening_time",
    "delivery_bronze": "shipment_date",
    "review_bronze": "review_date",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def landed_paths(data_dir: str, name: str) -> str:
    """A pattern for a table that still grows: files named ``<name>*.parquet``, or folders of such a name with files of any."""
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazily scan one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))
