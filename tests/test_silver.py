"""Silver routing on small hand-built feeds, including odd rows."""
import datetime as dt

from pyspark.sql import functions as F

from shopreel.plans.quality_jobs import reconcile
from shopreel.plans.silver import project_transactions, route_bookings, route_sales, silver_screenings

POS_SCHEMA = ("transaction_id string, customer_id string, product_id string, product_name string, quantity int, "
              "unit_price double, timestamp string, channel string, event_type string, store_location string, "
              "message_key string, kafka_timestamp timestamp, partition int, offset bigint, ingestion_timestamp timestamp")


def ts(s):
    return dt.datetime.fromisoformat(s)


def pos_row(tid, qty, price, event, arrival, partition=0, offset=0, channel=" web\t", customer="C1"):
    a = ts(arrival)
    return (tid, customer, "P1", None, qty, price, event, channel, "purchase", None, None, a, partition, offset, a)


def test_sales_routing_and_amounts(spark):
    rows = [
        pos_row("T1", 2, 10.005, "2025-01-01T10:00:00", "2025-01-01T10:05:00", offset=1),
        # a redelivered copy arriving later wins
        pos_row("T1", 3, 10.005, "2025-01-01T10:00:00", "2025-01-01T11:00:00", offset=7),
        # exactly 2 hours late: not late; exactly 48 hours: not quarantined
        pos_row("T2", 1, 5.0, "2025-01-01T10:00:00", "2025-01-01T12:00:00"),
        pos_row("T3", 1, 5.0, "2025-01-01T10:00:00", "2025-01-03T10:00:00"),
        pos_row("T4", 1, 5.0, "2025-01-01T10:00:00", "2025-01-03T10:00:01"),
        pos_row("T5", 1, 5.0, "19:30", "2025-01-03T10:00:01"),
        pos_row("T6", 0, 5.0, "2025-01-01T10:00:00", "2025-01-01T10:00:01"),
        pos_row("T7", None, None, "2025-01-01T10:00:00", "2025-01-01T10:00:01"),
        # an exact repeated row: one copy is superseded
        pos_row("T8", 1, 1.0, "2025-01-01T10:00:00", "2025-01-01T10:00:01"),
        pos_row("T8", 1, 1.0, "2025-01-01T10:00:00", "2025-01-01T10:00:01"),
        pos_row("T9", 1, 4.0, "2025-01-01T10:00:00", "2025-01-01T10:00:01", channel=None),
    ]
    bronze = spark.createDataFrame(rows, POS_SCHEMA)
    routed = route_sales(bronze)
    routes = {(r.transaction_id, r.offset): r.route for r in routed.select("transaction_id", "offset", "route").collect()}
    assert routes[("T1", 1)] == "superseded" and routes[("T1", 7)] == "silver"
    assert routes[("T3", 0)] == "silver" and routes[("T4", 0)] == "quarantine" and routes[("T5", 0)] == "quarantine"
    assert routes[("T6", 0)] == "rejected" and routes[("T7", 0)] == "rejected"
    failed = routed.where("transaction_id = 'T7'").select("failed_rules").first()[0]
    assert failed == ["quantity_positive", "unit_price_positive"]
    silver = {r.transaction_id: r for r in project_transactions(routed).collect()}
    assert set(silver) == {"T1", "T2", "T3", "T8", "T9"}
    assert silver["T1"].quantity == 3 and silver["T1"].unit_price == 10.01 and silver["T1"].total_amount == 30.03
    assert silver["T1"].channel == "web" and silver["T9"].channel == "Unknown"
    assert silver["T2"].is_late_arrival is False and silver["T3"].is_late_arrival is True
    assert silver["T1"].date_key == 20250101
    law = reconcile({"sales": routed}).where(F.col("feed") == "sales").first()
    assert law.balanced and law.bronze_rows == 11 and law.superseded == 2 and law.silver_rows == 5


BOOKING_SCHEMA = ("booking_id string, customer_id string, anime_title string, screening_time string, ticket_type string, "
                  "seats_booked int, ticket_price double, concession_amount double, theater_id string, "
                  "payment_method string, message_key string, kafka_timestamp timestamp, partition int, offset bigint, "
                  "ingestion_timestamp timestamp")


def test_screening_amounts_and_labels(spark):
    a = ts("2025-02-01T09:00:00")
    rows = [
        ("B1", "C1", "Title", "2025-02-01T10:00:00", "  VIP\t", 2, 12.5, None, "THR001", "Credit Card", None, a, 0, 1, a),
        ("B2", "C1", "Title", "2025-02-01T10:00:00", None, 11, 12.5, 3.0, "THR001", None, None, a, 0, 2, a),
        ("B3", "C2", "Title", "2025-02-01T10:00:00", "standard", 1, 10.0, 2.255, "THR001", "cash", None, a, 0, 3, a),
    ]
    s = {r.booking_id: r for r in silver_screenings(spark.createDataFrame(rows, BOOKING_SCHEMA)).collect()}
    assert set(s) == {"B1", "B3"}
    assert s["B1"].ticket_type == "vip" and s["B1"].payment_method == "credit_card"
    assert s["B1"].total_ticket_amount == 25.0 and s["B1"].total_amount == 25.0 and s["B1"].concession_amount is None
    assert s["B3"].concession_amount == 2.26 and s["B3"].total_amount == 12.26
    routed = route_bookings(spark.createDataFrame(rows, BOOKING_SCHEMA))
    assert routed.where("booking_id = 'B2'").first().failed_rules == ["seats_booked_1_to_10"]


def test_written_silver_and_side_tables_balance(spark, sf0001, scratch_dir):
    from shopreel.plans.silver import silver_screenings_build
    from shopreel.sources.tables import read_table
    silver = silver_screenings_build(spark, sf0001, out_root=scratch_dir)
    q = spark.read.parquet(f"{scratch_dir}/quarantine").count()
    r = spark.read.parquet(f"{scratch_dir}/rejected")
    assert r.where(F.size("failed_rules") == 0).count() == 0
    bronze = read_table(spark, sf0001, "booking_bronze")
    distinct_ids = bronze.select("booking_id").distinct().count()
    assert silver.count() + q + r.count() == distinct_ids
    assert silver.where(F.col("date_key").isNull()).count() == 0


def test_latest_only_routing_matches_full_routing(spark, sf001):
    from shopreel.plans.silver import route_deliveries, route_reviews
    from shopreel.sources.tables import read_table
    feeds = [(route_sales, "pos_bronze", "transaction_id"), (route_bookings, "booking_bronze", "booking_id"),
             (route_deliveries, "delivery_bronze", "update_id"), (route_reviews, "review_bronze", "review_id")]
    for route, table, key in feeds:
        bronze = read_table(spark, sf001, table)
        cols = [key, "ingestion_timestamp", "partition", "offset", "route"]
        full = route(bronze).where("_is_latest").select(*cols)
        latest = route(bronze, superseded=False).select(*cols)
        assert full.count() == latest.count() == bronze.select(key).distinct().count() + (
            1 if bronze.where(F.col(key).isNull()).limit(1).count() else 0)
        assert full.exceptAll(latest).count() == 0 and latest.exceptAll(full).count() == 0


def test_reconcile_layers_equals_counts_of_full_routing(spark, sf001):
    from shopreel.plans.quality_jobs import reconcile_layers
    from shopreel.plans.silver import route_deliveries, route_reviews
    from shopreel.sources.tables import read_table
    full = reconcile({
        "sales": route_sales(read_table(spark, sf001, "pos_bronze")),
        "bookings": route_bookings(read_table(spark, sf001, "booking_bronze")),
        "deliveries": route_deliveries(read_table(spark, sf001, "delivery_bronze")),
        "reviews": route_reviews(read_table(spark, sf001, "review_bronze")),
    })
    got = reconcile_layers(spark, sf001)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, full.collect()), key=str)
    assert all(r.balanced for r in got.collect())
