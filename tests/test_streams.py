"""Streams over several micro-batches, with restarts, checked against batch results."""
import datetime as dt
import os

from shopreel.plans.silver import silver_screenings
from shopreel.sources.topics import LOG_SCHEMA_DDL
from shopreel.streaming.ingest import drain_topics_archive, topic_to_bronze_stream
from shopreel.streaming.lateness import sales_lateness_stream_router, stream_volumes
from shopreel.streaming.stateful import silver_stream_upsert, stream_dedupe

POS_SCHEMA = ("transaction_id string, customer_id string, product_id string, product_name string, quantity int, "
              "unit_price double, timestamp string, channel string, event_type string, store_location string, "
              "message_key string, kafka_timestamp timestamp, partition int, offset bigint, ingestion_timestamp timestamp")


def t(s):
    return dt.datetime.fromisoformat(s)


def sale(tid, event, arrival, offset, qty=1, price=2.0):
    a = t(arrival)
    return (tid, "C1", "P1", None, qty, price, event, "web", "purchase", "Tokyo", None, a, 0, offset, a)


def land(spark, folder, batches, schema, name="pos_bronze"):
    """Write each batch as its own file named like the table, in arrival order."""
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches):
        tmp = os.path.join(folder, f"_tmp{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, part), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_dedupe_keeps_first_arrival_across_batches_and_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    b1 = [sale("A", "2025-01-05T10:00:00", "2025-01-05T10:01:00", 1),
          sale("A", "2025-01-05T10:00:00", "2025-01-05T10:02:00", 2, qty=9),   # same batch, later copy
          sale("B", "2025-01-05T11:00:00", "2025-01-05T11:00:05", 3),
          sale("X", "not-a-date", "2025-01-05T11:00:05", 4)]
    b2 = [sale("B", "2025-01-05T11:00:00", "2025-01-06T09:00:00", 5),          # redelivery in a later batch
          sale("C", "2025-01-09T00:00:00", "2025-01-09T00:00:10", 6)]
    b3 = [sale("D", "2025-01-01T00:00:00", "2025-01-09T00:01:00", 7),          # older than the 48 h bound
          sale("C", "2025-01-09T00:00:00", "2025-01-09T00:05:00", 8)]
    land(spark, src, [b1, b2], POS_SCHEMA, name="pos_bronze")
    out = os.path.join(scratch_dir, "out")
    first = stream_dedupe(spark, src, out_root=out, max_files_per_trigger=1)
    assert sorted((r.transaction_id, r.offset) for r in first.collect()) == [("A", 1), ("B", 3), ("C", 6)]
    land(spark, os.path.join(scratch_dir, "more"), [b3], POS_SCHEMA, name="pos_bronze")
    os.rename(os.path.join(scratch_dir, "more", "pos_bronze-000.parquet"), os.path.join(src, "pos_bronze-002.parquet"))
    again = stream_dedupe(spark, src, out_root=out, max_files_per_trigger=1)
    got = sorted((r.transaction_id, r.offset) for r in again.collect())
    assert got == [("A", 1), ("B", 3), ("C", 6)]


def test_router_routes_every_row_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    rows = [sale("A", "2025-01-05T10:00:00", "2025-01-05T12:00:00", 1), sale("B", "2025-01-05T10:00:00", "2025-01-07T10:00:00", 2),
            sale("C", "2025-01-05T10:00:00", "2025-01-07T10:00:01", 3), sale("D", "N/A", "2025-01-07T10:00:01", 4),
            sale("E", "2025-01-05T10:00:00", "2025-01-05T09:00:00", 5), sale("E", "2025-01-05T10:00:00", "2025-01-05T09:00:00", 5)]
    land(spark, src, [rows[:3], rows[3:]], POS_SCHEMA)
    out = os.path.join(scratch_dir, "out")
    routed = sales_lateness_stream_router(spark, src, out_root=out)
    sales_lateness_stream_router(spark, src, out_root=out)  # a restart reads nothing new and repeats nothing
    got = sorted((r.transaction_id, r.route, r.delay_seconds) for r in routed.collect())
    assert got == [("A", "normal", 7200), ("B", "late", 172800), ("C", "quarantine", 172801), ("D", "quarantine", None),
                   ("E", "normal", -3600), ("E", "normal", -3600)]


def test_volumes_emit_closed_windows_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    rows = [sale(f"S{i}", f"2025-01-0{d}T0{h}:10:00", f"2025-01-0{d}T0{h}:11:00", i, qty=2, price=1.5)
            for i, (d, h) in enumerate([(d, h) for d in range(1, 6) for h in range(3)])]
    land(spark, src, [rows[:6], rows[6:]], POS_SCHEMA)
    v = stream_volumes(spark, src, out_root=os.path.join(scratch_dir, "out"))
    got = sorted((r.window_start, r.transactions, r.revenue) for r in v.collect())
    closed_before = t("2025-01-05T02:10:00") - dt.timedelta(hours=48)
    expected = sorted((t(f"2025-01-0{d}T0{h}:00:00"), 1, 3.0) for d in range(1, 6) for h in range(3)
                      if t(f"2025-01-0{d}T0{h}:00:00") + dt.timedelta(hours=1) <= closed_before)
    assert [g for g in got if g[0] + dt.timedelta(hours=1) <= closed_before] == expected
    assert len({g[0] for g in got}) == len(got)


BOOKING_SCHEMA = ("booking_id string, customer_id string, anime_title string, screening_time string, ticket_type string, "
                  "seats_booked int, ticket_price double, concession_amount double, theater_id string, "
                  "payment_method string, message_key string, kafka_timestamp timestamp, partition int, offset bigint, "
                  "ingestion_timestamp timestamp")


def booking(bid, seats, arrival, offset, partition=0):
    a = t(arrival)
    return (bid, "C1", "T", "2025-01-05T19:00:00", "vip", seats, 10.0, None, "THR001", "cash", None, a, partition, offset, a)


def test_stream_upsert_equals_batch_silver(spark, scratch_dir):
    b1 = [booking("K1", 2, "2025-01-05T10:00:00", 1), booking("K2", 2, "2025-01-05T10:00:00", 2),
          booking("K3", 2, "2025-01-05T12:00:00", 3)]
    b2 = [booking("K1", 3, "2025-01-05T11:00:00", 4),            # later copy replaces
          booking("K2", 0, "2025-01-05T11:00:00", 5),            # later invalid copy removes a valid one
          booking("K3", 4, "2025-01-05T11:00:00", 6)]            # an earlier copy arriving late never replaces
    src = os.path.join(scratch_dir, "src")
    land(spark, src, [b1, b2], BOOKING_SCHEMA, name="booking_bronze")
    out = os.path.join(scratch_dir, "out")
    streamed = silver_stream_upsert(spark, src, out_root=out, max_files_per_trigger=1)
    batch = silver_screenings(spark.createDataFrame(b1 + b2, BOOKING_SCHEMA))
    assert sorted(map(repr, streamed.collect())) == sorted(map(repr, batch.collect()))
    assert sorted((r.booking_id, r.seats_booked) for r in streamed.collect()) == [("K1", 3), ("K3", 2)]
    replay = silver_stream_upsert(spark, src, out_root=out, max_files_per_trigger=1)
    assert sorted(map(repr, replay.collect())) == sorted(map(repr, batch.collect()))


def land_folder(spark, folder, rows, schema, name):
    """Write a table as a folder of several files, as Spark itself does."""
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, schema).repartition(3).write.mode("append").parquet(path)


def message(offset, value=b'{"transaction_id": "T1", "quantity": 2}'):
    return ("pos-transactions", 0, offset, t("2025-01-05T10:00:00"), 0, None, value)


def test_archive_reads_a_log_that_is_a_folder_of_files(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    land_folder(spark, src, [message(i) for i in range(6)], LOG_SCHEMA_DDL, "topic_messages")
    assert sorted(r.offset for r in drain_topics_archive(spark, src, out, idle_seconds=1).collect()) == list(range(6))
    land_folder(spark, src, [message(i) for i in range(6, 8)], LOG_SCHEMA_DDL, "topic_messages")
    assert sorted(r.offset for r in drain_topics_archive(spark, src, out, idle_seconds=1).collect()) == list(range(8))


def test_bronze_reads_a_log_that_is_a_folder_of_files(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for part in (range(6), range(6, 8)):
        land_folder(spark, src, [message(i) for i in part], LOG_SCHEMA_DDL, "topic_messages")
        bronze = topic_to_bronze_stream(spark, src, out_root=out)
    assert sorted((r.offset, r.transaction_id, r.quantity) for r in bronze.collect()) == [(i, "T1", 2) for i in range(8)]


def test_router_reads_a_table_that_is_a_folder_of_files(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for part in (range(6), range(6, 8)):
        land_folder(spark, src, [sale(f"S{i}", "2025-01-05T10:00:00", "2025-01-05T10:01:00", i) for i in part], POS_SCHEMA, "pos_bronze")
        routed = sales_lateness_stream_router(spark, src, out_root=out)
    assert sorted((r.offset, r.route) for r in routed.collect()) == [(i, "normal") for i in range(8)]


def test_upsert_reads_a_table_that_is_a_folder_of_files(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for seats, hour in ((2, 10), (3, 11)):
        rows = [booking(f"K{i}", seats, f"2025-01-05T{hour}:00:00", i) for i in range(4)]
        land_folder(spark, src, rows, BOOKING_SCHEMA, "booking_bronze")
        current = silver_stream_upsert(spark, src, out_root=out)
    assert sorted((r.booking_id, r.seats_booked) for r in current.collect()) == [(f"K{i}", 3) for i in range(4)]


def test_volumes_read_a_table_that_is_a_folder_of_files(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    rows = [sale(f"S{d}", f"2025-01-0{d}T00:10:00", f"2025-01-0{d}T00:11:00", d) for d in range(1, 7)]
    land_folder(spark, src, rows, POS_SCHEMA, "pos_bronze")
    closed = {r.window_start: r.transactions for r in stream_volumes(spark, src, out_root=os.path.join(scratch_dir, "out")).collect()}
    assert [closed.get(t(f"2025-01-0{d}T00:00:00")) for d in range(1, 4)] == [1, 1, 1]


def test_dedupe_reads_a_table_that_is_a_folder_of_files(spark, scratch_dir):
    src, out = os.path.join(scratch_dir, "src"), os.path.join(scratch_dir, "out")
    for hour in (10, 11):
        rows = [sale(f"S{i}", "2025-01-05T10:00:00", f"2025-01-05T{hour}:01:00", 100 * hour + i) for i in range(40)]
        land_folder(spark, src, rows, POS_SCHEMA, "pos_bronze")
        firsts = stream_dedupe(spark, src, out_root=out)
    assert sorted(r.offset for r in firsts.collect()) == [1000 + i for i in range(40)]
    day = os.path.join(out, "seen", "batch=0", "sale_date=2025-01-05")
    assert len([f for f in os.listdir(day) if f.endswith(".parquet")]) == 1  # not one from every task
