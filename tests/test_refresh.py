"""Refreshing written tables equals building them anew, and rewrites only the days that changed."""
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from shopreel.plans import facts, silver
from shopreel.plans.refresh import build_warehouse, refresh_warehouse, warehouse_refresh
from shopreel.sources.upkeep import upsert_days

BUILDS = {"silver_transactions": silver.silver_transactions_build, "silver_screenings": silver.silver_screenings_build,
          "fact_sales": facts.fact_sales_build, "fact_cinema_attendance": facts.fact_cinema_attendance_build}
AMOUNT = {"silver_transactions": "final_amount", "fact_sales": "final_amount"}
CUTOFF = "2025-06-15 00:00:00"


def rows_by_day(df):
    days = {}
    for r in df.collect():
        days.setdefault(r.date_key, Counter())[tuple(sorted(r.asDict().items(), key=lambda c: c[0]))] += 1
    return days


def files(root, table):
    found = {}
    for f in glob.glob(f"{root}/{table}/date_key=*/*.parquet"):
        found.setdefault(int(f.split("date_key=")[1].split("/")[0]), set()).add(f)
    return found


def test_refresh_equals_full_build(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    build_warehouse(spark, data, scratch_dir, CUTOFF)
    before = {t: rows_by_day(spark.read.parquet(f"{scratch_dir}/{t}")) for t in BUILDS}
    files_before = {t: files(scratch_dir, t) for t in BUILDS}
    changes = {(r.table_name, r.date_key): r for r in warehouse_refresh(spark, data, CUTOFF, out_root=scratch_dir).collect()}
    for table, build in BUILDS.items():
        after = rows_by_day(spark.read.parquet(f"{scratch_dir}/{table}"))
        assert after == rows_by_day(build(spark, data))
        changed = {d for d in {*before[table], *after} if before[table].get(d) != after.get(d)}
        assert changed == {d for t, d in changes if t == table}
        files_after = files(scratch_dir, table)
        assert all(files_after[d] == f for d, f in files_before[table].items() if d not in changed)
        for d in changed:
            r, (old, new) = changes[table, d], (days.get(d, Counter()) for days in (before[table], after))
            assert (r.rows_before, r.rows_after) == (old.total(), new.total())
            assert r.change == ("added" if not old else "emptied" if not new else "changed")
            for amount, rows in ((r.amount_before, old), (r.amount_after, new)):
                assert abs(amount - sum(dict(row)[AMOUNT.get(table, "total_amount")] * n for row, n in rows.items())) < 1e-6
    written = {t: files(scratch_dir, t) for t in BUILDS}
    assert refresh_warehouse(spark, data, scratch_dir, CUTOFF).count() == 0
    assert written == {t: files(scratch_dir, t) for t in BUILDS}


def test_ids_can_move_leave_and_come(spark, scratch_dir):
    schema, path = "id string, amount int, date_key int", f"{scratch_dir}/table"
    spark.createDataFrame([("a", 1, 1), ("b", 2, 1), ("c", 3, 2), ("d", 4, 3), ("e", None, 3)], schema).write.partitionBy("date_key").parquet(path)
    rows = spark.createDataFrame([("a", 1, 1), ("c", 3, 4), ("e", None, 3)], schema)
    ids = spark.createDataFrame([("a",), ("b",), ("c",), ("e",), ("x",)], "id string")
    for expected in ([(1, 2, 1, 3, 1), (2, 1, 0, 3, None), (4, 0, 1, None, 3)], []):
        changes = upsert_days(path, rows, ids, "id", {"sum": F.sum("amount")})
        assert sorted(tuple(r) for r in changes.select("date_key", "rows_before", "rows_after", "sum_before", "sum_after").collect()) == expected
        assert sorted((r.id, r.date_key) for r in spark.read.parquet(path).collect()) == [("a", 1), ("c", 4), ("d", 3), ("e", 3)]


def test_upsert_reads_whole_rows_only_where_ids_or_changes_are(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    stored = [("a", 1, 1), ("a", 1, 1), (None, 5, 1), ("b", 2, 2), ("c", 3, 2)]  # made up: one row comes twice, one has no id
    spark.createDataFrame(stored, "id string, amount int, date_key int").write.partitionBy("date_key").parquet(path)
    # Made up: amounts of another type, so that reading them fails.
    spark.createDataFrame([("d", "four")], "id string, amount string").write.parquet(f"{path}/date_key=3")
    rows = spark.createDataFrame([("a", 1, 1), ("b", 2, 2), ("e", 6, 4)], "id string, amount int, date_key int")
    for expected in ([(1, 3, 2, 7, 6), (4, 0, 1, None, 6)], []):
        changes = upsert_days(path, rows, rows, "id", {"sum": F.sum("amount")})
        assert sorted(tuple(r) for r in changes.select("date_key", "rows_before", "rows_after", "sum_before", "sum_after").collect()) == expected
    left = spark.read.schema(rows.schema).parquet(path).where("date_key != 3").collect()
    assert sorted(map(repr, map(tuple, left))) == sorted(map(repr, [("a", 1, 1), (None, 5, 1), ("b", 2, 2), ("c", 3, 2), ("e", 6, 4)]))
    assert upsert_days(path, rows.limit(0), rows.limit(0), "id", {}).isEmpty()


def test_builds_accept_empty_feeds(spark, sf0001, scratch_dir):
    for table in ("pos_bronze", "booking_bronze", "delivery_bronze", "review_bronze"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").limit(0).write.parquet(f"{scratch_dir}/{table}.parquet")
    for table in ("product_catalog", "title_schedule", "text_lexicon"):
        spark.read.parquet(f"{sf0001}/{table}.parquet").write.parquet(f"{scratch_dir}/{table}.parquet")
    builds = [*BUILDS.values(), silver.silver_inventory_build, silver.silver_reviews_build, facts.fact_review_engagement_build, facts.fact_customer_engagement_build]
    for build in builds:
        assert build(spark, scratch_dir).columns == build(spark, sf0001).columns
        assert build(spark, scratch_dir).count() == 0
    assert warehouse_refresh(spark, scratch_dir).count() == 0


def test_facts_from_written_silver(spark, sf0001, scratch_dir):
    silver.silver_transactions_build(spark, sf0001, out_root=f"{scratch_dir}/transactions")
    assert rows_by_day(facts.fact_sales_build(spark, sf0001, silver=scratch_dir)) == rows_by_day(facts.fact_sales_build(spark, sf0001))
