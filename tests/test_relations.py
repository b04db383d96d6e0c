"""Reports on suppliers, titles, baskets, cohorts and restated revenue, against plain calculations."""
import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shopreel.plans import dimensions, facts, relations, silver, summaries
from shopreel.sources.tables import read_table


def test_restated_revenue_follows_each_copy(spark, scratch_dir):
    rows = [("a", "2025-03-01T10:00:00", "2025-03-01 10:05:00", 2), ("a", "2025-03-01T10:00:00", "2025-03-02 00:00:00", 3),  # corrected after the close
            ("b", "2025-03-01T11:00:00", "2025-03-01 11:00:00", 1), ("b", "2025-03-02T09:00:00", "2025-03-02 11:00:00", 1),  # moved to the next day
            ("c", "2025-03-01T12:00:00", "2025-03-02 12:00:00", 4), ("d", "2025-03-03T12:00:00", "2025-03-03 12:00:00", 1),
            ("d", "2025-03-03T12:00:00", "2025-03-04 12:00:00", 0), ("e", "bad", "2025-03-03 12:00:00", 1)]
    landed = spark.createDataFrame(rows, "transaction_id string, timestamp string, arrival string, quantity int").selectExpr(
        "transaction_id", "'C' AS customer_id", "'P' AS product_id", "'p' AS product_name", "quantity", "5.0D AS unit_price", "timestamp", "'web' AS channel",
        "'sale' AS event_type", "'x' AS store_location", "'k' AS message_key", "CAST(arrival AS timestamp) AS kafka_timestamp", "0 AS partition",
        "monotonically_increasing_id() AS offset", "CAST(arrival AS timestamp) AS ingestion_timestamp")
    landed.unionByName(landed).write.parquet(os.path.join(scratch_dir, "pos_bronze.parquet"))
    got = {r.date_key: tuple(r)[1:] for r in summaries.revenue_restatement(spark, scratch_dir).collect()}
    assert got == {20250301: (2, 15.0, 2, 35.0, 20.0, pytest.approx(400 / 3)), 20250302: (1, 5.0, 1, 5.0, 0.0, 0.0), 20250303: (1, 5.0, 0, 0.0, -5.0, -100.0)}


def test_final_revenue_equals_silver(spark, sf0001):
    tx = silver.silver_transactions(read_table(spark, sf0001, "pos_bronze")).toPandas()
    final = tx.groupby("date_key").final_amount.agg(["size", "sum"]).round(2)
    got = summaries.revenue_restatement(spark, sf0001).where("final_transactions > 0").toPandas().set_index("date_key").sort_index()
    assert got.final_transactions.tolist() == final["size"].tolist() and got.final_revenue.round(2).tolist() == final["sum"].tolist()
    by_store = summaries.sales_by_store_channel(spark, sf0001).toPandas()
    assert by_store.transactions.sum() == len(tx) and by_store.units.sum() == tx.quantity.sum()
    assert len(by_store) == len(tx.groupby(["date_key", "store_location", "channel"]))


def test_cross_sell_pairs_match_counting_baskets(spark, sf0001):
    baskets, singles = defaultdict(set), []
    for r in silver.silver_transactions(read_table(spark, sf0001, "pos_bronze")).collect():
        if r.product_id:
            if r.customer_id and r.customer_id != relations.WALK_IN:
                baskets[r.customer_id, r.date_key].add(r.product_id)
            else:
                singles.append({r.product_id})
    every = [*baskets.values(), *singles]
    holds = Counter(p for b in every for p in b)
    both = Counter(pair for b in every for pair in itertools.combinations(sorted(b), 2))
    got = {(r.product_a, r.product_b): r for r in relations.cross_sell_pairs(spark, sf0001).collect()}
    assert {k: r.baskets_both for k, r in got.items()} == both
    for (a, b), r in got.items():
        assert (r.baskets_a, r.baskets_b) == (holds[a], holds[b]) and r.rate_a_to_b == r.baskets_both / holds[a]
        assert r.lift == pytest.approx(r.baskets_both * len(every) / (holds[a] * holds[b]))


def test_title_phases_add_up_to_attendance(spark, sf001):
    report = relations.title_lifecycle_report(spark, sf001)
    sums = report.agg(*[F.sum(c) for c in report.columns if c.startswith(("bookings", "seats"))]).first()
    matched = facts.star_inputs(spark, sf001)["attendance_fact"].where("anime_title_id IS NOT NULL").agg(F.count("*"), F.sum("seats_booked")).first()
    assert (sums[0] + sums[2] + sums[4], sums[1] + sums[3] + sums[5]) == tuple(matched) and min(sums) > 0
    assert report.count() == dimensions.title_dimension(read_table(spark, sf001, "title_schedule")).count()


def test_suppliers_and_cohorts(spark, sf0001):
    cards = relations.supplier_scorecard(spark, sf0001).toPandas()
    assert cards.deliveries.sum() == read_table(spark, sf0001, "delivery_bronze").select("update_id").distinct().count()
    assert ((cards.approval_pct + cards.rejection_pct) <= 100 + 1e-9).all() and not cards.supplier_id.dropna().str.contains("-").any()
    cohorts = relations.cohort_retention(spark, sf0001).toPandas()
    assert (cohorts.active <= cohorts.members).all() and (cohorts.months_since >= 0).all() and cohorts.active.sum() > 0
    members = cohorts.groupby("cohort").members.agg(["min", "max"])
    customers = read_table(spark, sf0001, "customer_snapshots").select("customer_id").distinct().count()
    assert (members["min"] == members["max"]).all() and members["min"].sum() <= customers


def test_review_claims_match_searching_all_purchases(spark, sf001):
    proofs = defaultdict(list)
    for r in silver.load_silver(spark, sf001)["transactions"].collect():
        proofs[r.customer_id, "product", r.product_id].append(r.sale_ts)
    for r in silver.load_silver(spark, sf001)["screenings"].collect():
        proofs[r.customer_id, "title", (r.anime_title or "").strip().lower()].append(r.screening_ts)
    got = {r.review_id: r for r in relations.verify_review_purchases(spark, sf001).collect()}
    reviews = facts.fact_review_engagement_build(spark, sf001).collect()
    assert len(got) == len(reviews)
    for r in reviews:
        target = r.target_id.lower() if r.target_type == "title" and r.target_id else r.target_id
        known = r.customer_id and target and r.customer_id != relations.WALK_IN
        last = max((t for t in proofs[r.customer_id, r.target_type, target] if t <= r.review_ts), default=None) if known else None
        verdict = {(True, True): "confirmed", (True, False): "unproven", (False, True): "unclaimed", (False, False): "none"}[bool(r.verified_purchase), last is not None]
        assert (got[r.review_id].last_purchase_ts, got[r.review_id].verdict) == (last, verdict)


def test_merchandise_bought_after_screenings_matches_searching_all_visits(spark, sf001):
    visits, visitors, buyers, sales = defaultdict(list), defaultdict(set), defaultdict(set), defaultdict(list)
    for r in facts.star_inputs(spark, sf001)["attendance_fact"].collect():
        if r.anime_title_id and r.customer_id and r.customer_id != relations.WALK_IN:
            visits[r.anime_title_id, r.customer_id].append(r.screening_ts)
            visitors[r.anime_title_id].add(r.customer_id)
    for r in facts.star_inputs(spark, sf001)["sales_fact"].collect():
        if any(t < r.sale_ts <= t + dt.timedelta(days=60) for t in visits.get((r.anime_title_id, r.customer_id), [])):
            buyers[r.anime_title_id].add(r.customer_id)
            sales[r.anime_title_id].append(r.final_amount)
    got = {r.anime_title_id: tuple(r)[1:] for r in relations.screening_merch_conversion(spark, sf001, days=60).collect()}
    assert got == {t: (len(v), len(buyers[t]), pytest.approx(100 * len(buyers[t]) / len(v)), len(sales[t]), pytest.approx(sum(sales[t])))
                   for t, v in visitors.items()} and any(sales.values())
