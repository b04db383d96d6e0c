"""Approximate aggregates within their error bounds, and models by held-out accuracy and properties."""
import datetime as dt
import math

from pyspark.sql import functions as F

from shopreel.ml import models
from shopreel.plans import demand
from shopreel.plans.facts import known_customer
from shopreel.plans.silver import load_silver


def test_approx_daily_unique_customers_within_bound(spark, sf001):
    got = {r.date_key: r.customers_est for r in demand.approx_daily_unique_customers(spark, sf001).collect()}
    s = load_silver(spark, sf001)
    ids = (s["transactions"].select("date_key", "customer_id").unionByName(s["screenings"].select("date_key", "customer_id"))
           .where(known_customer()))
    exact = {r.date_key: r.n for r in ids.groupBy("date_key").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.1 * exact[d] + 1 for d in exact)


def test_approx_quantiles_within_rank_bound(spark, sf001):
    got = {r.channel: r for r in demand.approx_order_value_quantiles(spark, sf001).collect()}
    tx = load_silver(spark, sf001)["transactions"].select("channel", "final_amount").toPandas()
    for channel, g in tx.groupby("channel"):
        values = sorted(g["final_amount"])
        n = len(values)
        assert got[channel].n == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[channel], name)
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_churn_model_is_calibrated_on_held_out_customers(spark, sf001):
    # The tables carry little churn signal (single-feature AUCs of 0.53-0.63), so the held-out
    # check is calibration: on customers the model never saw, the mean predicted probability
    # matches the observed churn rate, and ranking is not worse than chance beyond noise.
    scored = models.churn_prediction(spark, sf001).cache()
    test = scored.where("held_out")
    n = test.count()
    assert n > 100
    rate, mean_p, var = test.agg(F.avg(F.col("churned").cast("double")), F.avg("churn_probability"),
                                 F.avg(F.col("churn_probability") * (1 - F.col("churn_probability")))).first()
    # If the model is calibrated, the held-out churn rate is a mean of Bernoulli(p_i) draws.
    assert abs(rate - mean_p) <= 3 * math.sqrt(var / n)
    auc = models.churn_auc(scored)
    assert auc > 0.45
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    assert scored.count() == scored.select("customer_id").distinct().count()


def test_recommendations_skip_bought_products_and_rank(spark, sf001):
    recs = models.product_recommendations(spark, sf001, k=5)
    bought = (load_silver(spark, sf001)["transactions"].where(known_customer() & F.col("product_id").isNotNull())
              .select("customer_id", "product_id").distinct())
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    per = recs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("m"))
    assert per.where((F.col("n") > 5) | (F.col("n") != F.col("m"))).count() == 0
    rows = recs.orderBy("customer_id", "rank").collect()
    for a, b in zip(rows, rows[1:]):
        if a.customer_id == b.customer_id:
            assert a.score >= b.score


def test_forecast_covers_next_week_for_every_product(spark, sf001):
    fc = models.demand_forecast(spark, sf001)
    feats = demand.demand_features(spark, sf001)
    last = feats.agg(F.max("day")).first()[0]
    products = feats.select("product_id").distinct().count()
    assert fc.count() == products * 7
    days = sorted(r.day for r in fc.select("day").distinct().collect())
    assert [(d - last).days for d in days] == list(range(1, 8))
    assert fc.where(F.col("forecast_units") < 0).count() == 0


def test_recommendations_read_the_sales_once(spark, scratch_dir):
    tail = "partition int, offset bigint, ingestion_timestamp timestamp"
    at = dt.datetime(2025, 1, 5, 10)
    pairs = [("C1", "P1"), ("C1", "P2"), ("C2", "P2"), ("C2", "P3"), ("C3", "P1")]
    sales = [(f"T{i}", c, p, 1, 2.0, at.isoformat(), "web", "Tokyo", 0, i, at) for i, (c, p) in enumerate(pairs)]
    tables = {
        "pos_bronze": (sales, "transaction_id string, customer_id string, product_id string, quantity int, unit_price double, timestamp string, "
                              f"channel string, store_location string, {tail}"),
        "review_bronze": ([], "review_id string, customer_id string, product_id string, anime_title string, rating int, review_text string, "
                              f"review_date string, verified_purchase boolean, helpful_votes int, {tail}"),
        "product_catalog": ([(f"P{i}", "A1", "Mug") for i in range(1, 4)], "product_id string, anime_title_id string, category string"),
        "text_lexicon": ([], "term string, kind string, label string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    recs = models.product_recommendations(spark, scratch_dir)
    assert {(r.customer_id, r.product_id) for r in recs.collect()} == {("C1", "P3"), ("C2", "P1"), ("C3", "P2"), ("C3", "P3")}
    assert not [f for f in recs.inputFiles() if "_bronze" in f]  # later steps start from stored interactions
