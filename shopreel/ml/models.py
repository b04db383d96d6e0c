"""Churn scoring, product recommendations and demand forecasts with Spark ML.

Training and scoring run on the executors; train / test splits use a hash of the key, so
they are stable across runs and recomputation.
"""
from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.operators.ids import dense_ids
from shopreel.plans.customers import churn_features, interaction_matrix
from shopreel.plans.demand import demand_features
from shopreel.session import shared_root, stored
from shopreel.sources.tables import read_table

CHURN_FEATURES = ["recency_days", "frequency", "monetary", "feeds_used"]


def holdout(key: str, share: float = 0.2) -> F.Column:
    """True for the hash-chosen held-out share of keys."""
    return F.pmod(F.xxhash64(key), F.lit(1000)) < int(share * 1000)


def churn_model(features: DataFrame, max_iter: int = 50):
    """Fit a logistic regression of ``churned`` on recency, frequency, spend and feed count.

    Counts and spend are heavy-tailed (shared accounts gather thousands of activities), so
    the model sees ``log1p`` of each feature; a few extreme customers then cannot dominate
    the fitted slope.
    """
    logged = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_log_{c}") for c in CHURN_FEATURES]
    data = VectorAssembler(inputCols=[f"_log_{c}" for c in CHURN_FEATURES], outputCol="features").transform(
        features.select("*", *logged).withColumn("label", F.col("churned").cast("double")))
    train = data.where(~holdout("customer_id"))
    model = LogisticRegression(maxIter=max_iter, regParam=0.01, standardization=True).fit(train)
    return model, data


def churn_prediction(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     cutoff: str = "2025-05-01 00:00:00", horizon_days: int = 60) -> DataFrame:
    """Each customer's probability of churning in the horizon after the cut-off.

    The model trains on 80% of customers (by hash); ``held_out`` marks the rest, on which
    accuracy can be judged.
    """
    feats = churn_features(spark, data_dir, as_of, cutoff, horizon_days)
    model, data = churn_model(feats)
    scored = model.transform(data)
    return scored.select("customer_id", *CHURN_FEATURES, "churned",
                         vector_to_array("probability")[1].alias("churn_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_churn"),
                         holdout("customer_id").alias("held_out"))


def churn_auc(scored: DataFrame) -> float:
    """Area under the ROC curve on the held-out customers."""
    ev = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label")
    test = scored.where("held_out").withColumn("label", F.col("churned").cast("double"))
    return ev.evaluate(test)


def product_recommendations(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 5,
                            rank: int = 16, max_iter: int = 10) -> DataFrame:
    """Top-k products per customer that the customer has not bought, from implicit-feedback ALS.

    Customers are grouped by how many products they bought, in powers of two, and each group asks
    the model's blocked recommendation step for k more products than its members bought. So removing
    bought products always leaves k where k exist, and candidates grow with a customer's own purchases.
    """
    # Training and every later step read these tables again, so each is computed once.
    inter = stored(interaction_matrix(spark, data_dir, as_of), "interactions")
    users = stored(dense_ids(inter, "customer_id", "uid"), "customer-numbers")
    items = stored(dense_ids(inter, "product_id", "iid"), "product-numbers")
    data = stored(inter.join(users, "customer_id").join(items, "product_id").select(
        "uid", "iid", "purchases", (F.col("units").cast("double") + F.coalesce("rating", F.lit(0.0))).alias("strength")), "strengths")
    als = ALS(userCol="uid", itemCol="iid", ratingCol="strength", implicitPrefs=True, rank=rank, maxIter=max_iter,
              regParam=0.05, alpha=10.0, coldStartStrategy="drop", seed=7)
    model = als.fit(data)
    bought = data.where(F.col("purchases") > 0).select("uid", "iid")
    counts = users.select("uid").join(bought.groupBy("uid").count(), "uid", "left").select(
        "uid", F.ceil(F.log2(1 + F.coalesce("count", F.lit(0)))).cast("int").alias("size"))
    counts = stored(counts, "purchase-counts")
    sizes = [r.size for r in counts.select("size").distinct().collect()]  # a few dozen at most
    recs = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(counts.where(F.col("size") == size).select("uid"), k + 2 ** size - 1) for size in sorted(sizes)])
    e = recs.select("uid", F.explode("recommendations").alias("r")).select("uid", "r.iid", "r.rating")
    e = e.join(bought, ["uid", "iid"], "left_anti")
    w = Window.partitionBy("uid").orderBy(F.col("rating").desc(), F.col("iid"))
    top = e.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.join(users, "uid").join(items, "iid").select("customer_id", "rank", "product_id",
                                                            F.col("rating").cast("double").alias("score"))


FORECAST_FEATURES = ["units", "lag_1", "lag_7", "mean_7", "target_dow", "target_holiday"]


def demand_forecast(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, horizon: int = 7) -> DataFrame:
    """Next-week daily units per product: one linear model per horizon day, applied to the last day.

    For horizon h the model learns units at t + h from the features at t (units, lags, the
    trailing mean, and the target day's weekday and holiday flag). Forecasts are floored at 0.
    """
    shared_root(spark)
    # Seven models read the same features: materialise them once in the shared checkpoint folder.
    f = demand_features(spark, data_dir, as_of).fillna(0, subset=["lag_1", "lag_7", "mean_7"]).checkpoint()
    w = Window.partitionBy("product_id").orderBy("day")
    last_day = f.agg(F.max("day").alias("_last"))
    holidays = F.broadcast(read_table(spark, data_dir, "holiday_dates").select(F.col("holiday_date").alias("_holiday")).distinct())
    outputs = []
    for h in range(1, horizon + 1):
        target_day = F.date_add("day", h)
        d = (f.withColumn("label", F.lead("units", h).over(w).cast("double"))
             .withColumn("target_dow", F.dayofweek(target_day).cast("double"))
             .join(holidays, target_day == F.col("_holiday"), "left")
             .withColumn("target_holiday", F.col("_holiday").isNotNull().cast("double")).drop("_holiday"))
        vec = VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features", handleInvalid="keep")
        train = vec.transform(d.where(F.col("label").isNotNull()))
        model = LinearRegression(maxIter=20, regParam=0.1, elasticNetParam=0.0).fit(train)
        last = d.join(F.broadcast(last_day), F.col("day") == F.col("_last")).drop("_last")
        pred = model.transform(vec.transform(last)).select(
            "product_id", F.date_add("day", h).alias("day"), F.lit(h).alias("horizon"),
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_units"))
        outputs.append(pred)
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out
