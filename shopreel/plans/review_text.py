"""Review text analytics: sentiment, language, spam, topics and keywords.

Words are joined to the lexicon table, which Spark broadcasts while it is small. Reviews are
already spread by id, so counting a review's hits needs no further shuffle.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel import DEFAULT_AS_OF
from shopreel.functions.lexicon import sentiment_hits, terms, word_hits
from shopreel.functions.text import words
from shopreel.operators.dedupe import latest_copy
from shopreel.plans.silver import load_silver, score_and_label
from shopreel.session import materialize
from shopreel.sources.tables import read_table


def _latest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_copy(read_table(spark, data_dir, "review_bronze"), ["review_id"])


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive and negative lexicon hits, score (pos − neg) ÷ (pos + neg) and its sign as label."""
    r = _latest_reviews(spark, data_dir)
    r = sentiment_hits(r, "review_id", "review_text", read_table(spark, data_dir, "text_lexicon"))
    score, label = score_and_label()
    return r.select("review_id", F.col("positive_hits").cast("int"), F.col("negative_hits").cast("int"),
                    score.alias("score"), label.alias("label"))


def review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language with the most stop-word hits; 'und' with no hits, a tie or no text."""
    r = _latest_reviews(spark, data_dir)
    stopwords = terms(read_table(spark, data_dir, "text_lexicon"), "stopword", labels=True).where(F.col("label").isNotNull())
    per_language = word_hits(r, "review_id", "review_text", stopwords).groupBy("review_id", "label").agg(F.count("*").cast("int").alias("hits"))
    best = per_language.groupBy("review_id").agg(F.max("hits").alias("most"), F.collect_list(F.struct("hits", "label")).alias("all"))
    winners = F.filter("all", lambda x: x["hits"] == F.col("most"))
    clear = F.coalesce(F.size(winners) == 1, F.lit(False))
    return r.select("review_id").join(best, "review_id", "left").select(
        "review_id", F.when(clear, F.get(winners, F.lit(0))["label"]).otherwise("und").alias("language"),
        F.when(clear, F.col("most")).otherwise(0).alias("hits"))


def review_spam(spark: SparkSession, data_dir: str, min_copies: int = 3) -> DataFrame:
    """Reviews whose normalised text the same customer posted at least ``min_copies`` times, or with links.

    Copies are counted by an aggregate on (customer, text) joined back, not a window, so a
    customer posting one text very often is reduced map-side.
    """
    r = _latest_reviews(spark, data_dir)
    norm = F.trim(F.regexp_replace(F.lower("review_text"), r"\s+", " "))
    r = r.select("review_id", "customer_id", "review_text", norm.alias("_norm"))
    eligible = F.col("customer_id").isNotNull() & F.col("_norm").isNotNull() & (F.col("_norm") != "")
    counts = r.where(eligible).groupBy("customer_id", "_norm").agg(F.count(F.lit(1)).alias("_copies"))
    j = r.join(counts, ["customer_id", "_norm"], "left")
    copies = F.when(eligible, F.col("_copies")).otherwise(F.lit(1)).cast("long")
    link = F.coalesce(F.lower("review_text").rlike(r"https?://|www\."), F.lit(False))
    out = j.select("review_id", "customer_id", (eligible & (F.col("_copies") >= min_copies)).alias("repeated"),
                   link.alias("has_link"), copies.alias("copies"))
    return out.where(F.col("repeated") | F.col("has_link"))


def review_topics(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mentions, mean rating and sentiment counts per lexicon topic over silver reviews."""
    rev = load_silver(spark, data_dir, as_of)["reviews"]
    lexicon = read_table(spark, data_dir, "text_lexicon")
    topics = terms(lexicon, "topic", labels=True).withColumnRenamed("label", "topic")
    tagged = word_hits(rev, "review_id", "review_text", topics).select("review_id", "topic").distinct()
    e = tagged.join(rev.select("review_id", "rating", "sentiment_label"), "review_id")
    g = e.groupBy("topic").agg(F.count(F.lit(1)).alias("mentions"), F.round(F.avg("rating"), 2).alias("avg_rating"),
                               F.count_if(F.col("sentiment_label") == "positive").alias("positive"),
                               F.count_if(F.col("sentiment_label") == "negative").alias("negative"))
    labels = lexicon.where(F.col("kind") == "topic").select(F.col("label").alias("topic")).where(F.col("topic").isNotNull()).distinct()
    j = labels.join(g, "topic", "left")
    return j.select("topic", F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"), "avg_rating",
                    F.coalesce("positive", F.lit(0)).cast("long").alias("positive"),
                    F.coalesce("negative", F.lit(0)).cast("long").alias("negative"))


def review_keywords(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, k: int = 5) -> DataFrame:
    """Top-k TF-IDF terms of each product's reviews (a product's reviews form one document)."""
    rev = load_silver(spark, data_dir, as_of)["reviews"].where(F.col("product_id").isNotNull())
    stopwords = terms(read_table(spark, data_dir, "text_lexicon"), "stopword").select("term")
    e = (rev.select("product_id", F.explode(words("review_text")).alias("term")).where(F.length("term") >= 3)
         .join(stopwords, "term", "left_anti"))
    tc = materialize(e.groupBy("product_id", "term").agg(F.count(F.lit(1)).alias("_c")))
    per_doc = Window.partitionBy("product_id")
    tc = tc.withColumn("_tf", F.col("_c") / F.sum("_c").over(per_doc))
    df = tc.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = tc.agg(F.count_distinct("product_id").alias("_N"))
    scored = (tc.join(df, "term").join(F.broadcast(n_docs), how="inner", on=F.lit(True))
              .withColumn("score", F.col("_tf") * F.ln(F.col("_N") / F.col("_df"))))
    w = Window.partitionBy("product_id").orderBy(F.col("score").desc(), F.col("term").asc())
    return (scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("product_id", "rank", "term", "score"))
