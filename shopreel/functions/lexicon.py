"""Look-ups of the words of texts in a lexicon table (sentiment words, topic words, stop-words).

Words are exploded and joined to the lexicon, so it may be of any size: Spark sends a small one
to every task and shuffles by word otherwise.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopreel.functions.text import words


def terms(lexicon: DataFrame, *kinds: str, labels: bool = False) -> DataFrame:
    """Distinct lower-cased terms of the given kinds, with their labels if asked for."""
    found = lexicon.where(F.col("term").isNotNull() & F.col("kind").isin(*kinds))
    return found.select(F.lower("term").alias("term"), "kind", *(["label"] if labels else [])).distinct()


def word_hits(texts: DataFrame, key: str, text: str, lexicon_terms: DataFrame) -> DataFrame:
    """One row per word of a text that is a term, with the columns of ``lexicon_terms``."""
    return texts.select(key, F.explode(words(text)).alias("term")).join(lexicon_terms, "term")


def sentiment_hits(texts: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """``texts`` (one row per ``key``) with the numbers of positive and negative words in ``text``."""
    hits = (word_hits(texts, key, text, terms(lexicon, "positive", "negative")).groupBy(key)
            .agg(F.count_if(F.col("kind") == "positive").alias("positive_hits"), F.count_if(F.col("kind") == "negative").alias("negative_hits")))
    return texts.join(hits, key, "left").fillna(0, ["positive_hits", "negative_hits"])
