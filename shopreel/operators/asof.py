"""Joining facts to the dimension version valid at event time.

Versions are half-open intervals ``[start, end)`` (NULL end = open). When several versions of
different members can match one fact, the dimension side is first cut into non-overlapping
elementary intervals per lookup value, each carrying the winning member. The fact join is
then an equi-join on the lookup value plus a range condition, and it matches at most one row
per fact: no post-join de-duplication shuffle is needed. All of the interval work runs on the
(small) dimension.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def elementary_intervals(dim: DataFrame, lookup: str, value: str, start: str = "effective_start",
                         end: str = "effective_end", extra: tuple[str, ...] = ()) -> DataFrame:
    """Non-overlapping ``[_start, _end)`` pieces per ``lookup`` with the smallest covering ``value``.

    ``extra`` columns are taken from the winning version (the one with that smallest value
    covering the piece; ties between its own versions cannot occur since a member's versions
    do not overlap).
    """
    bounds = (dim.select(lookup, F.col(start).alias("_b"))
              .unionByName(dim.where(F.col(end).isNotNull()).select(lookup, F.col(end).alias("_b")))
              .distinct())
    w = Window.partitionBy(lookup).orderBy("_b")
    pieces = bounds.withColumn("_e", F.lead("_b").over(w))
    cover = pieces.alias("p").join(
        dim.alias("d"),
        (F.col(f"p.{lookup}") == F.col(f"d.{lookup}"))
        & (F.col(f"d.{start}") <= F.col("p._b"))
        & (F.col(f"d.{end}").isNull() | (F.col("p._b") < F.col(f"d.{end}"))),
        "inner",
    )
    payload = F.struct(F.col(f"d.{value}").alias(value), *[F.col(f"d.{c}").alias(c) for c in extra])
    best = cover.groupBy(F.col(f"p.{lookup}").alias(lookup), F.col("p._b").alias("_start"), F.col("p._e").alias("_end")).agg(
        F.min_by(payload, F.col(f"d.{value}")).alias("_w"))
    return best.select(lookup, "_start", "_end", *[F.col(f"_w.{c}").alias(c) for c in (value, *extra)])


def join_as_of(facts: DataFrame, pieces: DataFrame, fact_lookup: Column, ts: Column, lookup: str,
               how: str = "left") -> DataFrame:
    """Attach the piece valid at ``ts`` whose ``lookup`` equals ``fact_lookup``."""
    f = facts.withColumn("_lk", fact_lookup).withColumn("_ts", ts)
    cond = ((F.col("_lk") == F.col(f"_p.{lookup}")) & (F.col("_p._start") <= F.col("_ts"))
            & (F.col("_p._end").isNull() | (F.col("_ts") < F.col("_p._end"))))
    p = pieces.alias("_p")
    out = f.join(p, cond, how)
    return out.drop("_lk", "_ts", F.col(f"_p.{lookup}"), F.col("_p._start"), F.col("_p._end"))
