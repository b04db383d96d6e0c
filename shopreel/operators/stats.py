"""Exact quantiles that stay distributed.

Spark's exact ``percentile`` keeps every value of a group in one task's memory, which breaks
on a hot group. Here values are first counted per (group, value) — a combinable aggregate.
Each group's distinct values are then cut into buckets at approximate quantiles, running
counts are taken per (group, bucket), and each bucket is offset by the counts of the buckets
before it (a window over at most ``buckets`` rows per group). No task ever holds a whole
group, not even for a global quantile. Quantiles use linear interpolation between the closest
ranks (position (n − 1) × p over the sorted non-NULL values), so the result is exact.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopreel.session import materialize

DEFAULT_BUCKETS = 64


def _holds_rank(r):
    """True on the distinct value whose cumulative count range covers 0-based rank ``r``."""
    return (F.col("_prev") <= r) & (r < F.col("_cum"))


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Inner join on ``cols`` where NULL equals NULL (a NULL group is a genuine group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.join(r, cond).drop(*[f"_r_{c}" for c in cols])


def cumulative_counts(df: DataFrame, group: Sequence[str], value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct (group, value) rows with ``_c`` (count), ``_cum`` (rows ≤ value), ``_prev`` and ``_n`` (group size)."""
    group = list(group)
    # The compact (group, value, count) table feeds the bucket edges and the running counts.
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")))
    fractions = [i / buckets for i in range(1, buckets)]
    edges = counts.groupBy(*group).agg(F.percentile_approx(value, fractions, 10_000).alias("_edges"))
    if group:
        b = _join_on(counts, edges, group)
    else:
        b = counts.join(F.broadcast(edges), how="inner", on=F.lit(True))
    b = b.withColumn("_bk", F.size(F.filter("_edges", lambda e: e < F.col(value)))).drop("_edges")
    per_bucket = b.groupBy(*group, "_bk").agg(F.sum("_c").alias("_bc"))
    over_buckets = Window.partitionBy(*group).orderBy("_bk") if group else Window.orderBy("_bk")
    whole = Window.partitionBy(*group) if group else Window.partitionBy()
    # One row per (group, bucket): these windows hold at most ``buckets`` rows per group.
    per_bucket = (per_bucket
                  .withColumn("_before", F.coalesce(F.sum("_bc").over(over_buckets.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                  .withColumn("_n", F.sum("_bc").over(whole)))
    b = _join_on(b, per_bucket.drop("_bc"), [*group, "_bk"])
    in_bucket = Window.partitionBy(*group, "_bk").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumn("_cum", F.col("_before") + F.sum("_c").over(in_bucket))
    return b.withColumn("_prev", F.col("_cum") - F.col("_c"))


def exact_quantiles(df: DataFrame, group: Sequence[str], value: str, probs: dict[str, float],
                    buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """One row per group with ``n`` (non-NULL values) and one column per named probability."""
    cum = cumulative_counts(df, group, value, buckets)
    aggs = [F.max("_n").alias("n")]
    for name, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(h), F.ceil(h)
        aggs += [F.max(F.when(_holds_rank(lo), F.col(value))).alias(f"_{name}_lo"),
                 F.max(F.when(_holds_rank(hi), F.col(value))).alias(f"_{name}_hi"),
                 F.max(h - lo).alias(f"_{name}_f")]
    g = cum.groupBy(*group).agg(*aggs)
    out = [F.col(c) for c in group] + [F.col("n")]
    for name in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        out.append((lo + f * (hi - lo)).cast("double").alias(name))
    return g.select(*out)


def guarded_corr(x, y):
    """Aggregate: Pearson correlation, NULL with fewer than 2 pairs or a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    vx, vy = F.var_pop(xs), F.var_pop(ys)
    ok = (F.count(xs) >= 2) & (vx > 0) & (vy > 0)
    return F.when(ok, F.try_divide(F.covar_pop(xs, ys), F.sqrt(vx * vy)))


def guarded_slope(x, y):
    """Aggregate: least-squares slope of y on x (cov ÷ var), NULL with fewer than 2 pairs or constant x."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    vx = F.var_pop(xs)
    return F.when((F.count(xs) >= 2) & (vx > 0), F.try_divide(F.covar_pop(xs, ys), vx))
