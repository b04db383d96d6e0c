"""Top-k helpers.

A global top-k is ``orderBy(...).limit(k)``, which Spark plans as TakeOrderedAndProject:
each partition keeps only k rows, so nothing unbounded reaches one task. A per-group top-k
uses ``row_number`` over the group, after the data is already aggregated to one row per
(group, item).
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` (which must be a total order), with a 1-based rank."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    # At most k rows remain, so this single-partition window is bounded by k.
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def top_k_per_group(df: DataFrame, k: int, group: Sequence[str], order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def ordered_array(top: DataFrame, rank_col: str, fields: Sequence[str]) -> Column:
    """Aggregate expression: the rows of a (bounded) top-k frame as an array ordered by rank."""
    s = F.struct(F.col(rank_col).alias("r"), *[F.col(f) for f in fields])
    return F.transform(F.array_sort(F.collect_list(s)),
                       lambda x: F.struct(*[x[f].alias(f) for f in fields]))
