"""Keeping the latest copy of each message.

A feed can deliver a message more than once (redelivery, exact repeats, corrections). The
latest copy of an id is the one with the greatest ingestion time, then partition, then
offset (NULLs count as oldest).

One id may carry a large share of all rows (a replay storm, or many rows with a NULL id),
so neither plan sends all copies of an id to one task:

* ``latest_copy`` is a top-1 ``row_number`` filter, which Spark plans with a partial
  ``WindowGroupLimit`` before the shuffle: every map task forwards at most one copy per id.
* ``flag_latest`` must keep every row (routing accounts for superseded copies), so it salts
  the id with a hash of the copy's arrival position. Rows are shuffled once on (id, salt)
  and ranked within it; the local winners (at most one per salt) are ranked per id, and the
  few (id, salt) pairs whose local winner lost are joined back on the partitioning the rows
  already have. The salt is a function of the row, so every branch of the plan that
  recomputes it agrees. Repeats of one record at one arrival position share a salt; they are
  identical copies of a single message.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("ingestion_timestamp", "partition", "offset")


def _newest_first(order_by: Sequence[str]) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in order_by]


def _salt_count(df: DataFrame) -> int:
    # As many salts as shuffle partitions: a hot id then spreads over every reducer.
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def flag_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER,
                flag: str = "_is_latest", salts: int | None = None) -> DataFrame:
    """Add a boolean column that is true on exactly one row, the latest, of each key.

    NULL keys form one group, as in ``GROUP BY``. Rows tied on every ordering column are
    interchangeable; one of them is flagged.
    """
    n = salts or _salt_count(df)
    s = (df.withColumn("_key", F.struct(*keys))
         .withColumn("_salt", F.pmod(F.xxhash64(*order_by), F.lit(n))))
    s = s.withColumn("_local", F.row_number().over(Window.partitionBy("_key", "_salt").orderBy(*_newest_first(order_by))))
    winners = s.where(F.col("_local") == 1).select("_key", "_salt", *order_by)
    per_key = Window.partitionBy("_key").orderBy(*_newest_first(order_by), F.col("_salt").desc())
    lost = (winners.withColumn("_rank", F.row_number().over(per_key)).where(F.col("_rank") > 1)
            .select("_key", "_salt", F.lit(True).alias("_lost")))
    out = s.join(lost, ["_key", "_salt"], "left")
    return (out.withColumn(flag, (F.col("_local") == 1) & F.col("_lost").isNull())
            .drop("_key", "_salt", "_local", "_lost"))


def latest_copy(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the latest by ``order_by`` (descending, NULLs last)."""
    w = Window.partitionBy(*keys).orderBy(*_newest_first(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
