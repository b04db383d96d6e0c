"""Dense integer ids for string keys, assigned without a global sort or a driver-side list.

Distinct keys are spread over ``buckets`` by hash; each bucket numbers its keys in order and
a small table of bucket sizes gives every bucket its offset. The result is deterministic
for the same input, so a recomputed task reproduces the same ids.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_ids(keys: DataFrame, key: str, id_col: str = "id", buckets: int = 256) -> DataFrame:
    d = keys.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    d = d.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy(key)))
    sizes = d.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the running offset is computed over at most ``buckets`` rows.
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return d.join(F.broadcast(offsets.select("_b", "_off")), "_b").select(
        key, (F.col("_off") + F.col("_rn") - 1).cast("int").alias(id_col))
