"""Table upkeep on Parquet: upserts, compaction, retention and partition-scoped rewrites.

Parquet tables have no row-level MERGE, so an upsert computes the new state as a DataFrame,
stores it in the cluster's shared folder and then overwrites — only the touched ``date_key`` partitions when the table is
partitioned. One writer per table is assumed.
"""
from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopreel.session import stored


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def read_written(df: DataFrame, path: str) -> DataFrame:
    """The table at ``path``, to which ``df`` was written. It has the columns of ``df`` even if it has no rows."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def latest_by(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the greatest ``order`` (a combinable aggregate, no window)."""
    cols = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r")).select(key, "_r.*")


def merge_rows(target: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Rows of ``target`` whose key is not in ``updates``, plus ``updates`` (matched replaced, new inserted)."""
    if target is None:
        return updates
    keep = target.join(updates.select(key), key, "left_anti")
    return keep.unionByName(updates.select(*target.columns))


def replace_days(df: DataFrame, path: str, days: DataFrame | None = None, partition_by: str = "date_key") -> None:
    """Write ``df`` into the table at ``path``, replacing the partitions ``days`` (all, by default).

    A listed partition for which ``df`` has no rows becomes empty; other partitions stay as they
    are. Rows are gathered by partition first, so that each partition gets few files, and a
    large one is still written by several tasks.
    """
    spark = df.sparkSession
    current = read_or_none(spark, path)
    _overwrite_days(df, path, partition_by)
    if current is None:
        return
    old = spark.read.parquet(path).select(partition_by).distinct()
    if days is not None:
        old = old.join(days.select(partition_by), partition_by, "left_semi")
    _empty_days(df, path, old.join(df.select(partition_by), partition_by, "left_anti"), partition_by)


def _overwrite_days(df: DataFrame, path: str, partition_by: str) -> None:
    (df.hint("rebalance", partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_by).parquet(path))


def _empty_days(df: DataFrame, path: str, emptied: DataFrame, partition_by: str) -> None:
    """Leave the partitions ``emptied`` of the table at ``path``, which has the columns of ``df``, without rows."""
    nothing = df.sparkSession.createDataFrame([], df.drop(partition_by).schema)
    for (value,) in emptied.select(partition_by).where(F.col(partition_by).isNotNull()).collect():  # at most one per partition
        nothing.write.mode("overwrite").parquet(f"{path}/{partition_by}={value}")


def in_partitions(of: DataFrame, partition_by: str = "date_key") -> Column:
    """Whether a row lies in a partition that ``of`` has rows for, as a filter by which Spark reads no other partition.

    The values are collected: at most one per partition.
    """
    return F.col(partition_by).isin([value for (value,) in of.select(partition_by).distinct().collect() if value is not None])


def upsert_table(spark: SparkSession, path: str, updates: DataFrame, key: str, partition_by: str | None = None) -> DataFrame:
    """Upsert ``updates`` (one row per key) into the Parquet table at ``path`` and return the table.

    Unpartitioned tables are rewritten whole. Partitioned tables rewrite only partitions that
    gain or lose rows. Running the same upsert twice leaves the table unchanged.
    """
    current = read_or_none(spark, path)
    if current is None or partition_by is None:
        merged = stored(merge_rows(current, updates, key), "merged")
        w = merged.write.mode("overwrite")
        (w.partitionBy(partition_by) if partition_by else w).parquet(path)
        return spark.read.parquet(path)
    cols = current.columns
    old_days = current.join(updates.select(key), key, "left_semi").select(partition_by)
    touched = stored(old_days.unionByName(updates.select(partition_by)).distinct(), "touched")
    in_touched = current.join(touched, partition_by, "left_semi")
    replace_days(stored(merge_rows(in_touched.select(*cols), updates.select(*cols), key), "merged"), path, touched, partition_by)
    return spark.read.parquet(path)


def upsert_days(path: str, rows: DataFrame, ids: DataFrame, key: str, totals: dict[str, Column], partition_by: str = "date_key",
                add_files: bool = False) -> DataFrame:
    """Make ``rows`` the only rows of the given ``ids`` in the table at ``path``; rewrite just the partitions that change.

    An id without a row in ``rows`` leaves the table. A partition changes if the multiset of its rows
    does, in any column. Returns a row per changed partition: ``rows_before``, ``rows_after``, and each of
    ``totals`` (aggregates by name) before and after. Repeating a call finds nothing to change and writes nothing.

    The ids are looked up in the whole table; its other columns are read only in partitions that hold
    some of them or that change. ``rows`` and ``ids`` are read several times, so they should be stored.

    With ``add_files``, partitions that hold none of the ids keep their files and get the new rows in
    further ones. That suits calls that are rare: frequent ones would leave many small files.
    """
    table = read_written(rows, path)
    ids = ids.select(key)
    holding = in_partitions(table.join(ids, key, "left_semi"), partition_by) | F.col(partition_by).isNull()
    old = table.where(holding).join(ids, key, "left_semi").select(*rows.columns)
    balance = old.withColumn("_more", F.lit(-1)).unionByName(rows.withColumn("_more", F.lit(1))).groupBy(*rows.columns).agg(F.sum("_more").alias("_more"))
    days = stored(balance.where("_more != 0").select(partition_by).distinct(), "changed-days")
    changed = in_partitions(days, partition_by)
    totals = {"rows": F.count("*"), **totals}

    def measured(df: DataFrame, when: str) -> DataFrame:
        return df.groupBy(partition_by).agg(*[c.alias(f"{name}_{when}") for name, c in totals.items()])

    growing = changed & ~holding if add_files else F.lit(False)
    rewritten = changed & ~growing
    content = stored(table.where(rewritten).join(ids, key, "left_anti").select(*rows.columns).unionByName(rows.where(rewritten)), "changed-content")
    after = content.unionByName(table.where(growing)).unionByName(rows.where(growing))
    changes = stored(days.join(measured(table.where(changed), "before"), partition_by, "left").join(measured(after, "after"), partition_by, "left"), "changes")
    if not days.isEmpty():
        if add_files:  # first, so that an id that moves is never missing
            rows.where(growing).hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
        _overwrite_days(content, path, partition_by)
        _empty_days(content, path, changes.where("rows_before > 0 AND rows_after IS NULL"), partition_by)
    return changes.na.fill(0, ["rows_before", "rows_after"])


def compact(spark: SparkSession, src: DataFrame, dst: str, cluster_by: Sequence[str], bloom_columns: Sequence[str],
            rows_per_file: int = 2_000_000, table_name: str | None = None) -> DataFrame:
    """Rewrite rows into fewer, range-clustered files with Parquet Bloom filters; refresh statistics.

    The number of files follows the row count (Parquet answers it from footers), so each
    output file holds about ``rows_per_file`` rows. With ``table_name`` the output is
    registered as an external table and ``ANALYZE TABLE`` refreshes its statistics.
    """
    n_files = max(1, -(-src.count() // rows_per_file))
    clustered = src.repartitionByRange(n_files, *cluster_by).sortWithinPartitions(*cluster_by)
    w = clustered.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    for c in bloom_columns:
        w = w.option(f"parquet.bloom.filter.enabled#{c}", "true")
    w.parquet(dst)
    if table_name:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} USING parquet LOCATION '{dst}'")
        spark.sql(f"REFRESH TABLE {table_name}")
        spark.sql(f"ANALYZE TABLE {table_name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.read.parquet(dst)


def partitioned_table(spark: SparkSession, df: DataFrame, database: str, location: str, name: str,
                      partition_col: str, partition_expr: Column) -> str:
    """Load ``df`` into a managed catalog table partitioned by ``partition_col`` (from ``partition_expr``).

    The table lives in ``database``, created at ``location`` if missing; returns the full name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    full = f"{database}.{name}"
    df.withColumn(partition_col, partition_expr).write.mode("overwrite").partitionBy(partition_col).saveAsTable(full)
    return full


def apply_retention(spark: SparkSession, table: str, partition_col: str, cutoff: str) -> list[str]:
    """Drop whole partitions whose (date) value is before ``cutoff``; returns the dropped values.

    Partitions are listed from the catalog (one entry per partition, not per row) and dropped
    with one ``ALTER TABLE ... DROP PARTITION`` statement; no row is rewritten.
    """
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    values = [p.split("=", 1)[1] for p in parts if p.startswith(f"{partition_col}=")]
    old = sorted(v for v in values if v < cutoff)
    if old:
        specs = ", ".join(f"PARTITION ({partition_col} = '{v}')" for v in old)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs} PURGE")
    return old
