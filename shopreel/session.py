"""Spark session helpers.

Jobs never read the wall clock for results; they take ``as_of``. The session time zone is
UTC so that zone-less event times mean UTC and date parts are UTC parts.
"""
from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.ui.enabled": "false",
    # Checkpoints written by materialize() are removed once their DataFrames are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "shopreel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (via the SparkContext).

    Jobs that must materialise intermediate state or write side tables without an explicit
    path use a fresh subfolder of it, so that every executor can reach what they write. When
    the setting is unset, a local session uses its warehouse folder; on a cluster, where that
    folder may exist on one machine only, this raises an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Connect) session has no SparkContext; its server owns the setting
    root = sc.getCheckpointDir() if sc is not None else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if sc is not None and not sc.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if sc is not None:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/shopreel-runs/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and continue from the written rows.

    Readers scan only the columns they need, Spark knows the true size when it plans joins, and
    a lost executor costs a re-read instead of a recomputation. The folder is new for each call
    and is removed when the session ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored rows.

    Used where one intermediate feeds several branches of a job: the branches then read the
    stored rows instead of each recomputing (and rescanning) the input. The checkpoint is
    reliable (in the shared folder), so a lost executor does not force a recomputation of
    the lineage.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
