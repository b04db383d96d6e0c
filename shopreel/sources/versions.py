"""A stored table of versions that takes changes without rewriting its history.

Each applied change set has a number and three folders under the table's path:

* ``closed/applied=n``: the versions it closed; they never change again.
* ``changes/applied=n``: every version it touched, with the action taken.
* ``open/applied=n``: all versions open afterwards, one per key. It is written last, so a change set
  that stopped half-way doesn't count and is written anew by the next run.
"""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shopreel.sources.upkeep import read_or_none


class VersionTable:
    """Versions of ``key`` at ``path``. ``schema`` includes ``effective_start`` and ``effective_end`` (NULL: open)."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: StructType) -> None:
        self.spark, self.path, self.key, self.schema = spark, path.rstrip("/"), key, schema

    def _last(self) -> int | None:
        """The number of the last complete change set: the newest folder of open versions with its success mark."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/open/applied=*/_SUCCESS")
        marks = folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(folder) or []
        return max((int(m.getPath().getParent().getName().split("=")[1]) for m in marks), default=None)

    def exists(self) -> bool:
        return self._last() is not None

    def create(self, versions: DataFrame) -> None:
        """Store a whole history as the first state."""
        self._write(0, versions.where("effective_end IS NOT NULL"), versions.where("effective_end IS NULL"))

    def _write(self, number: int, closed: DataFrame, opened: DataFrame) -> None:
        for name, versions in (("closed", closed), ("open", opened)):
            versions.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{name}/applied={number}")

    def current(self) -> DataFrame:
        """The open versions."""
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/open/applied={self._last()}")

    def versions(self) -> DataFrame:
        """All versions, closed and open."""
        closed = self.spark.read.schema(StructType([*self.schema.fields, StructField("applied", IntegerType())])).parquet(f"{self.path}/closed")
        return closed.where(F.col("applied") <= self._last()).drop("applied").unionByName(self.current())

    def apply(self, touched: DataFrame) -> DataFrame:
        """Store the versions in ``touched`` (with an ``action``) and return them; without any, nothing is written."""
        number = self._last() + 1
        path = f"{self.path}/changes/applied={number}"
        touched.write.mode("overwrite").parquet(path)
        changes = self.spark.read.schema(touched.schema).parquet(path)
        if not changes.isEmpty():
            current = self.current()
            kept = current.join(changes.select(F.col(self.key).alias("_key")).distinct(), F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
            self._write(number, changes.where("effective_end IS NOT NULL"),
                        kept.unionByName(changes.where("effective_end IS NULL").select(*self.schema.names)))
        return changes

    def log(self) -> DataFrame:
        """How many versions each applied change set opened, closed and updated, by action."""
        changes = read_or_none(self.spark, f"{self.path}/changes")
        if changes is None:
            return self.spark.createDataFrame([], "applied int, action string, versions long")
        return changes.where(F.col("applied") <= self._last()).groupBy("applied", "action").agg(F.count("*").alias("versions"))
