"""Catalog tables with declared schemas, filled in batches that must fit them."""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopreel.session import stored


def create_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Create a Parquet (Snappy) table from its declared schema unless it exists."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}) USING parquet TBLPROPERTIES ('parquet.compression'='snappy')")


def misfits(rows: DataFrame, schema: StructType) -> list[str]:
    """Why ``rows`` don't fit ``schema``: missing, unexpected and wrongly typed columns. Their order doesn't matter."""
    given, declared = dict(rows.dtypes), {f.name: f.dataType.simpleString() for f in schema}
    return ([f"{c} is missing" for c in declared if c not in given]
            + [f"{c} is not declared" for c in given if c not in declared]
            + [f"{c} is {given[c]} instead of {kind}" for c, kind in declared.items() if given.get(c, kind) != kind])


def append_batches(rows: DataFrame, name: str, batch: Column) -> None:
    """Append the batches among ``rows`` that the table doesn't hold yet; ``batch`` tells a row's batch.

    Rows that don't fit the table's schema are refused as a whole, and the table stays as it is. All
    batches that wait are appended by one write, so catching up on many days takes one pass over
    them. A batch must be complete when it is loaded: rows that join it later are not appended.
    """
    table = rows.sparkSession.table(name)
    wrong = misfits(rows, table.schema)
    if wrong:
        raise ValueError(f"rows don't fit {name}: {', '.join(wrong)}")
    held = stored(table.select(batch.alias("_held")).distinct(), "held-batches")
    rows.join(held, batch.eqNullSafe(F.col("_held")), "left_anti").select(*table.columns).write.insertInto(name)
