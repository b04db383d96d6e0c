"""File-based readers and writers: raw JSON landing zones, CSV seeds and date-folder exports."""
from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopreel import DEFAULT_AS_OF
from shopreel.functions.times import as_timestamp

# How raw JSON documents are laid out in files.
LAYOUTS = ("object", "lines", "array")

RAW_FIELDS = ["transaction_id", "booking_id", "update_id", "review_id", "id", "unit_price", "quantity",
              "ticket_price", "seats_booked", "unit_cost", "quantity_received"]


def read_json_tree(spark: SparkSession, root: str, layout: str, fields: list[str] = RAW_FIELDS,
                   glob: str = "*.json") -> DataFrame:
    """Recursively read ``*.json`` files of one layout, every field as text, with a corrupt-record column.

    ``object`` is one JSON object per file, ``lines`` is JSON lines, ``array`` is one JSON
    array per file. Reading numbers as text keeps values sent as text ("2", "12.999").
    """
    if layout not in LAYOUTS:
        raise ValueError(f"layout must be one of {LAYOUTS}")
    schema = StructType.fromDDL(", ".join(f"{f} string" for f in fields) + ", _corrupt_record string")
    reader = (spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
              .option("multiLine", "false" if layout == "lines" else "true"))
    return reader.json(root).withColumn("source_file", F.col("_metadata.file_path"))


def split_unreadable(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records of files that parsed, names of files with an unreadable record)."""
    bad_files = parsed.where(F.col("_corrupt_record").isNotNull()).select("source_file").distinct()
    good = parsed.join(bad_files, "source_file", "left_anti").drop("_corrupt_record")
    return good, bad_files


def route_by_path(path_col: str = "source_file", root: str = "") -> F.Column:
    """Feed from the file path: 'sales' or 'pos' → pos, 'cinema' → cinema, 'inventory' → inventory, first match wins.

    Only the part below the folder ``root`` counts, wherever the landing zone lies.
    """
    p = F.regexp_replace(path_col, rf"^.*?\Q{root.rstrip('/')}\E/", "") if root else F.col(path_col)
    return (F.when(p.contains("sales") | p.contains("pos"), "pos").when(p.contains("cinema"), "cinema")
            .when(p.contains("inventory"), "inventory").otherwise("other"))


def _factor(text: str) -> F.Column:
    return F.coalesce(F.col(text).try_cast("decimal(38,10)").cast("double"), F.lit(0.0))


def add_lineage(df: DataFrame, stage: str, as_of: str = DEFAULT_AS_OF, path_col: str = "source_file") -> DataFrame:
    """processed_at, source_file (the row's input file unless already present) and processing_stage."""
    out = df.withColumn("processing_stage", F.lit(stage)).withColumn("processed_at", as_timestamp(as_of))
    if path_col not in df.columns:
        out = out.withColumn(path_col, F.col("_metadata.file_path"))
    return out


def clean_records(records: DataFrame, as_of: str = DEFAULT_AS_OF, root: str = "") -> DataFrame:
    """Total and lineage per raw record: price rounded half up to cents × quantity truncated toward zero.

    A missing or unreadable factor counts as 0; records of other feeds get a NULL total. The feed
    follows from the file's path below ``root``.
    """
    feed = route_by_path(root=root)
    qty = {"pos": "quantity", "cinema": "seats_booked", "inventory": "quantity_received"}
    price = {"pos": "unit_price", "cinema": "ticket_price", "inventory": "unit_cost"}
    total = F.lit(None).cast("double")
    for f in ("inventory", "cinema", "pos"):
        t = F.round(_factor(qty[f]).cast("long") * F.round(_factor(price[f]), 2), 2)
        total = F.when(F.col("feed") == f, t).otherwise(total)
    rid = F.coalesce(*[F.when(F.col(c) != "", F.col(c)) for c in ("transaction_id", "booking_id", "update_id", "review_id")],
                     F.col("id"), F.lit("unknown"))
    r = add_lineage(records.withColumn("feed", feed), "silver", as_of)
    return r.select("feed", rid.alias("record_id"), total.alias("total"), "processing_stage", "processed_at", "source_file")


def write_clean_json(clean: DataFrame, root: str) -> None:
    """Cleaned records as UTF-8 JSON by feed; a rerun overwrites."""
    clean.write.mode("overwrite").partitionBy("feed").json(root)


def raw_json_to_clean_json(spark: SparkSession, raw_root: str, layout: str, out_root: str,
                           as_of: str = DEFAULT_AS_OF, glob: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """Scan, route, clean and write raw JSON by feed; unreadable files are reported and skipped.

    Writes ``<out_root>/clean`` (JSON by feed, overwritten on rerun) and
    ``<out_root>/unreadable`` (one row per skipped file); returns both read back.
    """
    # Spark only filters on the corrupt-record column of a cached parse.
    parsed = read_json_tree(spark, raw_root, layout, glob=glob).persist()
    try:
        good, bad = split_unreadable(parsed)
        bad.write.mode("overwrite").parquet(f"{out_root}/unreadable")
        write_clean_json(clean_records(good, as_of, raw_root), f"{out_root}/clean")
    finally:
        parsed.unpersist()
    back = spark.read.schema("record_id string, total double, processing_stage string, processed_at timestamp, "
                             "source_file string, feed string").json(f"{out_root}/clean")
    return (back.select("feed", "record_id", "total", "processing_stage", "processed_at", "source_file"),
            spark.read.parquet(f"{out_root}/unreadable"))


# Padded text keeps its white space, and NULL is told from empty text.
CSV_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_NULL = "\\N"


def write_csv_seed(df: DataFrame, path: str) -> None:
    """One headed, quoted UTF-8 CSV file; NULL is an empty field, an empty string is ``""``."""
    (df.coalesce(1).write.mode("overwrite").option("header", "true").option("quoteAll", "false")
     .option("escape", '"').option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd").options(**CSV_TEXT)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path))


def load_seed_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Typed load of headed CSV master data with a declared schema (multi-line quoted values allowed)."""
    return (spark.read.schema(schema).option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("encoding", "UTF-8").option("dateFormat", "yyyy-MM-dd")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").option("mode", "FAILFAST").csv(path))


def export_by_date(df: DataFrame, ts: str, root: str, fmt: str = "json") -> None:
    """Write rows under ``date=YYYY-MM-DD`` folders of their own timestamp, as JSON or headed CSV.

    In CSV files, ``\\N`` stands for NULL.
    """
    if fmt not in ("json", "csv"):
        raise ValueError("fmt must be 'json' or 'csv'")
    w = df.withColumn("date", F.date_format(ts, "yyyy-MM-dd")).hint("rebalance", "date").write.mode("overwrite").partitionBy("date")
    if fmt == "csv":
        w.options(**CSV_TEXT, nullValue=CSV_NULL).option("escape", '"').option("header", "true").option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(root)
    else:
        w.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(root)


def read_export(spark: SparkSession, root: str, schema: str, fmt: str = "json") -> DataFrame:
    """Read an export back with the given schema plus the ``date`` folder value as text."""
    full = f"{schema}, date string"
    if fmt == "csv":
        return (spark.read.schema(full).options(**CSV_TEXT, nullValue=CSV_NULL).option("header", "true")
                .option("escape", '"').option("multiLine", "true")
                .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").csv(root))
    return spark.read.schema(full).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX").json(root)


def read_versions(spark: SparkSession, paths: list[str], target: str | StructType) -> DataFrame:
    """Read table versions with different schemas as one: missing columns are NULL, types are migrated.

    Each version is read with its own stored schema, columns are cast with ``try_cast`` to the
    target type (text such as "2" becomes 2, unreadable text NULL) and the versions are unioned
    by name.
    """
    target = StructType.fromDDL(target) if isinstance(target, str) else target
    out = None
    for p in paths:
        v = spark.read.parquet(p)
        have = set(v.columns)
        cols = [(F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in target.fields]
        part = v.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out
