"""Applying extracts one by one to a stored dimension gives the same versions as a full build."""
import os
from collections import Counter

from pyspark.sql import functions as F

from shopreel.plans.dimensions import apply_customer_extract, customer_dimension, customer_extract_apply, with_customer_keys
from shopreel.sources.versions import VersionTable

VERSION = ("customer_id string, segment string, loyalty_tier string, name string, email string, signup_date date, preferred_genres string, "
           "effective_start timestamp, effective_end timestamp")


def schema_of(spark, ddl):
    return spark.createDataFrame([], ddl).schema


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_each_extract_is_applied_once(spark, scratch_dir):
    rows = [("a", "Ann", None, "A", "1", 1), ("b", "Bo", "x", "A", None, 1), ("c", "Cy", "x", "B", "1", 1),
            ("a", "Ann", None, "B", "1", 2), ("b", "Bob", "x", "A", None, 2), ("d", "Di", "x", None, "1", 2),
            ("a", "Ann", "new", "B", "2", 3), ("c", "Cy", "x", "B", "1", 3), ("d", "Di", "x", "", "1", 3)]
    extracts = spark.createDataFrame([(c, n, e, s, t, f"2025-0{day}-01 23:00:00") for c, n, e, s, t, day in rows],
                                     "customer_id string, name string, email string, segment string, loyalty_tier string, at string").select(
        "customer_id", "name", "email", F.lit(None).cast("date").alias("signup_date"), F.lit("").alias("preferred_genres"),
        "segment", "loyalty_tier", F.col("at").cast("timestamp").alias("extracted_at"))
    table = VersionTable(spark, f"{scratch_dir}/customers", "customer_id", schema_of(spark, VERSION))
    table.create(spark.createDataFrame([], VERSION))
    expected = [{("a", "new"), ("b", "new"), ("c", "new")}, {("a", "expired"), ("a", "opened"), ("b", "updated"), ("d", "new")},
                {("a", "expired"), ("a", "opened"), ("d", "expired"), ("d", "opened")}]
    for day, touched in enumerate(expected, 1):
        extract = extracts.where(F.month("extracted_at") == day)
        assert {(r.customer_id, r.action) for r in apply_customer_extract(table, extract).collect()} == touched
        assert apply_customer_extract(table, extract).count() == 0
        assert as_rows(with_customer_keys(table.versions())) == as_rows(customer_dimension(extracts.where(F.month("extracted_at") <= day)))
    assert {(r.applied, r.action): r.versions for r in table.log().collect()} == {
        (1, "new"): 3, (2, "expired"): 1, (2, "opened"): 1, (2, "updated"): 1, (2, "new"): 1, (3, "expired"): 2, (3, "opened"): 2}


def test_newest_landed_extract(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    changes = customer_extract_apply(spark, data, out_root=scratch_dir)
    found = changes.groupBy("customer_id").agg(F.collect_set("action").alias("a"), F.max("effective_start").alias("s"), F.max("effective_end").alias("e")).collect()
    assert {tuple(sorted(r.a)) for r in found} == {("new",), ("updated",), ("expired", "opened")}
    assert all(r.s == r.e for r in found if len(r.a) == 2)
    table = VersionTable(spark, scratch_dir, "customer_id", schema_of(spark, VERSION))
    assert as_rows(with_customer_keys(table.versions())) == as_rows(customer_dimension(spark.read.parquet(f"{data}/customer_snapshots.parquet")))
    assert customer_extract_apply(spark, data, out_root=scratch_dir).count() == 0
