"""Type-2 versioning: batch history, one-extract apply, idempotence and validation."""
import datetime as dt

from pyspark.sql import functions as F

from shopreel.operators.scd import scd2_apply, scd2_from_extracts, validate_versions

SNAP = "customer_id string, segment string, loyalty_tier string, email string, extracted_at timestamp"


def t(s):
    return dt.datetime.fromisoformat(s)


def extracts(spark):
    # Made-up customers for the test.
    rows = [
        ("A", "Regular", "Gold", "a@x", t("2024-12-31 23:00:00")),
        ("B", "VIP", None, "b@x", t("2024-12-31 23:00:00")),
        ("A", "Regular", "Gold", "a2@x", t("2025-03-31 23:00:00")),   # in-place e-mail change
        ("B", "VIP", "Gold", "b@x", t("2025-03-31 23:01:00")),        # NULL → value is a change
        ("C", "Casual", "Silver", "c@x", t("2025-03-31 23:02:00")),   # new later
        ("C", "Casual", "Bronze", "c@x", t("2025-03-31 23:05:00")),   # corrected within the extract
        ("A", "VIP", "Gold", "a2@x", t("2025-06-30 23:00:00")),
        ("A", "VIP", "Gold", "a2@x", t("2025-06-30 23:00:00")),       # exact repeat
    ]
    return spark.createDataFrame(rows, SNAP)


def test_history_from_extracts(spark):
    v = scd2_from_extracts(extracts(spark), "customer_id", ["segment", "loyalty_tier"], ["email"])
    got = sorted(((r.customer_id, r.segment, r.loyalty_tier, r.email, r.effective_start, r.effective_end, r.is_current)
                  for r in v.collect()), key=lambda x: (x[0], x[4]))
    assert got == [
        ("A", "Regular", "Gold", "a2@x", t("1900-01-01 00:00:00"), t("2025-06-30 23:00:00"), False),
        ("A", "VIP", "Gold", "a2@x", t("2025-06-30 23:00:00"), None, True),
        ("B", "VIP", None, "b@x", t("1900-01-01 00:00:00"), t("2025-03-31 23:01:00"), False),
        ("B", "VIP", "Gold", "b@x", t("2025-03-31 23:01:00"), None, True),
        ("C", "Casual", "Bronze", "c@x", t("2025-03-31 23:05:00"), None, True),
    ]
    assert validate_versions(v, "customer_id").count() == 0


def test_apply_twice_changes_nothing(spark):
    ex = extracts(spark)
    first = ex.where(F.to_date("extracted_at") == "2024-12-31")
    dim, _ = scd2_apply(first.limit(0).select("customer_id", "segment", "loyalty_tier", "email")
                        .withColumn("effective_start", F.lit(None).cast("timestamp"))
                        .withColumn("effective_end", F.lit(None).cast("timestamp")),
                        first, "customer_id", ["segment", "loyalty_tier"], ["email"], F.lit("2024-12-31 23:00:00").cast("timestamp"))
    second = ex.where(F.col("customer_id") == "B").where(F.to_date("extracted_at") == "2025-03-31")
    once, counts = scd2_apply(dim.drop("is_current"), second, "customer_id", ["segment", "loyalty_tier"], ["email"],
                              F.lit("2025-03-31 23:01:00").cast("timestamp"))
    assert tuple(counts.first()) == (1, 0, 1)
    twice, counts2 = scd2_apply(once.drop("is_current"), second, "customer_id", ["segment", "loyalty_tier"], ["email"],
                                F.lit("2025-03-31 23:01:00").cast("timestamp"))
    assert tuple(counts2.first()) == (0, 0, 0)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert validate_versions(twice, "customer_id").count() == 0


def test_validation_finds_each_issue(spark):
    rows = [
        ("K1", t("2025-01-01 00:00:00"), t("2025-02-01 00:00:00")),
        ("K1", t("2025-03-01 00:00:00"), None),                      # gap before
        ("K2", t("2025-01-01 00:00:00"), t("2025-02-01 00:00:00")),  # no open version
        ("K3", t("2025-01-01 00:00:00"), None),
        ("K3", t("2025-02-01 00:00:00"), None),                      # two open, overlap
        ("K4", t("2025-02-01 00:00:00"), t("2025-01-01 00:00:00")),  # bad interval
        ("K4", t("2025-03-01 00:00:00"), None),
    ]
    dim = spark.createDataFrame(rows, "customer_id string, effective_start timestamp, effective_end timestamp")
    got = sorted((r.customer_id, r.issue) for r in validate_versions(dim, "customer_id").collect())
    assert got == [("K1", "gap"), ("K2", "no_open"), ("K3", "many_open"), ("K3", "overlap"), ("K4", "bad_interval"),
                   ("K4", "gap")]
