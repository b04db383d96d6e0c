"""Generic helpers on small built rows."""
import datetime as dt

from pyspark.sql import functions as F


def test_apply_rules_lists_every_failure(spark):
    from shopreel.plans.silver import apply_rules
    df = spark.createDataFrame([(1, 2.0), (0, None), (None, 1.0)], "quantity int, unit_price double")
    rules = {"quantity_positive": F.col("quantity") > 0, "unit_price_positive": F.col("unit_price") > 0}
    got = [(r.failed_rules, r.passes_rules) for r in apply_rules(df, rules).collect()]
    assert got == [([], True), (["quantity_positive", "unit_price_positive"], False), (["quantity_positive"], False)]


def test_changed_rows_compares_null_safely(spark):
    from shopreel.operators.scd import changed_rows
    dim = spark.createDataFrame([("a", "VIP", None, None), ("b", "Casual", "Gold", None), ("c", "X", "Y", dt.datetime(2025, 1, 1))],
                                "customer_id string, segment string, loyalty_tier string, effective_end timestamp")
    inc = spark.createDataFrame([("a", "VIP", "Gold"), ("b", "Casual", "Gold"), ("c", "X", "Y")],
                                "customer_id string, segment string, loyalty_tier string")
    got = sorted(r.customer_id for r in changed_rows(inc, dim, "customer_id", ["segment", "loyalty_tier"]).collect())
    assert got == ["a"]
