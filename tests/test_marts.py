"""Two-level window jobs checked against straightforward pandas computations at sf0.01."""
import datetime as dt

from shopreel.plans import inventory
from shopreel.plans.facts import star_inputs


def test_running_stock_matches_single_window(spark, sf001):
    got = inventory.running_stock(spark, sf001).toPandas()
    mv = inventory.movements(spark.read.parquet(f"{sf001}/stock_movements.parquet")).toPandas()
    mv = mv.sort_values(["product_id", "warehouse_id", "ts", "update_id"])
    g = mv.groupby(["product_id", "warehouse_id"], sort=False)
    mv["running_net"] = g["stock_change"].transform(lambda s: s.fillna(0).cumsum())
    first = g.head(1).set_index(["product_id", "warehouse_id"])
    opening = first["current_stock"] - first["stock_change"]
    mv["_open"] = [opening.get((p, w)) for p, w in zip(mv.product_id, mv.warehouse_id)]
    mv["discrepancy"] = mv["current_stock"] - (mv["_open"] + mv["running_net"])
    a = got.set_index("update_id").sort_index()
    b = mv.set_index("update_id").sort_index()
    assert len(a) == len(b)
    assert (a["running_net"].astype("int64") == b["running_net"].astype("int64")).all()
    both = a["discrepancy"].notna() & b["discrepancy"].notna()
    assert (a["discrepancy"].isna() == b["discrepancy"].isna()).all()
    assert (a.loc[both, "discrepancy"].astype("int64") == b.loc[both, "discrepancy"].astype("int64")).all()
