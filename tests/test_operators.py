"""Distributed operators checked against brute-force versions on small built rows."""
import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from shopreel.operators.asof import elementary_intervals, join_as_of
from shopreel.operators.ids import dense_ids
from shopreel.operators.quality import duplicate_profile, null_profile
from shopreel.operators.stats import exact_quantiles


def test_exact_quantiles_match_numpy_with_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("cold", float(rng.random() * 100)) for _ in range(101)]
    rows += [("one", 7.0), ("nulls", None), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    for g in ("hot", "cold", "one", None):
        vals = np.array([v for k, v in rows if k == g and v is not None])
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert abs(getattr(got[g], name) - np.percentile(vals, p * 100)) < 1e-9
        assert got[g].n == len(vals)
    assert "nulls" not in got
    whole = exact_quantiles(df, [], "v", {"med": 0.5}).first()
    assert abs(whole.med - np.percentile([v for _, v in rows if v is not None], 50)) < 1e-9


def test_as_of_join_matches_brute_force(spark):
    t = dt.datetime
    versions = [
        ("x", "ID2", t(2025, 1, 1), t(2025, 3, 1)), ("x", "ID2", t(2025, 3, 1), None),
        ("x", "ID1", t(2025, 2, 1), t(2025, 4, 1)), ("y", "ID3", t(1900, 1, 1), None),
    ]
    dim = spark.createDataFrame(versions, "name string, id string, effective_start timestamp, effective_end timestamp")
    facts = [("f1", "x", t(2025, 1, 15)), ("f2", "x", t(2025, 2, 15)), ("f3", "x", t(2025, 3, 1)),
             ("f4", "x", t(2025, 4, 1)), ("f5", "y", t(2025, 1, 1)), ("f6", "z", t(2025, 1, 1)), ("f7", None, t(2025, 1, 1))]
    fdf = spark.createDataFrame(facts, "fid string, name string, ts timestamp")
    got = {r.fid: r.id for r in join_as_of(fdf, elementary_intervals(dim, "name", "id"), F.col("name"), F.col("ts"), "name").collect()}

    def brute(name, ts):
        ids = [i for n, i, s, e in versions if n == name and s <= ts and (e is None or ts < e)]
        return min(ids) if ids else None
    assert got == {fid: brute(n, ts) for fid, n, ts in facts}


def test_profiles_on_odd_rows(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), (None, "x"), (None, "y"), ("b", "z")], "k string, v string")
    d = duplicate_profile(df, ["k"]).first()
    assert (d.total_records, d.unique_records, d.duplicate_records, d.duplicate_percentage) == (5, 3, 2, 40.0)
    n = {r.column_name: (r.null_count, r.null_percentage) for r in null_profile(df).collect()}
    assert n == {"k": (2, 40.0), "v": (1, 20.0)}
    empty = duplicate_profile(df.limit(0), ["k"]).first()
    assert (empty.total_records, empty.duplicate_percentage) == (0, 0.0)


def test_dense_ids_are_unique_and_dense(spark):
    keys = spark.createDataFrame([(f"k{i % 997}",) for i in range(5000)] + [(None,)], "k string")
    ids = dense_ids(keys, "k", buckets=7)
    got = sorted(r.id for r in ids.collect())
    assert got == list(range(997))


def _brute_latest(rows):
    """Per key, the greatest (ingestion_timestamp, partition, offset) with NULLs oldest."""
    best = {}
    for r in rows:
        pos = tuple((0, 0) if v is None else (1, v) for v in r[1:4])
        if r[0] not in best or pos > best[r[0]]:
            best[r[0]] = pos
    return best


def test_flag_latest_flags_one_latest_row_per_key_with_hot_and_null_keys(spark):
    from shopreel.operators.dedupe import flag_latest, latest_copy
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # a third of all rows are copies of one id, some of them exact repeats
        key = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"id{rnd.randrange(400)}")
        ts = None if i % 29 == 0 else dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randrange(50))
        rows.append((key, ts, rnd.randrange(3), None if i % 31 == 0 else rnd.randrange(20), i))
    df = spark.createDataFrame(rows, "id string, ingestion_timestamp timestamp, partition int, offset int, n int").repartition(24)
    got = flag_latest(df, ["id"], salts=6).toPandas()
    assert len(got) == len(rows)
    flagged = got[got["_is_latest"]]
    assert flagged["id"].isna().sum() == 1
    assert flagged["id"].dropna().is_unique
    best = _brute_latest(rows)
    assert set(flagged["id"].where(flagged["id"].notna(), "<null>")) == {k if k is not None else "<null>" for k in best}
    for r in flagged.itertuples():
        pos = tuple((0, 0) if v is None or v != v else (1, v) for v in (
            None if r.ingestion_timestamp is None or str(r.ingestion_timestamp) == "NaT" else r.ingestion_timestamp.to_pydatetime(),
            r.partition, None if r.offset != r.offset else int(r.offset)))
        assert pos == best[None if r.id is None else r.id]
    assert latest_copy(df, ["id"]).count() == len(best)
