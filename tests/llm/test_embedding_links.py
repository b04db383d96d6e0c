import os

import numpy as np

from shopreel.llm.embedding_links import Quantiser, linked_vectors


def plain_links(rows, similarity=0.9):
    usable = [(i, np.array(v, float)) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    root = {i: i for i, _ in rows}
    counts = dict.fromkeys(root, 0)
    unit = np.array([v / np.linalg.norm(v) for _, v in usable])
    ids = [i for i, _ in usable]
    linked = unit @ unit.T >= similarity
    for a, i in enumerate(ids):
        counts[i] = int(linked[a].sum()) - 1
    changed = True
    while changed:
        changed = False
        for a, i in enumerate(ids):
            low = min(root[ids[b]] for b in np.flatnonzero(linked[a]))
            changed |= low < root[i]
            root[i] = min(root[i], low)
    return {i: (counts[i], root[i]) for i in root}


def build(spark, rows):
    return spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, label int")


def test_links_match_comparing_everything(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=(300, 16))
    near = np.concatenate([base[:40] + rng.normal(size=(40, 16)) * s for s in (0.05, 0.2, 0.3)] + [base[7] + rng.normal(size=(150, 16)) * 0.1])
    vectors = [*base, *near, *[base[3]] * 60, *(2 * base[:5])]
    rows = [(1000 - i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [None] + [1.0] * 15), (2003, [float("nan")] * 16), (2004, [float("inf")] * 16), (2005, [])]
    expected = plain_links(rows)
    got = {r.vec_id: r for r in linked_vectors(build(spark, rows), block_rows=64).collect()}
    assert len(got) == len(rows)
    found, wanted = sum(r.n_links for r in got.values()), sum(n for n, _ in expected.values())
    assert all(r.n_links <= expected[i][0] for i, r in got.items()) and found >= 0.99 * wanted
    assert np.mean([r.component_id == expected[i][1] for i, r in got.items()]) > 0.98
    assert all(got[i].n_links == 0 and got[i].kept for i in range(2000, 2006))


def test_recall_on_stored_embeddings(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.1", "embeddings.parquet"))
    expected = plain_links([(r.vec_id, r.embedding) for r in table.collect()])
    got = {r.vec_id: (r.n_links, r.component_id) for r in linked_vectors(table).collect()}
    assert got == expected


def test_table_distances_stay_within_the_coding_error():
    rng = np.random.default_rng(1)
    unit = rng.normal(size=(500, 24))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    quantiser = Quantiser.train(unit, 10, entries=16)
    codes, errors = quantiser.encode(unit, np.full(500, 3))
    true = np.linalg.norm(unit[:20, None] - unit, axis=2)
    assert (np.abs(np.sqrt(quantiser.look_up(unit[:20], 3, codes)) - true) <= errors + 1e-6).all()


def test_nothing_usable(spark):
    assert linked_vectors(build(spark, [])).count() == 0
    assert {tuple(r) for r in linked_vectors(build(spark, [(4, None), (None, [1.0])])).collect()} == {(4, 0, 4, True), (None, 0, None, True)}
    assert [tuple(r) for r in linked_vectors(build(spark, [(4, [1.0, 2.0]), (4, [1.0, 2.0])])).collect()] == [(4, 1, 4, True)] * 2
