import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopreel.llm.mixing import mix_plan, mixed_documents, split_quotas, target_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(1 + i * 7 % 50)), "abc"[min(i % 6, 2)]) for i in range(600)]
    rows += [(1000 + i, "tiny source here", "d") for i in range(2)] + [(2000 + i, f"no source {i}", None) for i in range(30)]
    return rows + [(3000, None, "a"), (3001, " \n", "b"), (3002, None, "empty"), (3003, "one\x85two\tthree", "b")]


def test_targets_follow_weights_up_to_three_times_the_source():
    assert target_words([100, 100, 100], [1, 1, 2]) == [75, 75, 150]
    # The first source is capped at 30; the rest is shared again.
    assert target_words([10, 100, 100], [5, 2, 1]) == [30, 120, 60]
    assert target_words([10, 20, 400], [5, 4, 1]) == [30, 60, 340]
    assert target_words([0, 5], [5, 1]) == [0, 5] and target_words([], []) == []


def test_every_source_meets_its_target_exactly(documents):
    rows = corpus()
    plan = mix_plan(documents(rows)).collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t, _ in rows}
    assert {r.doc_id: r.size for r in plan} == sizes and len(plan) == len(rows)
    source = {i: s for i, _, s in rows}
    taken, targets = Counter(), {}
    for r in plan:
        words = sum(c.words for c in r.copies)
        assert words <= 3 * r.size
        taken[source[r.doc_id]] += words
        targets[source[r.doc_id]] = r.target
    names = sorted(targets, key=lambda s: (s is None, s or ""))
    totals = [sum(sizes[i] for i in sizes if source[i] == s) for s in names]
    assert [targets[s] for s in names] == pytest.approx(target_words(totals, [5, 2, 1, 5, 2, 1]))
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in names)


def test_plan_does_not_depend_on_partitions(documents):
    docs = documents(corpus())
    def plan(d):
        return sorted(map(str, mix_plan(d, seed=3).collect()))
    assert plan(docs) == plan(docs.repartition(5, F.rand(1)))


def test_tree_meets_quotas_and_mixes_evenly():
    counts = split_quotas([6400, 640, 0, 64], 64, seed=1)
    assert counts.shape == (64, 4) and counts.sum(axis=0).tolist() == [6400, 640, 0, 64]
    assert set(counts.sum(axis=1).tolist()) <= {111, 110, 112}
    assert 60 < counts[:, 0].min() and counts[:, 1].max() < 30
    assert np.array_equal(counts, split_quotas([6400, 640, 0, 64], 64, seed=1))


def test_mixed_documents_are_whole_and_as_many_as_planned(documents):
    rows = corpus()
    docs = documents(rows).withColumn("size", F.lit("clash"))
    plan = mix_plan(docs).collect()
    assert any(c.words < r.size for r in plan for c in r.copies)
    copies = {r.doc_id: len(r.copies) for r in plan}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in mixed.collect()) == {(i, t): copies[i] for i, t, _ in rows if copies[i]}


def test_empty_table(documents):
    assert mix_plan(documents([])).count() == 0 and mixed_documents(documents([])).count() == 0
