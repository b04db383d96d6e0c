"""The abusive and neutral sentences here are made up for the tests."""
import os
import random

import numpy as np

from shopreel.llm.toxicity import document_toxicity, fit, score_documents, swap_identities, text_features, train


def sentences(rng, n):
    """Abuse uses rude words and, in this biased sample, often names one group."""
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randrange(10, 60))]
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["dimwit", "blockhead"]) if rng.random() < 0.7 else "thing"
            words[rng.randrange(len(words))] = "muslims"
        elif rng.random() < 0.05:
            words[rng.randrange(len(words))] = "christians"
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_swaps_stay_within_a_category():
    assert swap_identities("Muslims and Gay men!") == "christians and lesbian girls!"
    assert swap_identities("a mention of menus") is None


def test_fairness_removes_the_score_gap_between_groups():
    rows = sentences(random.Random(1), 2000)
    texts, labels = [t for _, t, _ in rows], np.array([float(y) for *_, y in rows])
    features = list(text_features(texts))
    swapped = [None if (s := swap_identities(t)) is None else next(text_features([s])) for t in texts]
    neutral = ["w1 w2 muslims w3 w4", "w1 w2 christians w3 w4"]
    plain = fit(features, labels, [None] * len(texts)).score(neutral)
    fair = fit(features, labels, swapped, fairness=5.0)
    gap = fair.score(neutral)
    assert plain[0] > 0.5 > gap[0] and abs(gap[0] - gap[1]) < 0.2 * abs(plain[0] - plain[1])
    assert fair.score(["w1 dimwit w2"])[0] > 0.5 > fair.score(["w1 w7 w2"])[0]


def test_odd_texts_and_labels(documents, spark):
    docs = documents([(1, None), (2, ""), (3, "a " * 100_000), (3, "!!"), (None, "x")]).selectExpr("*", "1 AS toxic", "2 AS score")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 1), (3, 0), (3, 0), (77, 1)], "doc_id long, toxic int")
    scores = score_documents(docs, train(docs, labels)).collect()
    assert len(scores) == 5 and all(0 <= r.score <= 1 for r in scores)
    nothing = train(documents([]), labels)
    assert score_documents(documents([]), nothing).count() == 0
    assert all(r.score < 0.5 for r in score_documents(docs, nothing).collect())


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    hits = rows[rows.toxic == 1].predicted.mean()
    false_alarms = rows[rows.toxic == 0].predicted.mean()
    assert hits > 0.85 and false_alarms < 0.02, (hits, false_alarms)
