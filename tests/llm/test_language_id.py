import os
import random

import numpy as np

from shopreel.llm.language_id import LanguageModel, document_languages, fit_pair, identify_languages, train

# Endings by language, close within a family; the words built from them are made up for the tests.
ENDINGS = {"es": ["cion", "dad", "mente", "illo"], "pt": ["cao", "dade", "mente", "inho"], "de": ["ung", "heit", "lich", "chen"], "xx": ["qqaa", "zzuu"]}
SCHEMA = "doc_id long, text string, lang string, lang_pred string, score string"


def texts(rng, n):
    rows = []
    for i in range(n):
        lang = rng.choice(list(ENDINGS))
        words = ["".join(rng.choice("aeiou") + rng.choice("lmnrst") for _ in range(2)) + rng.choice(ENDINGS[lang]) for _ in range(rng.randrange(3, 40))]
        rows.append((i, " ".join(words), lang, None, None))
    return rows


def test_unseen_texts_are_told_apart(spark):
    model = train(spark.createDataFrame(texts(random.Random(1), 600), SCHEMA))
    assert set(model.languages) == {"romance", "germanic", "xx"} and set(model.pairs) == {("es", "pt")}
    unseen = texts(random.Random(2), 300)
    found = {r.doc_id: r for r in identify_languages(spark.createDataFrame(unseen, SCHEMA), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, *_ in unseen]) > 0.97
    assert all(0 <= r.score <= 1 for r in found.values())


def test_margins_separate_two_groups():
    rng = np.random.default_rng(0)
    first = np.arange(200) % 2 == 0
    points = rng.normal(size=(200, 5)).astype(np.float32) + np.where(first, 3, -3)[:, None].astype(np.float32)
    weights, bias = fit_pair(points, first)
    assert ((points @ weights + bias > 0) == first).all()


def test_odd_texts(spark):
    rows = [(1, None, "es", None, None), (2, "", "de", None, None), (3, "12 %! ²", "de", None, None), (None, "a", None, None, None),
            (4, "heitung " * 200_000, "de", None, None), (4, "heitung", "de", None, None), (5, "heitung", "de", None, None), (6, "漢字", None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sorted(((r.doc_id or 0, r.lang_pred) for r in identify_languages(docs, train(docs)).collect()))
    assert found == [(0, "de"), (1, "und"), (2, "und"), (3, "und"), (4, "de"), (4, "de"), (5, "de"), (6, "de")]
    nothing = train(docs.limit(0))
    assert nothing == LanguageModel() and identify_languages(docs.limit(0), nothing).count() == 0
    assert {(r.lang_pred, r.score) for r in identify_languages(docs, nothing).collect()} == {("und", 0.0)}


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    truth = spark.read.parquet(f"{folder}/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    assert (rows.lang == rows.lang_pred).mean() > 0.99
