"""The credentials in these tests are made up."""
import os
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from shopreel.llm.tokens import read_vocabulary


def prose(seed, n=120):
    return " ".join(f"w{(seed * 7919 + k * k * 31) % 100_003}" for k in range(n))


def test_each_stage_takes_effect(documents, spark):
    rows = [(i, prose(i), f"s{i % 4}") for i in range(200)]
    rows += [(1000 + i, prose(3) + f" extra{i}", "s1") for i in range(30)]
    rows += [(None, prose(700)), (None, prose(701)), (5, prose(702)), (None, "too short"), (None, prose(3) + " extra")]
    rows += [(2000, "spam ### " * 100, "s1"), (2001, "too short", "s2"), (2002, None, None), (2003, prose(900) + " password=b7db7aa4a5fcc78305", "s3")]
    docs = documents(rows)
    after = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        after[name] = docs.collect()
    ids = {name: {r.doc_id for r in rows} for name, rows in after.items()}
    assert ids["quality rules"] == {i for i, *_ in rows} - {2000, 2001, 2002}
    assert ids["near duplicates"] == {None, *range(200), 2003} == ids["secret scans"]
    assert {r.text for r in after["near duplicates"] if r.doc_id in (None, 5)} == {prose(5), prose(700), prose(701), prose(702)}
    assert not any("password=" in r.text for r in after["secret scans"])
    assert len(after["source mix"]) > len(ids["source mix"]) > 100
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert sum(r.piece == 0 for r in placed) == len(after["source mix"])
    tokenizer = Tokenizer.from_str(read_vocabulary())
    texts = Counter((r.doc_id, (*tokenizer.encode(r.text, add_special_tokens=False).ids, 1)) for r in after["source mix"])
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in placed) == texts


def test_run_over_stored_tables(spark, data_root):
    assert corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001")).count() > 50
