from collections import Counter
from pathlib import Path
import random
import re

import duckdb
import pytest

import shopreel.llm
from shopreel.llm.source_divergence import corpus_divergence, divergence_report

SCHEMA = "doc_id long, text string, lang string, source string, value string, term string"
SQL = (Path(shopreel.llm.__file__).parent / "source_divergence.sql").read_text()


def by_force(rows, min_docs, top):
    """The report from plain loops over every term and every pair of sources."""
    rows = [(text or "", lang or "", source or "") for _, text, lang, source, *_ in rows]
    out = []
    for lang in {r[1] for r in rows}:
        counts, docs = {}, Counter()
        for text, _, source in (r for r in rows if r[1] == lang):
            lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
            terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
            counts.setdefault(source, Counter()).update(terms)
            docs.update(set(terms))
        kept = [t for t, n in docs.items() if n >= min_docs]
        counts[None] = sum(counts.values(), Counter())

        def share(source, term):
            return 1 + 10**9 * (counts[source][term] + 2) // (sum(counts[source][t] for t in kept) + 2 * len(kept))

        def gap(p, q):
            return (p - q) ** 2 // (p + q)
        sources = [s for s in counts if s is not None]
        for source in sources:
            pairs = [(o, sum(gap(share(source, t), share(o, t)) for t in kept)) for o in sources if o != source]
            terms = [(t, gap(share(source, t), share(None, t))) for t in kept if counts[source][t] and share(source, t) > share(None, t)]
            for part, found, limit in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (-f[1], f[0].encode()))
                out += [(lang, source, part, item, value, i) for i, (item, value) in enumerate(found[:limit], 1)]
    return sorted(out)


def report(spark, rows, **options):
    return sorted(tuple(r) for r in divergence_report(spark.createDataFrame(rows, SCHEMA), **options).collect())


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "É", "é", "straße", "漢字", "x9y", "İ", "don't", "a_b", "zz"]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(12))), rng.choice(["en", "de", None, ""]),
             rng.choice(["a", "b", "c", "", None]), "v", "t") for i in range(80)]
    assert report(spark, rows, min_docs=3, top=4) == by_force(rows, 3, 4)


def test_odd_documents(spark):
    rows = [(1, None, None, None, None, None), (None, "", "en", "a", None, None), (2, "word " * 200_000, "en", "b", None, None),
            (2, "word", "en", "c", None, None), (2, "word", "en", "c", None, None), (3, "12 !?", "xx", "a", None, None), (4, "lone", "xx", "b", None, None)]
    assert report(spark, rows, min_docs=2) == by_force(rows, 2, 10)
    assert report(spark, rows) == by_force(rows, 10, 10)
    assert report(spark, []) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equals_sql(spark, data_root, folder):
    db = duckdb.connect()
    db.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/{folder}/documents.parquet'")
    assert sorted(tuple(r) for r in corpus_divergence(spark, f"{data_root}/{folder}").collect()) == sorted(db.execute(SQL).fetchall())
