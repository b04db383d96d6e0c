import random
import re

from shopreel.llm.components import connected_components
from shopreel.llm.minhash_join import keep_one_of_each, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text, width):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_components(rows, width, percent=80):
    sets = [(i, plain_set(t, width)) for i, t in rows]
    group = {i: i for i, _ in rows}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = root(i), root(j)
                group[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in sets}


def edited(rng, words, share):
    return " ".join(rng.choice("xyzuvw") * 3 + str(rng.random()) if rng.random() < share else w for w in words)


def corpus():
    """Groups of copies edited to various degrees, around the limit too, among unrelated texts with common words."""
    rng = random.Random(4)
    common = ["the", "of", "and", "to", "in", "a"]
    texts = [" ".join(rng.choice(common) if rng.random() < 0.5 else f"w{rng.randrange(9000)}" for _ in range(rng.randrange(5, 120)))
             for _ in range(120)]
    for base, copies in ((3, 60), (7, 15), (8, 5), (11, 2)):
        words = (texts[base] + " " + texts[base + 20] + " " + texts[base + 40]).split()
        texts += [edited(rng, words, rng.choice([0, 0.01, 0.03, 0.05, 0.07])) for _ in range(copies)]
    texts += [None, "", " \n ", "one", "One", "one two", "ONE\ttwo", "one two three", "É one two", "é one two", "a b c d e", "a b c d e f",
              "a b c d e f g", "to to to to", "to to", "z " * 50_000, "q" * 100_000]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    return list(zip(ids, texts))


def test_groups_match_comparing_everything(documents):
    rows = corpus()
    for width in (2, 5):
        expected = plain_components(rows, width)
        got = {r.doc_id: r for r in near_duplicates(documents(rows), width=width).collect()}
        assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
        assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_filter_keeps_one_of_each_group(documents):
    docs = documents([(5, "a b c d e f g h"), (2, "A b c d e f g h"), (9, "other words"), (None, "a b c d e f g h"), (7, None), (8, None), (None, "some more words of a text")])
    left = keep_one_of_each(docs.selectExpr("*", "1 AS kept", "2 AS doc"))
    assert sorted((str(r.doc_id), r.text) for r in left.collect() if r.text) == [
        ("2", "A b c d e f g h"), ("9", "other words"), ("None", "some more words of a text")]
    assert left.where("text IS NULL").count() == 2
    assert left.columns == [*docs.columns, "kept", "doc"]
    assert near_duplicates(documents([])).count() == 0


def test_repeated_ids_do_not_multiply(documents):
    rows = near_duplicates(documents([(1, "a b c d e f"), (1, "a b c d e f"), (1, None), (2, "a b c d e f")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows) == [(1, 1), (1, 1), (1, 1), (2, 1)]


def test_components_of_chains_stars_and_odd_links(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(i, 50) for i in range(60, 90)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, None), (50, 60), (5, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 50 for i in [50, *range(60, 90)]}, 4: 4, 5: 4}
    assert connected_components(links.limit(0)).count() == 0
