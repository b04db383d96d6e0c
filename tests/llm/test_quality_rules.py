import re
from collections import Counter

from shopreel.llm.quality_rules import judge_documents, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    runs = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def prose(n, tag=""):
    return " ".join(f"word{tag}{i}" for i in range(n))


ODD = [None, "", " \t\n", "a", "a b", "a b c a b c", "x y   z", "line one\nline one\n \nline one", "é ü ß 漢字 😀 " * 40,
       "a a a a a a", "###$$$ <b>|", prose(60), prose(30) + "\n" + prose(30), "w" * 3_000_000, prose(200_000)]


def test_counts_match_a_plain_count(documents):
    rows = {r.doc_id: r for r in judge_documents(documents(list(enumerate(ODD)))).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD[:-1]):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(text), repr(text)[:50]
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert rows[len(ODD) - 1].n_words == 200_000


def test_marked_host_loses_mild_failures_but_keeps_clean_documents(documents):
    mild = " ".join(f"word{i}" + "#" * (i % 5 == 0) for i in range(100))
    rows = [(i, mild, "bad") for i in range(40)] + [(100, prose(100), "bad")]
    rows += [(200 + i, prose(100, i), "good") for i in range(40)] + [(300, mild, "good"), (301, mild, None)]
    kept = {r.doc_id for r in judge_documents(documents(rows)).where("kept").collect()}
    assert kept == {100, 300, 301} | {200 + i for i in range(40)}


def test_host_clearly_above_the_others_is_marked(documents):
    mild = " ".join(f"word{i}" + "#" * (i % 5 == 0) for i in range(100))
    rows = [(1000 * h + i, prose(100, i), f"h{h}") for h in range(5) for i in range(60)] + [(9000, mild, "h0")]
    rows += [(10_000 + i, mild if i < 24 else prose(100, i), "worse") for i in range(60)]
    rejected = {r.doc_id for r in judge_documents(documents(rows)).where("NOT kept").collect()}
    assert rejected == {10_000 + i for i in range(24)}


def test_small_host_is_shrunk_towards_all_hosts(documents):
    mild = " ".join(f"word{i}" + "#" * (i % 5 == 0) for i in range(100))
    rows = [(1000 * h + i, prose(100, i), f"h{h}") for h in range(5) for i in range(30)] + [(9000, mild, "tiny")]
    assert judge_documents(documents(rows)).where("doc_id = 9000").first().kept


def test_filter_keeps_columns_and_rows(documents, spark):
    docs = documents([(1, prose(80)), (1, prose(80)), (2, "short"), (None, "short"), (2, prose(90)), (None, prose(90))]).selectExpr("*", "1 AS kept", "2 AS host")
    good = keep_good_documents(docs)
    assert good.columns == docs.columns
    assert sorted((str(r.doc_id), r.text) for r in good.collect()) == [("1", prose(80))] * 2 + [("2", prose(90)), ("None", prose(90))]
    assert judge_documents(documents([])).count() == 0
