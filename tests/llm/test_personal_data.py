"""All names, addresses and numbers in these tests are made up."""
import re
import time

import pytest
from pyspark.sql import functions as F

from shopreel.llm.personal_data import find_personal_data, train_judge


def luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(map(int, str(2 * int(d)))) for d in even)) % 10 == 0


def plain_spans(text):
    text = text or ""
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    card = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    phone = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return email, ip, card, phone


ODD = [None, "", "bosbt.42@mail8.example.com", "x é😀 a@b.c_d@e.f.g, a@b@c.de", "1.2.3.4.5.6.7.8 256.1.1.1 00001.2.3.004 1.2.3", "4041894974608795 4041894974608796",
       "4041 8949-7460 8795 7", "+1 (988) 555-2485. +12 3 +1234567890123456 ++49 30 1234567-", "4041894974608795" * 3, "@@@ a@b a@b.c. .@-.-", "9" * 30_000 + "@", "1.1.1.1" * 3000,
       "a" * 200_000 + " @", "5 " * 40_000, "+1 " * 5000, "a@b.co\n+1 (988) 555-2485\n42.144.35.254"]


@pytest.fixture(scope="module")
def judge(spark):
    return train_judge(spark)


def test_rules_match_plain_patterns(documents, judge):
    found = {r.doc_id: tuple([tuple(s) for s in r[k]] for k in ("email", "ip", "card", "phone"))
             for r in find_personal_data(documents(list(enumerate(ODD))), judge).collect()}
    for i, text in enumerate(ODD):
        assert found[i] == plain_spans(text), repr(text)[:60]


def test_trees_add_likely_spans_and_leave_other_numbers(documents, judge):
    private = ["call me: (415) 555-0134 today", "tel. 030/5550123", "write to anna at mailbox dot com now"]
    other = ["order 4481-2291 shipped", "on 2024-05-17 we met", "version 10.2.334.1 is out", "look at the dot on it", "we are at home. Come in"]
    spans = {r.doc_id: r.judged for r in find_personal_data(documents(list(enumerate(private + other))), judge).collect()}
    assert all(spans[i] for i in range(3)) and not any(spans[i] for i in range(3, 8)), spans
    a = spans[0][0]
    assert private[0][a.start:a.end] == "(415) 555-0134"


def test_empty_table(documents, judge):
    assert find_personal_data(documents([]), judge).count() == 0


def test_long_texts_take_time_in_proportion(documents, judge):
    texts = ["12, 345 67, " * 150_000, "(415) 555-0134, " * 60_000, "a.b@example.com " * 50_000, "x" * 3_000_000]
    begun = time.monotonic()
    found = find_personal_data(documents(list(enumerate(texts))), judge)
    sizes = {r.doc_id: tuple(r[1:]) for r in found.select("doc_id", F.size("email"), F.get("email", F.size("email") - 1)["end"], F.coalesce(F.size("judged"), F.lit(0))).collect()}
    assert sizes[0][0] == sizes[1][0] == sizes[3][0] == 0 and sizes[2][:2] == (50_000, 50_000 * 16 - 1)
    assert sizes[1][2] == 60_000 and time.monotonic() - begun < 120
