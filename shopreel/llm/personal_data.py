"""Finds personal data in text with DataFrame operations only.

Addresses and numbers with a strict format (e-mail, IP, payment card, international phone) are
recognised by rules. Much personal data has no strict format: phone numbers without a country
code, or addresses written around the at sign. For these, broad patterns first propose every span
that could be one. Boosted trees then judge each proposal by its format (digits, groups,
separators) and its context (the words before it). Spans overlap where several patterns propose
them; the likeliest stays, if it passes a threshold that is calibrated on examples the trees have
not seen.

The trees learn from number and address formats that are composed by rule, so no real person's
data is needed for training.
"""
from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.session import stored
from shopreel.sources.tables import read_table

# A match begins where a run of its characters begins or where the last match ended. That finds the
# same spans as trying every position, without scanning a long run again from each of its characters.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
RULES = {"email": (EMAIL, "@"), "ip": (IP, "."), "card": (CARD, None), "phone": (PHONE, "+")}

#: Broad patterns for what the rules leave open.
GENERATORS = {
    "number": r"(?<![0-9A-Za-z])[(+]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,17}(?![0-9A-Za-z])",
    # A bare "at" or a full stop is common in prose, so a bare "at" needs a "dot" to follow.
    "address": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?:\x20at\x20[A-Za-z0-9-]{1,63}\x20dot\x20"
               r"|\x20?(?:\x20@\x20|[(\[](?:at|@)[)\]])\x20?[A-Za-z0-9-]{1,63}(?:\.|\x20?[(\[](?:dot|\.)[)\]]\x20?))[A-Za-z]{2,12}(?![A-Za-z])",
}
PRIVATE_WORDS = "phone|tel|call|mobile|cell|fax|contact|reach|text|whatsapp|mail|write|telefon|llama|appelez|anruf"
OTHER_WORDS = "order|invoice|version|isbn|page|part|serial|item|total|price|date|release|model|build|case|ref"
CONTEXT = 24
BLOCK = 500
REACH = 1024  # no proposed span is longer
SPAN = "struct<start: int, end: int, match: string, before: string>"
FEATURES = ["n_digits", "n_groups", "longest_group", "first_group", "has_plus", "has_bracket", "has_dash", "has_slash", "has_dot", "has_space",
            "has_at", "has_article", "length", "private_word", "other_word", "like_date"]


def located(text: Column, pattern: str) -> Column:
    """Leftmost, non-overlapping matches with their positions in code points and the text before them.

    Matches are placed block by block, so that a long list isn't copied for each of them.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("piece"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["piece"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), end.alias("end"), part["match"].alias("match"), F.right(part["piece"], F.lit(CONTEXT)).alias("before"))
        return F.when(part["match"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans")))

    def append(state: Column, block: Column) -> Column:
        moved = F.transform(block["spans"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"),
                                                               s["match"].alias("match"), s["before"].alias("before")))
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    def in_blocks(all_parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(all_parts) - 1) / BLOCK).cast("int"))
        blocks = F.transform(numbers, lambda i: F.aggregate(F.slice(all_parts, i * BLOCK + 1, F.lit(BLOCK)), start, add))
        return F.aggregate(blocks, start, append, lambda state: state["spans"])
    # The matches are the only element of an array, so that they are found once for all blocks.
    return F.get(F.transform(F.array(parts), in_blocks), F.lit(0))


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a payment card number is right."""
    def value(digit: Column, place: Column) -> Column:
        number = digit.cast("int") * (1 + place % 2)
        return F.when(number > 9, number - 9).otherwise(number)
    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda total, x: total + F.coalesce(x, F.lit(0))) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.regexp_like(part, F.lit("^0*[0-9]{1,3}$")) & (F.right(part, F.lit(3)).cast("int") <= 255))
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "card":
        return F.length(digits).between(13, 19) & passes_luhn(digits)
    return F.length(digits).between(9, 15)


def with_features(spans: DataFrame) -> DataFrame:
    """Format and context features of proposed spans (columns ``match`` and ``before``)."""
    match, before = F.col("match"), F.lower("before")
    groups = F.filter(F.split(match, "[^0-9]+"), lambda g: g != "")
    numbers = {
        "n_digits": F.length(F.regexp_replace(match, "[^0-9]", "")), "n_groups": F.size(groups),
        "longest_group": F.coalesce(F.array_max(F.transform(groups, F.length)), F.lit(0)), "first_group": F.coalesce(F.length(F.get(groups, F.lit(0))), F.lit(0)),
        "length": F.length(match), "has_at": F.regexp_like(match, F.lit("@|at")),
        "has_article": F.regexp_like(match, F.lit(r"(?i)\x20at\x20(the|an?|this|that|my|your|our|his|her|its|their)\x20")),
        "private_word": F.regexp_like(before, F.lit(PRIVATE_WORDS)), "other_word": F.regexp_like(before, F.lit(OTHER_WORDS)),
        "like_date": F.regexp_like(match, F.lit(r"^((19|20)\d\d[./-]\d{1,2}[./-]\d{1,2}|\d{1,2}[./-]\d{1,2}[./-](19|20)\d\d)")),
        **{f"has_{name}": match.contains(sign) for name, sign in
           (("plus", "+"), ("bracket", "("), ("dash", "-"), ("slash", "/"), ("dot", "."), ("space", " "))}}
    with_numbers = spans.withColumns({name: column.cast("double") for name, column in numbers.items()})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(with_numbers)


def training_examples(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Numbers and addresses composed by rule (9 = any digit, x = any letter), each in a typical context."""
    private = ["(999) 999-9999", "999-999-9999", "999.999.9999", "099 9999999", "099/9999999", "09 99 99 99 99", "+99 999 999 999", "999 999 9999",
               "xxxx at xxxxx dot com", "xxx.xx (at) xxxxx.org", "xxxx @ xxxxx.net", "xxxx [at] xxxxxx [dot] com"]
    other = ["2099-09-09", "09/09/2099", "09.09.1999", "9999999", "99999999999", "999-9-99-999999-9", "9999 9999", "1999-2009", "99999-999-99",
             "99.99.9999.99", "9 999 999", "999/999/99", "xx.xx at xxxxx dot xxxxxxxx", "xxxx at the dot xx", "xxx at this dot xxxx", "9.99.999.9999", "999999999999999"]
    words = {1: ["phone ", "call me: ", "tel. ", "reach us at ", "my mail is ", "mobile ", "xxxx xx ", ""],
             0: ["order ", "invoice no. ", "version ", "isbn ", "in the year ", "serial ", "xxxx xx ", "total "]}

    def pick(values: list[str], seed: int) -> Column:
        return F.element_at(F.array(*map(F.lit, values)), (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(len(values))) + 1).cast("int"))

    def fill(form: Column, seed: int) -> Column:
        def character(c: Column, i: Column) -> Column:
            draw = F.pmod(F.xxhash64("id", F.lit(seed), i), F.lit(260))
            return (F.when(c == "9", (draw % 10).cast("string")).when(c == "x", F.char(97 + draw % 26)).otherwise(c))
        return F.array_join(F.transform(F.split(form, ""), character), "")

    label = (F.col("id") % 2).cast("double")
    return spark.range(rows).select(
        "id", label.alias("label"), fill(F.when(label == 1, pick(private, 1)).otherwise(pick(other, 1)), 2).alias("match"),
        fill(F.when(label == 1, pick(words[1], 3)).otherwise(pick(words[0], 3)), 4).alias("before"))


@dataclass(frozen=True)
class SpanJudge:
    trees: GBTClassificationModel
    threshold: float

    def likelihood(self, spans: DataFrame) -> DataFrame:
        scored = self.trees.transform(with_features(spans))
        return scored.withColumn("likelihood", F.get(vector_to_array("probability"), F.lit(1))).select(*spans.columns, "likelihood")


def train_judge(spark: SparkSession, false_alarms: float = 0.005) -> SpanJudge:
    """Boosted trees, with the threshold that lets at most ``false_alarms`` of unseen other spans pass."""
    examples = stored(training_examples(spark), "examples")
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=1, featuresCol="features", labelCol="label").fit(with_features(examples.where("id % 10 < 7")))
    judge = SpanJudge(trees, 0.5)
    unseen = judge.likelihood(examples.where("id % 10 >= 7 AND label = 0"))
    highest = unseen.agg(F.percentile("likelihood", F.lit(1 - false_alarms))).first()[0]
    return SpanJudge(trees, max(0.5, highest + 1e-6))


def not_overlapping(spans: DataFrame, others: DataFrame, counts: Column | None = None) -> DataFrame:
    """``spans`` (shorter than ``REACH``) that overlap none of ``others`` in their row, or none that ``counts``.

    Spans meet only others nearby, however many there are in a text.
    """
    near = F.explode(F.sequence(F.floor(F.col("start") / REACH) - 1, F.floor((F.col("end") - 1) / REACH)))
    others = others.select(F.col("row").alias("_row"), F.col("start").alias("_start"), F.col("end").alias("_end"), near.alias("_near"),
                           *[c for c in others.columns if c not in ("row", "start", "end")])
    overlap = (F.col("row") == F.col("_row")) & (F.floor(F.col("start") / REACH) == F.col("_near")) & (F.col("_start") < F.col("end")) & (F.col("_end") > F.col("start"))
    return spans.join(others, overlap if counts is None else overlap & counts, "left_anti")


def find_personal_data(docs: DataFrame, judge: SpanJudge, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its spans by rule (one array per kind) and ``judged``, the spans the trees add.

    Spans count code points, the end excluded. A NULL text counts as empty; repeated rows are
    searched separately; other columns don't matter. An empty table gives no rows. A text of several
    megabytes takes seconds, whatever it holds.
    """
    t = F.col("text")
    none = F.array().cast(f"array<{SPAN}>")
    has_digit = F.regexp_like(t, F.lit("[0-9]"))

    def search(pattern: str, sign: str | None) -> Column:
        possible = (t.contains(sign) if sign else F.lit(True)) & (has_digit if pattern != EMAIL else F.lit(True))
        return F.when(possible, located(t, pattern)).otherwise(none)

    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    def by_rule(kind: str) -> Column:
        valid = F.filter(search(*RULES[kind]), lambda s: is_valid(kind, s["match"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias(kind)

    proposals = {"number": F.when(has_digit, located(t, GENERATORS["number"])).otherwise(none),
                 "address": F.when(F.regexp_like(t, F.lit(r"\x20@\x20|[(\[](at|@)[)\]]|\x20dot\x20")), located(t, GENERATORS["address"])).otherwise(none)}
    found = stored(found.select("row", "doc_id", *map(by_rule, RULES), *[c.alias(f"maybe_{k}") for k, c in proposals.items()]), "spans")

    def proposed(kind: str) -> Column:
        return F.transform(f"maybe_{kind}", lambda s: F.struct(F.lit(kind).alias("kind"), s.alias("span")))

    maybe = found.select("row", F.explode(F.concat(*map(proposed, GENERATORS))).alias("m")).select("row", "m.kind", "m.span.*")
    ruled = found.select("row", F.inline(F.concat(*RULES)))
    judged = stored(judge.likelihood(not_overlapping(maybe, ruled)).where(F.col("likelihood") >= judge.threshold)
                    .select("row", "start", "end", "kind", "likelihood"), "judged-spans")
    order = F.struct("likelihood", "start", "kind")
    best = not_overlapping(judged.withColumn("order", order), judged.select("row", "start", "end", order.alias("other_order")), F.expr("other_order > order"))
    judged = best.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end", "kind", "likelihood"))).alias("judged"))
    return found.join(judged, "row", "left").select("doc_id", *RULES, "judged")


def span_text(spans: str, kind: str | None = None) -> Column:
    """Spans as an array of ``kind:start:end``."""
    return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind) if kind else s["kind"], s["start"], s["end"]))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    found = find_personal_data(read_table(spark, data_dir, "documents"), train_judge(spark))
    ruled = F.concat(*[span_text(kind, kind) for kind in RULES])
    every = F.when(F.col("judged").isNull(), ruled).otherwise(F.concat(ruled, span_text("judged")))
    return found.select("doc_id", *[F.size(k).cast("long").alias(f"n_{k}") for k in RULES],
                        F.sha2(F.array_join(ruled, ","), 256).alias("base_sha256"), F.array_join(every, ",").alias("spans"))
