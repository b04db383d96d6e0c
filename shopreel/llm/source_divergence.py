"""How differently the sources of a language use its words.

Two sources are far apart if they give the same words different shares of their text. Adding that up
word by word costs the square of the sources for every word. Most words occur in few sources, though,
and many share the same counts. So the words' rows of nonzero counts go into a frequent-pattern tree,
ordered by source: a path stands for all words that begin with the same counts. Every pair starts from
the value it would have if no word occurred, each count corrects it for one source, and each pair of a
node and its ancestor corrects it once for all words that pass through.

Shares are whole billionths, so all sums are exact and don't depend on how the data is partitioned.
"""
from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel.session import stored
from shopreel.sources.tables import read_table

MAX_COUNTED = 500_000
_LETTERS = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """How often, and in how many documents, each (lang, source) uses each term.

    A term is a run of ASCII letters and characters beyond ASCII; only A to Z are lower-cased.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict = defaultdict(Counter)
        n_docs: dict = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                terms = list(found)
                yield pa.record_batch([
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array(terms, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                    pa.array(map(n_docs[lang, source].__getitem__, terms), pa.int64())], ["lang", "source", "term", "n", "docs"])
            counts.clear()
            n_docs.clear()

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                terms = text.translate(_LETTERS).split()
                counts[lang, source].update(terms)
                n_docs[lang, source].update(set(terms))
            if sum(map(len, counts.values())) > MAX_COUNTED:
                yield from flush()
        yield from flush()

    return (docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
            .mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def shares(counts: np.ndarray, words: np.ndarray, terms: int) -> np.ndarray:
    """Billionths of a source's ``words`` that go to a term, smoothed by two per term, plus one.

    Divides in three steps of a thousand, which is exact up to some 10**15 words.
    """
    rest, whole = counts.astype(np.int64) + 2, words.astype(np.int64) + 2 * terms
    share = np.zeros(np.broadcast(rest, whole).shape, np.int64)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


@dataclass(frozen=True)
class Vocabulary:
    """A language's sources in order, the words each has in kept terms, and the number of kept terms."""
    sources: list[str]
    words: np.ndarray
    terms: int


def pattern_sums(vocabulary: Vocabulary, source: np.ndarray, counts: np.ndarray, lengths: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The gap between every two sources, summed over the given rows.

    Row ``i`` stands for ``terms[i]`` terms with the next ``lengths[i]`` pairs of ``source`` and ``counts``.
    """
    items, item = np.unique(np.stack([source, counts]), axis=1, return_inverse=True)
    item, of = item.reshape(-1), items[0]
    share = shares(items[1], vocabulary.words[of], vocabulary.terms)
    unused = shares(np.zeros(1, np.int64), vocabulary.words, vocabulary.terms)
    without = gap(unused[:, None], unused)

    # Insert the rows level by level; node 0 is the root.
    begins, at = np.cumsum(lengths) - lengths, np.zeros(len(lengths), np.int64)
    parent, holds, weight = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    size, depth, alive = 1, 0, np.flatnonzero(lengths > 0)
    while len(alive):
        nodes, node = np.unique(at[alive] * len(share) + item[begins[alive] + depth], return_inverse=True)
        parent.append(nodes // len(share))
        holds.append(nodes % len(share))
        weight.append(np.zeros(len(nodes), np.int64))
        np.add.at(weight[-1], node, terms[alive])
        at[alive] = size + node
        size, depth = size + len(nodes), depth + 1
        alive = alive[lengths[alive] > depth]
    parent, holds, weight = map(np.concatenate, (parent, holds, weight))

    per_item = np.zeros(len(share), np.int64)
    np.add.at(per_item, holds[1:], weight[1:])
    one_sided = np.zeros_like(without)
    for begin in range(0, len(share), 4096):
        part = slice(begin, begin + 4096)
        np.add.at(one_sided, of[part], (gap(share[part, None], unused) - without[of[part]]) * per_item[part, None])
    both = np.zeros_like(without)
    below, above = np.arange(1, size), parent[1:]
    while len(below := below[above > 0]):
        above = above[above > 0]
        a, b = holds[below], holds[above]
        change = gap(share[a], share[b]) - gap(share[a], unused[of[b]]) - gap(unused[of[a]], share[b]) + without[of[a], of[b]]
        np.add.at(both, (of[a], of[b]), change * weight[below])
        above = parent[above]
    return without * terms.sum() + one_sided + one_sided.T + both + both.T


def source_gaps(rows: DataFrame, vocabularies: dict[str, Vocabulary]) -> DataFrame:
    """Summed gaps of all source pairs. ``rows``: ``lang``, and per term ``used``, its (source, n) pairs in order of source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            langs, terms = np.array(batch["lang"].to_pylist(), object), batch["terms"].to_numpy()
            lengths, pairs = batch["used"].value_lengths().to_numpy(), batch["used"].flatten()
            names, counts = pairs.field("source").dictionary_encode(), pairs.field("n").to_numpy()
            row_of = np.repeat(np.arange(len(langs)), lengths)
            for lang in set(langs):
                place = {name: i for i, name in enumerate(vocabularies[lang].sources)}
                source = np.array([place.get(name, -1) for name in names.dictionary.to_pylist()])[names.indices.to_numpy()]
                own = langs == lang
                found = pattern_sums(vocabularies[lang], source[own[row_of]], counts[own[row_of]], lengths[own], terms[own])
                sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            sources = vocabularies[lang].sources
            for name, values in zip(sources, found):
                yield pa.record_batch([pa.array([lang] * len(sources)), pa.array([name] * len(sources)), pa.array(sources), pa.array(values)],
                                      ["lang", "source", "item", "value"])

    # Sorted ranges bring rows with the same beginning together, so that they share tree paths.
    same = rows.groupBy("lang", "used").agg(F.count("*").alias("terms"))
    return (same.repartitionByRange("lang", "used").sortWithinPartitions("lang", "used")
            .mapInArrow(run, "lang string, source string, item string, value long").groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence_report(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Per ``lang`` and ``source``: its gap to each other source, and the terms it uses more than its language does.

    ``part`` is 'pair' (``item``: the other source) or 'term' (``item``: one of the ``top`` terms);
    ``rank`` counts from 1 by falling ``value``, then by ``item``. Only terms in at least ``min_docs``
    documents of a language count. A language without any has gaps of 0 and no terms.

    A NULL text, lang or source counts as ''. Repeated rows count each time, whole texts of any length
    are read, other columns are ignored, and an empty table gives no rows. The driver holds one number per
    source, and a task one per pair of sources, of which the result has a row each.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = stored(count_terms(docs).groupBy("lang", "term")
                  .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("used"))
                  .where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    uses = kept.select("lang", "term", F.col("n").alias("lang_n"), F.inline("used"))
    words = {(r.lang, r.source): r.n for r in uses.groupBy("lang", "source").agg(F.sum("n").alias("n")).collect()}
    n_terms = {r.lang: r.n for r in kept.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    groups = sorted((r.lang, r.source) for r in docs.select("lang", "source").distinct().collect())
    sources = defaultdict(list)
    for lang, source in groups:
        sources[lang].append(source)
    vocabularies = {lang: Vocabulary(names, np.array([words.get((lang, s), 0) for s in names], np.int64), n_terms.get(lang, 0))
                    for lang, names in sources.items()}
    sizes = docs.sparkSession.createDataFrame(
        [(lang, source, words.get((lang, source), 0), int(vocabularies[lang].words.sum()), vocabularies[lang].terms) for lang, source in groups],
        "lang string, source string, words long, lang_words long, terms long")

    others = sizes.select("lang", F.col("source").alias("item"))
    pairs = (sizes.select("lang", "source").join(others, "lang").where("source != item")
             .join(source_gaps(kept.select("lang", "used"), vocabularies), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0).cast("long")).alias("value")))

    def share(n: str, of: str) -> F.Column:
        return F.expr(f"1 + CAST({n} + 2 AS DECIMAL(20, 0)) * 1000000000BD div CAST({of} + 2 * terms AS DECIMAL(20, 0))")
    typical = (uses.join(sizes, ["lang", "source"]).select("lang", "source", "term", share("n", "words").alias("p"), share("lang_n", "lang_words").alias("q"))
               .where("p > q").selectExpr("lang", "source", "'term' AS part", "term AS item", "(p - q) * (p - q) div (p + q) AS value"))
    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(typical.withColumn("rank", order).where(F.col("rank") <= top))


def corpus_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence report over all documents."""
    return divergence_report(read_table(spark, data_dir, "documents"))
