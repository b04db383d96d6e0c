"""Quality rules for web text, judged per document and per host.

One pass over the texts counts words, symbols, repeated lines and repeated word runs. Each
rule compares two of these counts. A document that clearly breaks a rule is rejected. Many
documents break a rule only mildly; whether that matters depends on the host they come from:

1. failures of every rule are added up per host,
2. each host's failure rate is shrunk towards the rate of all hosts by a beta prior that is
   fitted to the hosts (a host with three pages proves little, one with a million a lot),
3. hosts are marked whose shrunk rate stands clearly above the rate of all hosts, or passes
   ``host_limit`` where failures are common everywhere. Their verdict is joined back: documents
   of a marked host are also rejected for mild failures of that rule.

Clean documents break no rule even mildly, so they stay, whatever their host does.
"""
from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.llm.hashing import mix, text_blocks, windows, word_hashes
from shopreel.session import stored
from shopreel.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_exclaims"]


@dataclass(frozen=True)
class Rule:
    """``part`` must not exceed the share ``clear`` (or, on a marked host, ``mild``) of ``whole``."""

    name: str
    part: str
    whole: str
    clear: float
    mild: float

    def broken(self, share: float) -> Column:
        return F.col(self.part) > F.lit(share) * F.col(self.whole)


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.3, 0.1),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.5, 0.3),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.35),
    Rule("capitals", "n_capitals", "word_chars", 0.4, 0.2),
    Rule("exclamations", "n_exclaims", "n_words", 0.5, 0.2),
)


def _without(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _repeated_words(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a run of three words found at least twice in the text."""
    runs, first = windows(hashes, bounds, 3)
    text_of = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = mix(runs + mix(text_of[first] + np.uint64(1)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes) + 1, dtype=np.int64)
    if len(twice):
        at = first[twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys]
        for k in range(3):
            covered[at + k + 1] = 1
    return np.diff(np.cumsum(covered)[bounds])


def count_text(texts: list[bytes]) -> pd.DataFrame:
    """The counts that the rules compare, one row per text."""
    rows = []
    for begin, end in text_blocks(texts):
        block = texts[begin:end]
        hashes, bounds = word_hashes(block)
        repeated = _repeated_words(hashes, bounds)
        for text, n_words, n_repeat in zip(block, np.diff(bounds), repeated):
            lines = [line for line in text.split(b"\n") if line.strip()]
            letters = text.translate(None, WHITE_SPACE)
            rows.append((n_words, len(letters.decode("utf-8", "replace")), _without(letters, SYMBOLS),
                         len(lines) - len(set(lines)), n_repeat, len(lines), _without(letters, CAPITALS),
                         letters.count(b"!")))
    return pd.DataFrame(rows, columns=COUNTS, dtype="int64")


def _count_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = count_text([(t or "").encode() for t in batch["text"]])
        yield pd.concat([batch[["doc_id", "host"]].reset_index(drop=True), counts], axis=1)


def _beta_prior(hosts: DataFrame, failures: str, least_weight: float = 5.0) -> tuple[float, float]:
    """Parameters of the beta distribution that fits the hosts' failure rates by mean and spread.

    Hosts count by their number of documents. The prior weighs as much as ``least_weight``
    documents at least and an average host at most; it reaches that when the rates spread no
    more than chance explains.
    """
    row = hosts.agg(F.sum(failures).alias("failed"), F.sum("n_docs").alias("docs"), F.count("*").alias("hosts"),
                    F.sum(F.col(failures) * F.col(failures) / F.col("n_docs")).alias("squares")).first()
    if not row.docs:
        return 1.0, 1.0
    mean = min(max(row.failed / row.docs, 1e-6), 1 - 1e-6)
    chance = mean * (1 - mean)
    spread = row.squares / row.docs - mean * mean - chance * row.hosts / row.docs
    most = max(row.docs / row.hosts, least_weight)
    weight = min(max(chance / spread - 1, least_weight), most) if spread > 0 else most
    return mean * weight, (1 - mean) * weight


def host_verdicts(counted: DataFrame, rules: tuple[Rule, ...] = RULES, host_limit: float = 0.5) -> DataFrame:
    """One row per host with each rule's shrunk failure rate and whether the host is marked for it.

    A rate is clearly above that of all hosts if the odds of a failure are more than twice as high,
    even at three standard deviations below the rate.
    """
    hosts = stored(counted.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n_docs"), *[F.count_if(r.broken(r.mild)).alias(r.name) for r in rules]), "hosts")
    for r in rules:
        alpha, beta = _beta_prior(hosts, r.name)
        weight = F.col("n_docs") + alpha + beta
        rate = (F.col(r.name) + alpha) / weight
        at_least = rate - 3 * F.sqrt(rate * (1 - rate) / (weight + 1))
        marked = (at_least > 2 * alpha / (2 * alpha + beta)) | (rate > host_limit)
        hosts = hosts.withColumns({f"{r.name}_rate": rate, f"{r.name}_marked": marked})
    return hosts


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, host_limit: float = 0.5, min_words: int = 50,
                    doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Every document with its counts, the rules it breaks and the final verdict ``kept``.

    A NULL text counts as empty and fails for want of words. Documents without a host are
    judged by the clear limits alone. Repeated rows are each judged. An empty table gives an
    empty result. Other columns of ``docs`` are ignored, whatever their names.
    """
    counted = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(host).cast("string").alias("host"),
                                 F.col(text).alias("text"))
                     .mapInPandas(_count_batches, "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS)),
                     "text-counts")
    verdicts = host_verdicts(counted, rules, host_limit).select("host", *[f"{r.name}_marked" for r in rules])
    base_failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    broken = [F.when(r.broken(r.clear) | (r.broken(r.mild) & F.coalesce(f"{r.name}_marked", F.lit(False))), F.lit(r.name))
              for r in rules]
    return (counted.join(verdicts, "host", "left")
            .withColumn("base_failed", base_failed)
            .withColumn("broken_rules", F.array_compact(F.array(*broken)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", "host", "broken_rules"))


def keep_good_documents(docs: DataFrame, text: str = "text", host: str = "source", **options) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with their columns unchanged.

    A verdict depends on the text and the host, so rows are told by a hash of these; ids may be missing or repeated.
    """
    key = F.xxhash64(F.coalesce(docs[text], F.lit("")), docs[host].isNull(), F.coalesce(docs[host].cast("string"), F.lit("")))
    judged = judge_documents(docs.select(key.alias("key"), docs[text].alias("text"), docs[host].alias("host")),
                             doc_id="key", text="text", host="host", **options)
    rejected = judged.where(~F.col("kept")).select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, key == rejected["_rejected"], "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict of every document of the corpus."""
    return judge_documents(read_table(spark, data_dir, "documents"))
