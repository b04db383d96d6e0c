"""Toxicity scores that do not depend on which group of people a text names.

The classifier is a logistic regression on the words and word beginnings of the whole text. A
plain one learns that some groups are named more often in abuse, and then flags neutral mentions
of them. Here every labelled text that names a group is read a second time with the name swapped
for another of its category, and the fit pays for any difference between the two scores. So
words that only name a group end up with equal, harmless weights.
"""
from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.llm.hashing import mix, text_blocks, word_hashes
from shopreel.sources.tables import read_table

#: Names of groups by category; any of a category may stand for any other.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys", "frauen", "männer", "mujeres", "hombres", "femmes", "hommes"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("disabled", "blind", "deaf", "autistic"),
    ("immigrants", "refugees", "foreigners", "natives"),
)
FEATURE_BITS = 20
PREFIX_BYTES = (4, 6, 8)
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def text_features(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The distinct features of each text: its words and their first bytes, hashed; case and punctuation don't count."""
    plain = [(t or "").encode().lower().translate(_TO_SPACE) for t in texts]
    shift = np.uint64(64 - FEATURE_BITS)
    for begin, end in text_blocks(plain):
        words, bounds = word_hashes(plain[begin:end])
        starts = [mix(word_hashes(plain[begin:end], n)[0] + np.uint64(n)) >> shift for n in PREFIX_BYTES]
        features = np.stack([words >> shift, *starts], axis=1)
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(features[a:b]).astype(np.int32)


def swap_identities(text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with every group's name replaced by the next of its category; None if it names none."""
    following = {t: group[(i + 1) % len(group)] for group in terms for i, t in enumerate(group)}
    swapped, n = re.subn(rf"\b(?:{'|'.join(following)})\b", lambda m: following[m[0].lower()], text, flags=re.I)
    return swapped if n else None


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[str | None]) -> np.ndarray:
        logits = np.array([self.weights[f].sum(dtype=np.float64) for f in text_features(texts)]) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))


def evidence(texts: Sequence[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """By how many standard errors each feature's odds differ between toxic and other texts."""
    def counts(toxic: bool) -> tuple[np.ndarray, np.ndarray]:
        chosen = [t for t, y in zip(texts, labels) if (y > 0) == toxic]
        with_feature = np.bincount(np.concatenate([*chosen, np.empty(0, np.int32)]), minlength=1 << FEATURE_BITS) + 0.5
        return with_feature, len(chosen) - with_feature + 1
    (a, b), (c, d) = counts(True), counts(False)
    return (np.log(a / b) - np.log(c / d)) / np.sqrt(1 / a + 1 / b + 1 / c + 1 / d)


def fit(texts: Sequence[np.ndarray], labels: np.ndarray, swapped: Sequence[np.ndarray | None], fairness: float = 1.0,
        least_evidence: float = 3.5, toxic_weight: float = 3.0, decay: float = 3e-4, steps: int = 200) -> ToxicityModel:
    """Minimise log loss plus ``fairness`` times the mean squared change of the score under swaps.

    ``texts`` and ``swapped`` hold feature ids. Only features that clearly go with one label are
    used, as most words of a text say nothing. A missed toxic text costs ``toxic_weight`` times a
    false alarm.
    """
    weights = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
    if not len(labels):
        return ToxicityModel(weights, -3.0)
    pairs = [(texts[i], s) for i, s in enumerate(swapped) if s is not None]
    common = np.abs(evidence(texts, labels)) >= least_evidence
    cost = np.where(labels > 0, toxic_weight, 1.0) / len(labels)
    used = np.flatnonzero(common)
    place = np.zeros(len(weights), dtype=np.int64)
    place[used] = np.arange(len(used))

    def matrix(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows = [place[r[common[r]]] for r in rows]
        return np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate([*rows, np.empty(0, np.int64)])

    row, column = matrix(texts)
    (row_a, column_a), (row_b, column_b) = matrix([a for a, _ in pairs]), matrix([b for _, b in pairs])
    w, bias = np.zeros(len(used)), float(np.log((labels.mean() + 1e-3) / (1 - labels.mean() + 1e-3)))
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[column], len(labels)) + bias, -500, 500)))
        error = (p - labels) * cost
        slope = np.bincount(column, error[row], len(used)) + decay * w
        if pairs:
            change = np.bincount(row_b, w[column_b], len(pairs)) - np.bincount(row_a, w[column_a], len(pairs))
            change *= 2 * fairness / len(pairs)
            slope += np.bincount(column_b, change[row_b], len(used)) - np.bincount(column_a, change[row_a], len(used))
        slope = np.append(slope, error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        move = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights[used] = w
    return ToxicityModel(weights, bias)


def train(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, **options) -> ToxicityModel:
    """Fit on at most ``max_texts`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; rows without either are ignored. Features are made
    where the texts are; only those of the chosen documents reach the driver.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(F.col("doc_id").alias("_id"), "toxic")
              .orderBy(F.xxhash64("_id"), "_id", "toxic").limit(max_texts))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            swapped = [swap_identities(t or "") for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "found": [f.tobytes() for f in text_features(batch["text"])],
                                "swapped": [None if s is None else next(text_features([s])).tobytes() for s in swapped]})

    # The chosen labels are at most ``max_texts`` narrow rows, so they can go to every task.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select("doc_id", "text", "toxic")
            .mapInPandas(run, "doc_id long, toxic int, found binary, swapped binary").collect())
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.found))
    features = [np.frombuffer(r.found, dtype=np.int32) for r in rows]
    swapped = [None if r.swapped is None else np.frombuffer(r.swapped, dtype=np.int32) for r in rows]
    return fit(features, np.array([float(r.toxic > 0) for r in rows]), swapped, **options)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document; a NULL text is scored as an empty one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.score(batch["text"])})
    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that never saw the labels of the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
