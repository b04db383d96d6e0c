"""Which language a text is written in, told in two steps.

Languages of different families hardly share letter sequences, so one classifier over all families
tells them apart. Languages of the same family do share them; there each pair of languages has its own
linear support vector machine, which needs to weigh only what separates these two, and the language
that wins most of its pairs is chosen.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel.sources.tables import read_table

#: Language families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "uralic": ("et", "fi", "hu"),
    "semitic": ("am", "ar", "he", "mt"),
    "turkic": ("az", "kk", "tr", "uz"),
}
UNDETERMINED = "und"
FEATURE_BITS = 11
_TO_SPACE = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def family_of(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang in members), lang)


def letter_sequences(texts: Sequence[str | None]) -> np.ndarray:
    """A row per text: the square roots of the shares of its three-byte sequences, hashed. Case doesn't count."""
    rows = np.zeros((len(texts), 1 << FEATURE_BITS), np.float32)
    for i, text in enumerate(texts):
        raw = np.frombuffer(b" " + (text or "").lower().encode().translate(_TO_SPACE) + b" ", np.uint8).astype(np.uint32)
        codes = (raw[:-2] << np.uint32(16) | raw[1:-1] << np.uint32(8) | raw[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS)
        rows[i] = np.sqrt(np.bincount(codes, minlength=rows.shape[1]) / max(len(codes), 1))
    return rows


@dataclass(frozen=True)
class LanguageModel:
    """Weights and bias per family, and per pair of languages within one; positive means the first of the pair."""
    languages: dict[str, list[str]] = field(default_factory=dict)
    families: tuple[np.ndarray, np.ndarray] | None = None
    pairs: dict[tuple[str, str], tuple[np.ndarray, float]] = field(default_factory=dict)

    def predict(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The language of each text, and how sure that is (0 to 1)."""
        found, sure = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        if not self.languages:
            return found, sure
        features, names = letter_sequences(texts), list(self.languages)
        chances = np.ones((len(texts), 1))
        if self.families is not None:
            logits = features @ self.families[0].T + self.families[1]
            chances = np.exp(logits - logits.max(axis=1, keepdims=True))
            chances /= chances.sum(axis=1, keepdims=True)
        family = chances.argmax(axis=1)
        for f, name in enumerate(names):
            rows, langs = np.flatnonzero(family == f), self.languages[name]
            wins, margins = np.zeros((2, len(rows), len(langs)))
            for (i, a), (j, b) in combinations(enumerate(langs), 2):
                weights, bias = self.pairs[a, b]
                margin = features[rows] @ weights + bias
                wins[:, i] += margin > 0
                wins[:, j] += margin <= 0
                margins[:, i] += margin
                margins[:, j] -= margin
            best = (wins + 0.5 * np.tanh(margins / len(langs))).argmax(axis=1)  # equal wins: the wider margins decide
            within = 1 / (1 + np.exp(-2 * margins[np.arange(len(rows)), best] / max(len(langs) - 1, 1))) if len(langs) > 1 else 1.0
            found[rows], sure[rows] = np.array(langs, object)[best], chances[rows, f] * within
        return found, sure


def fit_linear(features: np.ndarray, slope: Callable[[np.ndarray], np.ndarray], outputs: int,
               decay: float = 1e-6, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases that minimise a mean loss, whose ``slope`` by the outputs is at most 2 a unit, by accelerated descent."""
    centre = features.mean(axis=0)
    x = features - centre
    scale = max(float(np.sqrt((x ** 2).sum(axis=1).max())), 1e-6)
    x = np.concatenate([x / scale, np.ones((len(x), 1), np.float32)], axis=1)
    w = ahead = np.zeros((outputs, x.shape[1]), np.float32)
    for step in range(1, steps + 1):
        # One product per output: much faster than a product with a thin matrix.
        slopes = np.ascontiguousarray(slope(np.stack([x @ row for row in ahead], axis=1)).T)
        before, w = w, ahead - 0.25 * (np.stack([s @ x for s in slopes]) / len(x) + decay * ahead)
        ahead = w + (step - 1) / (step + 2) * (w - before)
    weights = w[:, :-1] / scale
    return weights, w[:, -1] - weights @ centre


def fit_families(features: np.ndarray, family: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression over numbered families."""
    truth = np.eye(family.max() + 1, dtype=np.float32)[family]

    def slope(logits: np.ndarray) -> np.ndarray:
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True) - truth
    return fit_linear(features, slope, truth.shape[1])


def fit_pair(features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, float]:
    """Linear support vector machine (squared hinge loss); ``first`` marks the texts with positive margins."""
    side = np.where(first, 1, -1).astype(np.float32)[:, None]
    weights, bias = fit_linear(features, lambda margin: -2 * side * np.maximum(1 - side * margin, 0), 1)
    return weights[0], float(bias[0])


def train(docs: DataFrame, max_texts: int = 4000) -> LanguageModel:
    """Fit on at most ``max_texts`` documents with a ``lang``, equally many of each language, chosen by a hash.

    Rows without a language or without a letter are ignored. Features are made where the texts are; only
    those of the chosen documents reach the driver.
    """
    spark = docs.sparkSession
    known = (docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
             .select("lang", "text", F.xxhash64("text").alias("_hash")))
    counts = {r.lang: r.n for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = max_texts // max(len(counts), 1)
    # A part of the hashes that holds a few times as many texts as needed; only that part is put in order.
    part = spark.createDataFrame([(lang, min(1.0, 4 * (each + 25) / n)) for lang, n in counts.items()], "lang string, part double")
    hashes = (known.join(F.broadcast(part), "lang").where(F.pmod("_hash", F.lit(1 << 30)) <= F.col("part") * (1 << 30))
              .select("lang", "_hash").distinct())
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("_hash"))
    chosen = hashes.withColumn("_turn", turn).where(F.col("_turn") <= each).drop("_turn")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), 500):
                part = batch[begin:begin + 500]
                yield pd.DataFrame({"lang": part["lang"], "hash": part["_hash"], "features": [f.tobytes() for f in letter_sequences(part["text"].tolist())]})

    # At most ``max_texts`` hashes are chosen, so they can go to every task. Copies of a text count once.
    rows = known.join(F.broadcast(chosen), ["lang", "_hash"]).mapInPandas(run, "lang string, hash long, features binary").dropDuplicates(["lang", "hash"]).collect()
    if not rows:
        return LanguageModel()
    rows.sort(key=lambda r: (r.lang, r.hash))
    features = np.stack([np.frombuffer(r.features, np.float32) for r in rows])
    lang = np.array([r.lang for r in rows], object)
    families: dict[str, list[str]] = {}
    for name in sorted(set(lang)):
        families.setdefault(family_of(name), []).append(name)
    family = np.array([list(families).index(family_of(name)) for name in lang])
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            both = (lang == a) | (lang == b)
            pairs[a, b] = fit_pair(features[both], lang[both] == a)
    return LanguageModel(families, fit_families(features, family) if len(families) > 1 else None, pairs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every document.

    A NULL text, or one without any letter, is 'und' with a score of 0, and so is every text if the
    model saw no languages. Whole texts of any length are read. Repeated rows are judged each; an empty
    table gives no rows. Only ``doc_id`` and ``text`` are read.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for begin in range(0, len(texts), 500):
                found, sure = model.predict(texts[begin:begin + 500])
                part = batch[begin:begin + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "lang_pred": np.where(part["letters"], found, UNDETERMINED),
                                    "score": np.where(part["letters"], sure, 0.0)})
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    return docs.select("doc_id", "text", letters).mapInPandas(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return identify_languages(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
