"""Finds credentials in text, whole ones by their format and split ones by their parts.

Some secrets can be told by their format alone. Others come in parts: a user or key name here, a
random-looking string there, the address they open nearby. Each part alone is weak evidence, as
ordinary text is full of names and addresses. So parts are first collected as candidates, then
joined where they lie within the same scope, a stretch of text around the identifier:

* an identifier and a secret in one scope are linked, and both are reported,
* an address is reported where such a link lies in its scope,
* candidates without a complement are dropped.

The join runs on intervals cut into scope-sized buckets, so a document with very many candidates
is compared only within its scopes.
"""
from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.session import stored
from shopreel.sources.tables import read_table

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
IDENTIFIER = re.compile(r"\b(?:user(?:name)?|login|account|client_?id|key_?id)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}", re.A | re.I)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")  # a secret if it mixes digits and both cases
MIXED = [re.compile(letters).search for letters in ("[0-9]", "[A-Z]", "[a-z]")]
ENDPOINT = re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+")
# Lower-case bytes without which a pattern cannot match; they are much faster to look for.
ASSIGN_WORDS = (b"passw", b"secret", b"token", b"key")
IDENTIFIER_WORDS = (b"user", b"login", b"account", b"client", b"key")
_HEX_DIGITS = bytes(48 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

PARTS = "array<struct<start: int, kind: int, end: int>>"


def candidate_parts(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Whole credentials, and weak parts that count only with a complement, as (start, kind, end)."""
    raw = text.encode()
    lower = raw.lower()
    assigned = b"=" in raw or b":" in raw
    whole, weak = [], []
    if assigned and any(w in lower for w in ASSIGN_WORDS):
        whole += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        whole += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if b"0" * 24 in raw.translate(_HEX_DIGITS):
        whole += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if assigned and any(w in lower for w in IDENTIFIER_WORDS):
        weak += [(m.start(), 3, m.end()) for m in IDENTIFIER.finditer(text)]
    if whole or weak:
        weak += [(m.start(), 4, m.end()) for m in RANDOM.finditer(text) if all(has(m[0]) for has in MIXED)]
        if b"://" in raw:
            weak += [(m.start(), 5, m.end()) for m in ENDPOINT.finditer(text)]
    # A weak part that overlaps a whole credential says nothing new.
    spans = sorted(whole)
    starts, furthest = [s for s, _, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
    return spans, sorted(w for w in weak if furthest[bisect_left(starts, w[2])] <= w[0])


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = [candidate_parts(t or "") for t in batch["text"]]
        yield batch.drop(columns="text").assign(whole=[f[0] for f in found], weak=[f[1] for f in found])


def link_parts(scanned: DataFrame, scope: int = 400) -> DataFrame:
    """The weak parts of each row that have their complement within ``scope`` characters."""
    parts = (scanned.where(F.size("weak") > 0).select("row", F.explode(F.concat("whole", "weak")).alias("part"))
             .select("row", "part", (F.col("part.start") / scope).cast("int").alias("bucket")).distinct())
    kind = F.col("part.kind")
    # An access key id names an account; the other whole credentials hold a secret.
    names = parts.where(kind.isin(1, 3)).select("row", F.col("part").alias("name"), F.explode(
        F.array(*[F.col("bucket") + k for k in (-1, 0, 1)])).alias("bucket"))
    secrets = parts.where(kind.isin(0, 2, 4)).withColumnRenamed("part", "secret")
    links = names.join(secrets, ["row", "bucket"]).where(F.abs(F.col("name.start") - F.col("secret.start")) <= scope)
    places = parts.where(kind == 5).select("row", F.col("part").alias("place"), F.explode(
        F.array(*[F.col("bucket") + k for k in (-1, 0, 1)])).alias("bucket"))
    opened = (links.select("row", "secret", "bucket").distinct().join(places, ["row", "bucket"])
              .where(F.abs(F.col("place.start") - F.col("secret.start")) <= scope))
    linked = links.select("row", F.explode(F.array("name", "secret")).alias("part")).unionByName(
        opened.select("row", F.col("place").alias("part")))
    return linked.where(F.col("part.kind") >= 3).groupBy("row").agg(F.collect_set("part").alias("linked"))


def _find(docs: DataFrame, scope: int, keys: Sequence[Column], text: str) -> DataFrame:
    """``keys`` (whole numbers), ``whole`` and ``spans`` of every row."""
    names = [f"key_{i}" for i in range(len(keys))]
    scanned = stored(docs.select(F.monotonically_increasing_id().alias("row"), *[k.cast("long").alias(n) for n, k in zip(names, keys)],
                                 F.col(text).alias("text"))
                     .mapInPandas(_scan, f"row long, {' '.join(f'{n} long,' for n in names)} whole {PARTS}, weak {PARTS}"), "credential-parts")
    spans = F.when(F.col("linked").isNull(), F.col("whole")).otherwise(F.array_sort(F.concat("whole", "linked")))
    return scanned.join(link_parts(scanned, scope), "row", "left").select(*names, "whole", spans.alias("spans"))


def find_credentials(docs: DataFrame, scope: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its ``whole`` credentials and ``spans``, which adds the linked parts.

    Both are arrays of (start, kind, end) in order; positions count code points, ``kind`` is an
    index of ``KINDS``. A NULL text counts as empty. Repeated rows are searched separately, an empty
    table gives no rows, and the time for a very long text grows with its length.
    """
    return _find(docs, scope, [F.col(doc_id)], text).withColumnRenamed("key_0", "doc_id")


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def _outside(spans: list[dict]) -> list[tuple[int, int]]:
    """Start and length of the stretches of text outside the spans; the last one is open."""
    found, at = [], -1
    for span in spans:
        if span["start"] >= at:
            found.append((max(at, 0), span["start"] - max(at, 0)))
        at = max(at, span["end"])
    return [*found, (at, 2**31 - 1)]


def redact_credentials(docs: DataFrame, mark: str = "[credential]", text: str = "text", scope: int = 400) -> DataFrame:
    """``docs`` with every credential in the text replaced by ``mark``; other columns and all rows stay.

    Spans belong to the text, whose two hashes they are joined by, so ids may be missing or repeated.
    """
    keys = [F.xxhash64(docs[text]), F.crc32(F.encode(docs[text], "UTF-8"))]
    found = (_find(docs, scope, keys, text).where(F.size("spans") > 0)
             .groupBy("key_0", "key_1").agg(F.max("spans").alias("_spans")))

    def gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["key_0", "key_1"]].assign(_gaps=[_outside(spans) for spans in batch["_spans"]])

    found = stored(found.mapInPandas(gaps, "key_0 long, key_1 long, _gaps array<struct<start: int, length: int>>"), "gaps")
    clean = F.array_join(F.transform("_gaps", lambda g: F.substring(docs[text], g["start"] + 1, g["length"])), mark)
    return (docs.join(found, (keys[0] == found["key_0"]) & (keys[1] == found["key_1"]), "left")
            .select(*[F.when(F.col("_gaps").isNull(), docs[c]).otherwise(clean).alias(c) if c == text else docs[c] for c in docs.columns]))


def corpus_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document of the corpus."""
    def count(kind: int) -> Column:
        return F.size(F.filter("whole", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return find_credentials(read_table(spark, data_dir, "documents")).select(
        "doc_id", count(0), count(1), count(2), F.sha2(span_text("whole"), 256).alias("base_sha256"), span_text("spans").alias("spans"))
