"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document's set holds its distinct shingles (runs of words); two documents are linked when
their sets have a Jaccard similarity of at least ``similarity``. The join finds the links
without comparing all documents:

1. Documents with equal sets form one class, and only its smallest id goes on.
2. Each class is posted under every (coordinate, value) pair of its signature. Similar sets
   agree in most coordinates, so a pair counts only with ``matches`` or more collisions.
3. Prefix merging: two signatures with that many collisions must already meet in one of the
   rarest postings of both. Only those lists are merged, so frequent values cost nothing, and
   documents without enough shared postings drop out at once.
4. Skip merging: the long lists are not merged; their coordinates are looked up directly when
   the collisions of a candidate pair are counted. Full sets are built only for documents with
   such a partner, and confirm each link.

A list of thousands of near copies would hold millions of pairs. Its documents are therefore
first compared with the list's most typical document. Those that link to it are connected and
need no comparison among each other. Only the others meet the whole list, in blocks that return
links and no candidates.

Two sets of similarity 0.8 agree in fewer than 26 of 48 coordinates about once in 100,000
pairs; more similar ones practically never do.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.llm.components import connected_components
from shopreel.llm.hashing import mix, text_blocks, windows, word_hashes
from shopreel.session import stored
from shopreel.sources.tables import read_table

COORDINATES = 48
_factors = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes], width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; a shorter text is one shingle, an empty one has none."""
    for begin, end in text_blocks(texts):
        hashes, bounds = word_hashes([t.lower() for t in texts[begin:end]])
        runs, first = windows(hashes, bounds, width)
        cuts = np.searchsorted(first, bounds)
        for i in range(end - begin):
            words = hashes[bounds[i]:bounds[i + 1]]
            if 0 < len(words) < width:
                whole = np.uint64(len(words))
                for word in words:
                    whole = mix(np.array([whole + word]))[0]
                yield np.array([whole])
            else:
                yield np.unique(runs[cuts[i]:cuts[i + 1]])


def signature(shingles: np.ndarray) -> np.ndarray:
    """For every coordinate, the upper 32 bits of the smallest rehashed shingle."""
    low = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[at:at + 1024] * _factors[:, None]).min(axis=1), out=low)
    return (low >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """Per document the size of its set, two checksums that identify it, and its signature."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for s in shingle_sets([(t or "").encode() for t in batch["text"]], width):
                sums = mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64), s.sum(dtype=np.uint64)
                rows.append((len(s), *np.array(sums, np.uint64).view(np.int64), signature(s) if len(s) else None))
            sketch = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])
            sketch.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield sketch
    return docs.mapInPandas(run, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, rows, size = batch["doc_id"].to_numpy(), [], 0
            for i, s in enumerate(shingle_sets([(t or "").encode() for t in batch["text"]], width)):
                rows.append((ids[i], s.view(np.int64)))
                size += len(s)
                if size > 1 << 20:
                    yield pd.DataFrame(rows, columns=["doc", "shingles"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["doc", "shingles"])
    return docs.mapInPandas(run, "doc long, shingles array<long>")


def _rarest_postings(classes: DataFrame, matches: int) -> DataFrame:
    """``key`` and ``doc`` for the postings that suffice to find every pair with enough collisions.

    ``weight`` adds up how often the document's values occur; it is highest for the most typical
    document of a group of near copies.
    """
    postings = classes.select("doc", F.posexplode("signature").alias("at", "value")).select(
        "doc", (F.shiftleft(F.col("at").cast("long"), 32) + F.col("value")).alias("key"))
    shared = postings.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    lists = (postings.join(shared, "key").groupBy("doc")
             .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("lists"), F.sum("n").alias("weight"))
             .where(F.size("lists") >= matches))
    return lists.select("doc", "weight", F.explode(F.slice("lists", 1, F.size("lists") - (matches - 1))).alias("p")).select(
        "doc", "weight", "p.key")


def _with_both(pairs: DataFrame, values: DataFrame, column: str) -> DataFrame:
    """Adds ``column`` of both documents of a pair, as ``x`` and ``y``."""
    return (pairs.join(values.select(F.col("doc").alias("a"), F.col(column).alias("x")), "a")
            .join(values.select(F.col("doc").alias("b"), F.col(column).alias("y")), "b"))


def _similar(x: Column, y: Column, similarity: float) -> Column:
    """Whether two full sets reach the similarity; sizes that rule it out are checked first."""
    percent, both, common = F.lit(round(100 * similarity)), F.size(x) + F.size(y), F.size(F.array_intersect(x, y))
    return (100 * F.least(F.size(x), F.size(y)) >= percent * F.greatest(F.size(x), F.size(y))) & (100 * common >= percent * (both - common))


def _in_blocks(members: DataFrame, values: DataFrame, compare: Callable[[pd.DataFrame], list[tuple[int, int]]],
               block_rows: int = 256) -> DataFrame:
    """Compares the ``apart`` members of each ``typical`` document's lists with all its members.

    Both sides meet in blocks of bounded size. ``compare`` gets the members of one typical document
    in one block, with the columns of ``values``, and returns pairs of longs.
    """
    def blocks(n: Column) -> Column:
        return F.ceil(n / block_rows).cast("int")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.col(n).cast("long")).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    sizes = stored(members.groupBy("typical").agg(blocks(F.count("*")).alias("rows"), blocks(F.count_if("apart")).alias("columns"))
                   .where("columns > 0"), "list-sizes")
    # Small lists share a block, so that none is too small to be worth a call.
    shared = max(1, sizes.count() // 64)
    small = (F.col("rows") == 1) & (F.col("columns") == 1)
    members = members.join(sizes, "typical").withColumn(
        "block", F.when(small, F.pmod(F.xxhash64("typical"), F.lit(shared))).otherwise(-1 - F.col("typical")))
    same = ["typical", "doc", "group"]
    sides = (members.select("block", own("rows").alias("row"), every("columns").alias("column"), *same, F.lit(False).alias("apart"))
             .unionByName(members.where("apart").select("block", every("rows").alias("row"), own("columns").alias("column"), *same, "apart")))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = [pair for _, part in rows.groupby("typical") if not part["apart"].all() for pair in compare(part)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return sides.join(values, "doc").groupBy("block", "row", "column").applyInPandas(run, "a long, b long")


def _colliding(matches: int) -> Callable[[pd.DataFrame], list[tuple[int, int]]]:
    """Each document that has a partner with enough collisions in the block, paired with itself."""
    def compare(part: pd.DataFrame) -> list[tuple[int, int]]:
        apart, docs = part["apart"].to_numpy(), part["doc"].to_numpy()
        signatures = np.stack(part["signature"].to_numpy())
        others, found = np.flatnonzero(~apart), set()
        for x in np.flatnonzero(apart):
            near = ((signatures[others] == signatures[x]).sum(axis=1) >= matches) & (docs[others] != docs[x])
            if near.any():
                found.update([docs[x], *docs[others][near]])
        return [(doc, doc) for doc in found]
    return compare


def _linking(similarity: float) -> Callable[[pd.DataFrame], list[tuple[int, int]]]:
    """Links by full sets between different groups, one per document and group."""
    def compare(part: pd.DataFrame) -> list[tuple[int, int]]:
        apart, docs, groups, sets = (part[c].to_numpy() for c in ("apart", "doc", "group", "shingles"))
        others, found = np.flatnonzero(~apart), []
        lengths = np.array([len(s) for s in sets[others]])
        joined, starts = np.concatenate(sets[others]), np.cumsum(lengths) - lengths
        for x in np.flatnonzero(apart):
            mine = np.sort(sets[x])
            at = np.minimum(np.searchsorted(mine, joined), len(mine) - 1)
            common = np.add.reduceat((mine[at] == joined).astype(np.int64), starts)
            linked = 100 * common >= round(100 * similarity) * (len(mine) + lengths - common)
            linked &= groups[others] != groups[x]
            _, first = np.unique(groups[others][linked], return_index=True)
            found += [(docs[x], y) for y in docs[others][linked][first]]
        return found
    return compare


def similar_pairs(docs: DataFrame, classes: DataFrame, width: int, similarity: float, matches: int) -> DataFrame:
    """Links that connect all classes of similar sets (not every pair within a large group).

    ``docs`` has ``doc_id`` and ``text``; ``classes`` has ``doc``, one id per distinct set, and ``signature``.
    """
    postings = stored(_rarest_postings(classes, matches), "postings")
    typical = postings.groupBy("key").agg(F.max_by("doc", F.struct("weight", "doc")).alias("typical"), F.count("*").alias("n"))
    pairs = (postings.join(typical.where("n > 1"), "key").where("doc != typical")
             .select(F.col("doc").alias("a"), F.col("typical").alias("b")).distinct())
    collisions = F.size(F.filter(F.zip_with("x", "y", lambda x, y: x == y), lambda same: same))
    pairs = stored(_with_both(pairs, classes, "signature").select("a", "b", (collisions >= matches).alias("near")), "list-pairs")

    # Documents that hardly collide with the typical one may still do so with others of its lists.
    members = pairs.select(F.col("b").alias("typical"), F.col("a").alias("doc"), F.col("a").alias("group"), (~F.col("near")).alias("apart"))
    promising = (_in_blocks(members, classes, _colliding(matches)).select(F.col("a").alias("doc"))
                 .unionByName(pairs.where("near").select(F.explode(F.array("a", "b")).alias("doc"))).distinct())
    promising = stored(promising, "promising")
    sets = stored(_full_sets(docs.join(promising, docs["doc_id"] == promising["doc"], "left_semi"), width), "shingle-sets")

    stars = stored(_with_both(pairs.where("near"), sets, "shingles").where(_similar(F.col("x"), F.col("y"), similarity)).select("a", "b"), "star-links")
    groups = connected_components(stars).select(F.col("node").alias("doc"), "component")
    group, main = F.coalesce("component", "doc"), F.coalesce("main", "typical")
    members = stored(members.select("typical", "doc").join(promising, "doc").join(groups, "doc", "left")
                     .join(groups.select(F.col("doc").alias("typical"), F.col("component").alias("main")), "typical", "left")
                     .select("typical", "doc", group.alias("group"), (group != main).alias("apart")), "members")
    return stars.unionByName(_in_blocks(members, sets, _linking(similarity)))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: float = 0.8, matches: int = 26, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Every document with ``n_shingles``, ``component_id`` (the smallest id linked to it) and ``kept``.

    ``kept`` marks one document of each group. Letters A-Z count as lower case. A text with fewer
    than ``width`` words is one shingle; documents without words (NULL texts too) link with
    nothing. Rows that repeat an id count as one document; a row without an id is kept and has
    no component.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(_sketches(docs, width), "sketches")
    of_set = ["n_shingles", "set_a", "set_b"]
    first = stored(sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*of_set).agg(F.min("doc_id").alias("doc")),
                   "classes")
    # Two different sets this small can't reach the similarity: one element more or less is too much.
    least_size = int(np.ceil(similarity / (1 - similarity) - 1e-9))
    classes = (sketches.join(first.where(F.col("n_shingles") >= least_size).select("doc").distinct(),
                             F.col("doc_id") == F.col("doc"), "left_semi").select(F.col("doc_id").alias("doc"), "signature"))
    links = similar_pairs(docs, classes, width, similarity, matches)
    components = connected_components(links)
    groups = first.join(components, first["doc"] == components["node"], "left").select(
        *of_set, F.coalesce("component", "doc").alias("group"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id"))
    return (sketches.select("doc_id", *of_set).join(groups, of_set, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` without the near copies of documents that stay; columns and other rows are unchanged.

    A row without an id goes by a hash of its text, above all ids in use, so that documents with an id stay rather
    than their copies without one. Rows that agree in both id and text stay or go together.
    """
    key = F.coalesce(docs[doc_id].cast("long"), F.xxhash64(docs[text]).bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62)))
    groups = near_duplicates(docs.select(key.alias("key"), docs[text].alias("text")), doc_id="key", text="text", **options)
    copies = groups.where(~F.col("kept")).select(F.col("doc_id").alias("_copy")).distinct()
    return docs.join(copies, key == copies["_copy"], "left_anti")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents of the corpus, compared by two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)
