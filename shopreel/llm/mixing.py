"""Mixes sources to target weights and deals the mix out to shards.

A source's documents are permuted and cut into blocks. Its target says how often the whole
source is taken and how far into one more pass the mix goes. The blocks of all passes are then
split among the output shards by a tree: each node halves its shards and draws, from a
multivariate hypergeometric distribution, how many of its blocks of every source go left. So
each shard holds a fair random share of every source, every block quota is met exactly, and no
block is drawn twice. Within a shard, documents are shuffled.

A source with n documents has about sqrt(n) blocks of sqrt(n) documents, so neither the running
totals over blocks nor those within a block meet in one large task, however large one source is.
Weights belong to sources, so the list of sources (not of documents) is held by the driver.
"""
from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopreel.session import stored
from shopreel.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"


def repeating_weights(sources: Sequence[str | None], weights: Sequence[float] = (5, 2, 1)) -> list[float]:
    """Weights that repeat over the sources in their order."""
    return [weights[i % len(weights)] for i in range(len(sources))]


def target_words(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = 3.0) -> list[float]:
    """Shares of all words by weight; what a source can't fill, even repeated, goes to the others."""
    targets = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), set(range(len(sizes)))
    while open_sources:
        total = sum(weights[i] for i in open_sources)
        share = {i: left * weights[i] / total if total else 0.0 for i in open_sources}
        over = {i for i in open_sources if share[i] > max_repeats * sizes[i]}
        for i in over or open_sources:
            targets[i] = max_repeats * sizes[i] if over else share[i]
        left -= sum(targets[i] for i in over)
        open_sources = open_sources - over if over else set()
    return targets


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of every source each shard gets: one row per shard, columns add up to ``quotas``."""
    def split(counts: np.ndarray, first: int, last: int) -> Iterator[np.ndarray]:
        if last - first == 1:
            yield counts
            return
        middle = (first + last) // 2
        rng = np.random.default_rng([seed, first, last])
        draws = int(round(int(counts.sum()) * (middle - first) / (last - first)))
        left = rng.multivariate_hypergeometric(counts, draws, method="marginals")
        yield from split(left, first, middle)
        yield from split(counts - left, middle, last)
    return np.array(list(split(np.asarray(quotas, dtype=np.int64), 0, shards)))


def _draw_shards(blocks: DataFrame, n_blocks: dict[int, int], last_draws: dict[int, np.ndarray], seed: int) -> DataFrame:
    """Adds to every block the shard that draws it, for each pass over its source.

    A source's blocks of all passes are permuted; each shard takes as many as the tree gave it.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        orders: dict[int, np.ndarray] = {}
        for batch in batches:
            shards = []
            for s, number, passes in zip(batch["source_no"], batch["number"], batch["passes"]):
                if s not in orders:
                    orders[s] = np.random.default_rng([seed, s]).permutation(last_draws[s][-1])
                draw = orders[s][number + n_blocks[s] * np.arange(passes)]
                shards.append(np.searchsorted(last_draws[s], draw, side="right"))
            yield batch[["source_no", "block", "before"]].assign(shards=shards)
    return blocks.mapInPandas(run, "source_no int, block long, before long, shards array<int>")


def mix_plan(docs: DataFrame, weigh: Callable[[Sequence[str | None]], Sequence[float]] = repeating_weights,
             max_repeats: float = 3.0, shards: int | None = None, seed: int = 0, doc_id: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """Every document with its size in words, its source's size and target, and its ``copies``.

    A copy names its shard and how many of the document's words the target asks for: all of them,
    but for one document per source, where the target ends. ``weigh`` gets the sources in code point order,
    NULL last. A NULL text has no words. Repeated rows are separate documents. The same rows give
    the same plan, however they are partitioned.
    """
    sizes = stored(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(source).cast("string").alias("source"),
                               F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("docs")).collect()
    sources.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = target_words([r.words for r in sources], list(weigh([r.source for r in sources])), max_repeats)
    shards = shards or max(16, round(sum(targets) / 1e9))

    rows = []
    for i, (r, target) in enumerate(zip(sources, targets)):
        passes, rest = divmod(int(target + 0.5), r.words) if r.words else (0, 0)
        rows.append((i, r.source, r.words, target, int(np.ceil(np.sqrt(r.docs))), passes, rest))
    plan = sizes.sparkSession.createDataFrame(
        rows, "source_no int, source_name string, source_size long, target double, n_blocks int, passes int, rest long")
    place = F.xxhash64("doc_id", F.lit(seed))
    dealt = (sizes.join(plan, F.col("source").eqNullSafe(F.col("source_name")))
             .withColumn("block", F.pmod(place, F.col("n_blocks").cast("long"))))

    by_block = Window.partitionBy("source_no").orderBy("block")
    blocks = stored(
        dealt.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.first("passes").alias("full"), F.first("rest").alias("rest"))
        .select("source_no", "block", "full", (F.row_number().over(by_block) - 1).alias("number"), "rest",
                F.coalesce(F.sum("words").over(by_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
        .withColumn("passes", F.col("full") + (F.col("before") < F.col("rest")).cast("int")), "blocks")
    totals = {r.source_no: r for r in blocks.groupBy("source_no").agg(F.count("*").alias("blocks"), F.sum("passes").alias("draws")).collect()}
    counts = split_quotas([totals[i].draws for i in range(len(rows))], shards, seed)
    placed = _draw_shards(blocks, {i: r.blocks for i, r in totals.items()}, {i: np.cumsum(counts[:, i]) for i in totals}, seed)

    in_block = (Window.partitionBy("source_no", "block").orderBy(place, "doc_id", "size")
                .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("before") + F.coalesce(F.sum("size").over(in_block), F.lit(0))
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - start))
    copies = F.filter(F.transform("shards", lambda shard, i: F.struct(
        shard.alias("shard"), F.when(i < F.col("passes"), F.col("size")).otherwise(F.col("last")).alias("words"))),
        lambda copy: copy["words"] > 0)
    return (dealt.join(placed, ["source_no", "block"]).withColumn("last", last)
            .select("doc_id", "size", "source_size", "target", copies.alias("copies")))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` as often as they are taken, dealt to shards and shuffled there.

    The columns stay as they are. A document in which a target ends is taken whole, so a source can
    pass its target by less than one document. Rows that repeat an id share one plan.
    """
    plan = mix_plan(docs, doc_id=doc_id, text=text, **options)
    plan = plan.groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    mixed = (docs.join(plan, docs[doc_id].eqNullSafe(plan["_id"])).withColumn("_copy", F.explode("_copies"))
             .repartition("_copy.shard"))
    return mixed.sortWithinPartitions("_copy.shard", F.xxhash64(doc_id, "_copy")).select(docs.columns)


def corpus_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document of the corpus, in words."""
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda total, copy: total + copy["words"])
    return mix_plan(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), "copies")
