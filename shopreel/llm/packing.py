"""Packs document pieces into as few fixed-length training sequences as possible.

The packing is a grouping genetic algorithm. Pieces are dealt into cells of bounded size, and
each cell is solved by several islands that start from different packings:

* a crossover takes whole well-filled sequences from one parent, drops the other parent's
  sequences that would hold a piece twice, and best-fits the displaced pieces into free space;
* after each epoch the islands' best packings migrate to all islands of the cell;
* well-filled sequences of a cell's best packing are final. Pieces of the others are pooled
  and packed again in fewer cells, so that little space is lost at the cells' borders;
* once hardly any piece gets into a well-filled sequence, the rest can't be packed tightly (long
  pieces without short ones to fill up, for example), and all sequences are final.

Every piece is placed exactly once, at any size of the corpus, and no task sees more than one
cell at a time. The result depends only on the pieces, not on how they are spread over machines.
"""
from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.llm.tokens import read_vocabulary, token_pieces
from shopreel.session import stored
from shopreel.sources.tables import read_table

WELL_FILLED = 0.998
LEAST_FINAL = 0.1  # share of the pieces that must get into well-filled sequences for another attempt at the rest


def best_fit(sizes: np.ndarray, items: np.ndarray, sequence_of: np.ndarray, free: list[int], capacity: int) -> None:
    """Place ``items`` one by one where each leaves the least space, opening new sequences as needed.

    ``sequence_of`` and ``free``, the space left in each sequence, are changed in place.
    """
    with_space: dict[int, list[int]] = {}
    spaces = 0  # bit n is set while some sequence has n tokens of space
    for s, space in enumerate(free):
        if space:
            with_space.setdefault(space, []).append(s)
            spaces |= 1 << space
    for item, size in zip(items.tolist(), sizes[items].tolist()):
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            s = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, s = capacity, len(free)
            free.append(capacity)
        left = space - size
        sequence_of[item] = s
        free[s] = left
        if left:
            with_space.setdefault(left, []).append(s)
            spaces |= 1 << left


def first_packing(sizes: np.ndarray, capacity: int, jitter: float, rng: np.random.Generator) -> np.ndarray:
    """Best fit in decreasing order of size, the order blurred by ``jitter``."""
    order = np.argsort(-sizes * (1 + jitter * rng.random(len(sizes))), kind="stable")
    sequence_of = np.zeros(len(sizes), dtype=np.int64)
    best_fit(sizes, order, sequence_of, [], capacity)
    return sequence_of


def quality(sizes: np.ndarray, sequence_of: np.ndarray) -> tuple[int, float]:
    """Smaller is better: the number of sequences, then how evenly the free space is spread."""
    fill = np.bincount(sequence_of, sizes)
    return len(fill), -float(np.square(fill).sum())


def crossover(sizes: np.ndarray, giver: np.ndarray, taker: np.ndarray, capacity: int, rng: np.random.Generator) -> np.ndarray:
    """Inject about half of the giver's well-filled sequences into the taker."""
    injected = (np.bincount(giver, sizes) >= WELL_FILLED * capacity)
    injected &= rng.random(len(injected)) < 0.5
    taken = injected[giver]
    fill = np.bincount(taker, sizes)
    dissolved = fill < WELL_FILLED * capacity * rng.random()
    dissolved[taker[taken]] = True
    kept = ~dissolved[taker] & ~taken
    _, groups = np.unique(np.where(taken, giver, np.where(kept, taker + len(injected), -1)), return_inverse=True)
    loose = ~taken & ~kept
    child = groups - int(loose.any())
    free = (capacity - np.bincount(child[~loose], sizes[~loose])).astype(int).tolist() if not loose.all() else []
    best_fit(sizes, np.flatnonzero(loose), child, free, capacity)
    return child


def evolve(sizes: np.ndarray, parents: list[np.ndarray], capacity: int, generations: int, seed: int) -> np.ndarray:
    """The best packing found from the parents; ``sizes`` come in decreasing order."""
    rng = np.random.default_rng(seed)
    population = parents or [first_packing(sizes, capacity, jitter, rng) for jitter in (0.0, 0.05, 0.2)]
    scored = sorted(((quality(sizes, p), k, p) for k, p in enumerate(population)), key=lambda x: x[:2])
    least = -(-int(sizes.sum()) // capacity)
    for k in range(generations):
        if scored[0][0][0] <= least:
            break
        giver, taker = (scored[i][2] for i in rng.integers(0, len(scored), 2))
        child = crossover(sizes, giver, taker, capacity, rng)
        scored = sorted([*scored, (quality(sizes, child), len(population) + k, child)], key=lambda x: x[:2])[:max(3, len(population))]
    return scored[0][2]


def _offsets(sizes: np.ndarray, sequence_of: np.ndarray) -> np.ndarray:
    """Where each piece begins in its sequence."""
    order = np.argsort(sequence_of, kind="stable")
    ends = np.cumsum(sizes[order])
    first = np.flatnonzero(np.diff(sequence_of[order], prepend=-1))
    base = np.repeat((ends - sizes[order])[first], np.diff(np.append(first, len(order))))
    offsets = np.empty(len(sizes), dtype=np.int64)
    offsets[order] = ends - sizes[order] - base
    return offsets


def _run_islands(cells: DataFrame, n_tasks: int, capacity: int, generations: int) -> DataFrame:
    """One row per cell and island with the island's best packing."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for cell, island, lengths, elites in batch[["cell", "island", "lengths", "elites"]].itertuples(index=False):
                sizes = np.asarray(lengths, dtype=np.int64)
                parents = [np.asarray(e, dtype=np.int64) for e in elites]
                found = evolve(sizes, parents, capacity, generations, seed=1000 * cell + island + 500 * bool(parents))
                n, squares = quality(sizes, found)
                fill = np.bincount(found, sizes).astype(np.int64)
                yield pd.DataFrame({"cell": [cell], "island": [island], "n_sequences": [n], "squares": [squares],
                                    "sequence_of": [found], "offset_of": [_offsets(sizes, found)], "fill_of": [fill[found]]})
    return cells.repartition(n_tasks, "cell", "island").mapInPandas(
        run, "cell long, island int, n_sequences long, squares double, sequence_of array<long>, "
             "offset_of array<long>, fill_of array<long>")


def pack_pieces(pieces: DataFrame, capacity: int = 4096, islands: int = 2, epochs: int = 2, generations: int = 12,
                cell_pieces: int = 4000) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``.

    ``length`` must lie between 1 and ``capacity``; the other columns can be anything that has an
    order. Sequences have no gaps: each piece begins where the one before it ends. Equal rows are
    packed as separate pieces. An empty input gives an empty result.
    """
    if not pieces.where(f"length IS NULL OR length < 1 OR length > {capacity}").isEmpty():
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    pending, n_pending, done = pieces, pieces.count(), []
    while n_pending:
        n_cells = -(-n_pending // cell_pieces)
        row = F.struct((-F.col("length")).alias("_order"), *pieces.columns)
        cells = stored(pending.withColumn("_cell", F.pmod(F.xxhash64(*pieces.columns), F.lit(n_cells)))
                       .groupBy(F.col("_cell").alias("cell")).agg(F.sort_array(F.collect_list(row)).alias("rows")), "cells")
        lengths = cells.select("cell", F.col("rows.length").alias("lengths"),
                               F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"))
        n_tasks = -(-n_cells * islands // 4)
        migrants = None
        for _ in range(epochs):
            start = (lengths.withColumn("elites", F.array().cast("array<array<long>>")) if migrants is None
                     else lengths.join(migrants, "cell"))
            found = stored(_run_islands(start, n_tasks, capacity, generations), "islands")
            migrants = found.groupBy("cell").agg(F.expr("sort_array(collect_list(sequence_of))").alias("elites"))
        best = found.groupBy("cell").agg(F.min_by(F.struct("sequence_of", "offset_of", "fill_of"),
                                                  F.struct("n_sequences", "squares", "island")).alias("best"))
        placed = stored(cells.join(best, "cell").select("cell", F.inline(F.arrays_zip(
            "rows", F.col("best.sequence_of").alias("sequence"), F.col("best.offset_of").alias("offset"),
            F.col("best.fill_of").alias("fill")))), "placed")
        final = F.col("fill") >= WELL_FILLED * capacity
        n_left = placed.where(~final).count() if n_cells > 1 else 0
        if n_cells == 1 or n_left > (1 - LEAST_FINAL) * n_pending:
            final, n_left = F.lit(True), 0
        name = F.lit(len(done) << 56) + F.col("cell") * (1 << 20) + F.col("sequence")
        done.append(placed.where(final).select("rows.*", name.alias("sequence_id"), "offset").drop("_order"))
        pending, n_pending = placed.where(~final).select("rows.*").drop("_order"), n_left
    return reduce(DataFrame.unionByName, done) if done else pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, **options) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = stored(token_pieces(docs, vocabulary, capacity)
                    .select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack_pieces(pieces, capacity, **options)


def packed_tokens(docs: DataFrame, placed: DataFrame, vocabulary: str, capacity: int = 4096) -> DataFrame:
    """The sequences themselves: the rows of ``placed`` with their token ids, together and in order by sequence.

    ``ids`` holds little-endian 32-bit numbers. Documents may repeat or lack an id: pieces that agree in
    document, place, length and checksum are the same.
    """
    same = ["doc_id", "piece", "start", "length", "ids_crc32"]
    ids = (token_pieces(docs, vocabulary, capacity).withColumn("ids_crc32", F.crc32("ids"))
           .groupBy(*same).agg(F.first("ids").alias("ids")).withColumnsRenamed({c: f"_{c}" for c in same}))
    both = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in same])
    return (placed.join(ids, both).drop(*[f"_{c}" for c in same])
            .repartition("sequence_id").sortWithinPartitions("sequence_id", "offset"))


def packed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), read_vocabulary())
