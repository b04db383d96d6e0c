"""Near-duplicate embeddings by product quantisation.

1. Equal vectors form one class, so thousands of copies count as one vector with a weight.
2. Coarse centroids divide the vectors into inverted lists. What is left of a vector after its
   centroid is stored as a short code: one entry of a small codebook per subspace.
3. Every vector looks into the lists of its nearest centroids. There, distances come from
   tables of its own distance to each codebook entry, one look-up per subspace and no
   arithmetic on the stored vectors. A stored vector's coding error is known, so a pair is ruled
   out only when even that error could not bring it within reach.
4. The pairs that remain are compared by exact cosine in double precision.

Lists are compared in blocks of bounded size, so a list that holds a third of all vectors is
spread over many tasks. A block reports how many links each vector has and which vectors it
connects, never the pairs themselves.
"""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopreel.llm.components import connected_components
from shopreel.session import stored
from shopreel.sources.tables import read_table


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum(np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T, 0)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, steps: int = 10) -> np.ndarray:
    """``k`` centres, or fewer where there are fewer points."""
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(steps):
        nearest = _squares(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


@dataclass(frozen=True)
class Quantiser:
    centroids: np.ndarray
    books: tuple[np.ndarray, ...]

    @classmethod
    def train(cls, unit: np.ndarray, n_lists: int, subspaces: int = 8, entries: int = 256, seed: int = 0) -> Quantiser:
        rng = np.random.default_rng(seed)
        centroids = k_means(unit, n_lists, rng)
        left = unit - centroids[_squares(unit, centroids).argmin(1)]
        return cls(centroids, tuple(k_means(part, entries, rng) for part in np.array_split(left, min(subspaces, unit.shape[1]), axis=1)))

    def encode(self, unit: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors in their lists, and how far each code lies from its vector."""
        left = unit - self.centroids[lists]
        parts = np.array_split(left, len(self.books), axis=1)
        squares = [_squares(part, book) for part, book in zip(parts, self.books)]
        codes = np.stack([s.argmin(1) for s in squares], axis=1)
        return codes, np.sqrt(sum(s.min(1) for s in squares))

    def look_up(self, unit: np.ndarray, list_no: int, codes: np.ndarray) -> np.ndarray:
        """Approximate squared distances of query vectors to the codes of one list."""
        parts = np.array_split(unit - self.centroids[list_no], len(self.books), axis=1)
        return sum(_squares(part, book)[:, codes[:, k]] for k, (part, book) in enumerate(zip(parts, self.books)))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest position reachable from each of ``n`` positions over links a-b."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, root):
            return root
        root = new


def _compare(quantiser: Quantiser, similarity: float):
    """Links between the queries and the stored vectors of one block of one list."""
    reach = np.sqrt(2 - 2 * similarity) + 1e-6

    def run(block: pd.DataFrame) -> pd.DataFrame:
        stored_here = block["query"].to_numpy() == 0
        mine, other = block[stored_here], block[~stored_here]
        if mine.empty or other.empty:
            return pd.DataFrame({"vec": [], "links": [], "root": []}, dtype="int64")
        x, y = (np.stack(side["vector"].to_numpy()).astype(np.float64) for side in (other, mine))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y /= np.linalg.norm(y, axis=1, keepdims=True)
        list_no = int(mine["list"].iloc[0])
        codes, errors = quantiser.encode(y, np.full(len(y), list_no))
        ids, my_ids = other["vec"].to_numpy(), mine["vec"].to_numpy()
        found = []
        for at in range(0, len(x), 256):
            near = quantiser.look_up(x[at:at + 256], list_no, codes) <= (reach + errors) ** 2
            columns = np.flatnonzero(near.any(0))
            linked = near[:, columns] & (x[at:at + 256] @ y[columns].T >= similarity)
            i, j = np.nonzero(linked)
            found.append(np.stack([i + at, columns[j]]))
        i, j = np.concatenate(found, axis=1)
        i, j = i[ids[i] != my_ids[j]], j[ids[i] != my_ids[j]]
        # A stored vector that looks into the query's own list counts this link there.
        homes, looks = other["home"].to_numpy(), mine["looks"].to_numpy()
        mutual = np.array([homes[a] in looks[b] for a, b in zip(i, j)], dtype=bool) if len(i) < 1000 else (
            np.array([np.isin(np.arange(len(quantiser.centroids)), row) for row in looks])[j, homes[i]])
        links = np.bincount(i, mine["copies"].to_numpy()[j], len(x))
        back = np.bincount(j[~mutual], other["copies"].to_numpy()[i[~mutual]], len(y))
        every = np.concatenate([ids, my_ids])
        order = np.argsort(every, kind="stable")
        place = np.empty(len(every), dtype=np.int64)
        place[order] = np.arange(len(every))
        root = every[order][_roots(len(every), place[i], place[j + len(x)])][place]
        out = pd.DataFrame({"vec": every, "links": np.concatenate([links, back]).astype(np.int64), "root": root})
        return out[(out["links"] > 0) | (out["root"] != out["vec"])]
    return run


def linked_vectors(vectors: DataFrame, similarity: float = 0.9, probes: int = 12, block_rows: int = 2048, max_sample: int = 32_768,
                   vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Every vector with ``n_links``, ``component_id`` and ``kept``, which marks one of each component.

    The quantiser is trained on at most ``max_sample`` vectors; all are indexed and compared. There
    are about sqrt(n) lists, at least 16 sample vectors for each. Vectors that are NULL, zero, not
    finite or of another length than most link with nothing. Rows that repeat an id count as copies.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec"), F.col(embedding).cast("array<double>").alias("vector"))
    sound = (F.coalesce(F.size(v), F.lit(0)) > 0) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = stored(rows.select("vec", F.when(sound, v).alias("vector"), F.xxhash64(F.lit(1), v).alias("key_a"),
                              F.xxhash64(F.lit(2), v).alias("key_b")), "vectors")
    lengths = rows.where("vector IS NOT NULL AND vec IS NOT NULL").groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    alone = rows.select("vec", F.lit(0).cast("long").alias("n_links"), F.col("vec").alias("component_id"), F.lit(True).alias("kept"))
    if usual is None:
        return alone.withColumnRenamed("vec", vec_id)
    usable = rows.where((F.size("vector") == usual.length) & F.col("vec").isNotNull())
    keys = ["key_a", "key_b"]
    classes = stored(usable.groupBy(*keys).agg(F.min("vec").alias("first"), F.count("*").alias("copies")), "vector-classes")
    entries = usable.join(classes.withColumnRenamed("first", "vec"), [*keys, "vec"]).dropDuplicates([*keys, "vec"])

    sample = np.array([r.vector for r in entries.orderBy(F.xxhash64("key_a"), "vec").limit(max_sample).select("vector").collect()])
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    n_lists = int(max(1, min(np.sqrt(classes.count()), len(sample) / 16)))
    quantiser = Quantiser.train(sample, n_lists)

    def assign(batches):
        for batch in batches:
            unit = np.stack(batch["vector"].to_numpy()).astype(np.float64)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            nearest = np.argsort(_squares(unit, quantiser.centroids), axis=1)[:, :probes].astype(np.int32)
            yield batch.assign(home=nearest[:, 0], looks=list(nearest))

    placed = stored(entries.select("vec", "copies", "vector").mapInPandas(
        assign, "vec long, copies long, vector array<double>, home int, looks array<int>"), "placed-vectors")
    # At most one row per list.
    sizes = (placed.select("home", F.explode("looks").alias("list")).groupBy("list")
             .agg(F.count("*").alias("queries"), F.count_if(F.col("home") == F.col("list")).alias("members"))
             .select("list", *[F.ceil(F.col(n) / block_rows).cast("int").alias(f"{n}_blocks") for n in ("queries", "members")]))
    sizes = F.broadcast(sizes.where("members_blocks > 0"))

    def own(blocks: str):
        return F.pmod(F.xxhash64("vec"), F.col(blocks).cast("long")).cast("int")

    def all_of(blocks: str):
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    looking = placed.withColumn("list", F.explode("looks")).join(sizes, "list").select(
        "list", own("queries_blocks").alias("q"), all_of("members_blocks").alias("m"), F.lit(1).alias("query"), "vec", "copies", "vector", "home", "looks")
    members = placed.withColumn("list", F.col("home")).join(sizes, "list").select(
        "list", all_of("queries_blocks").alias("q"), own("members_blocks").alias("m"), F.lit(0).alias("query"), "vec", "copies", "vector", "home", "looks")
    links = stored(looking.unionByName(members).groupBy("list", "q", "m").applyInPandas(
        _compare(quantiser, similarity), "vec long, links long, root long"), "vector-links")

    groups = connected_components(links, "vec", "root")
    counted = (classes.join(links.groupBy(F.col("vec").alias("first")).agg(F.sum("links").alias("links")), "first", "left")
               .join(groups.withColumnRenamed("node", "first"), "first", "left")
               .select(*keys, F.coalesce("component", "first").alias("group"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    usable_row = F.col("vec").isNotNull() & (F.size("vector") == usual.length)
    component = F.when(usable_row, F.coalesce("group", "vec")).otherwise(F.col("vec"))
    return rows.join(counted, keys, "left").select(
        F.col("vec").alias(vec_id), F.when(usable_row, F.coalesce("links", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("vec"), F.lit(True)).alias("kept"))


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links of cosine 0.9 and more among all embeddings, whatever their labels."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
