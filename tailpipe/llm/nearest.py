"""Nearest neighbours of vectors by multi-index hashing of learned binary codes.

Vectors become binary codes: they are centred, rotated so that rounding to signs
loses little (iterative quantisation, Gong and Lazebnik, 2011), and the signs
are packed. Several rotations give longer codes, which tell distances better.
Each code is split into substrings with an index each (Norouzi et al., 2012). If
two codes differ in at most r of their bits, they differ in at most r/m bits of
one of m substrings, so probing every index within that smaller radius finds
every code within r. Those are compared bit by bit, then by their vectors.

The rotations and r are learned from a sample of bounded size; r covers nearly
all true neighbours there. Every vector is indexed. Queries and vectors meet in
blocks of bounded size. A query that finds too few codes within r is searched
again without a radius, so it always gets its neighbours.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tailpipe.plans.materialize import materialize

SUBSTRING_BITS = 16
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 2_000


@dataclass(frozen=True)
class Codes:
    """Centre and rotations of the codes, and the search radius in bits."""

    centre: np.ndarray
    rotations: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = (vectors - self.centre) @ self.rotations > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _rotation(x: np.ndarray, rng: np.random.Generator, rounds: int = 20) -> np.ndarray:
    rotation = np.linalg.qr(rng.standard_normal((x.shape[1], x.shape[1])))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.sign(x @ rotation).T @ x)
        rotation = (u @ v).T
    return rotation


def learn_codes(sample: np.ndarray, k: int, bits: int = 256, covered: float = 0.99, seed: int = 0) -> Codes:
    """Learn rotations and the radius within which ``covered`` of the true neighbours lie."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0)
    x = sample - centre
    parts = [_rotation(x, rng) for _ in range(math.ceil(bits / x.shape[1]))]
    rotations = np.concatenate(parts, axis=1)[:, :bits]
    codes = Codes(centre, rotations, bits).encode(sample)
    asked = rng.permutation(len(sample))[:500]
    apart = []
    for i in asked:
        distance = ((sample - sample[i]) ** 2).sum(axis=1)
        distance[i] = np.inf
        near = np.argsort(distance)[: min(k, len(sample) - 1)]
        apart.append(np.bitwise_count(codes[near] ^ codes[i]).sum(axis=1))
    apart = np.concatenate(apart) if apart else np.array([])
    return Codes(centre, rotations, int(np.quantile(apart, covered)) if len(apart) else bits)


class MultiIndex:
    """Indexes over the substrings of a block of codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for column in codes.T:
            order = np.argsort(column, kind="stable")
            keys, first, count = np.unique(column[order], return_index=True, return_counts=True)
            self.tables.append((keys, first, count, order))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Positions of all codes that differ from ``code`` in at most ``radius`` bits."""
        found = np.zeros(len(self.codes), bool)
        share, rest = divmod(radius, len(self.tables))
        for j, (keys, first, count, order) in enumerate(self.tables):
            # By the pigeonhole principle the substrings after the rest-th may be searched one bit closer.
            near = np.bitwise_count(keys ^ code[j]) <= (share if j <= rest else share - 1)
            n = count[near]
            if n.size:
                offsets = np.repeat(first[near] - np.concatenate(([0], np.cumsum(n)[:-1])), n)
                found[order[offsets + np.arange(n.sum())]] = True
        at = np.flatnonzero(found)
        return at[np.bitwise_count(self.codes[at] ^ code).sum(axis=1) <= radius]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _search(codes: Codes, k: int, radius: int):
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(queries) and len(vectors):
            ids, x = vectors["id"].to_numpy(), _matrix(vectors["vector"])
            index, q = MultiIndex(codes.encode(x)), _matrix(queries["vector"])
            for query, vector, code in zip(queries["id"].to_pylist(), q, codes.encode(q)):
                at = index.within(code, radius)
                at = at[ids[at] != query]
                distance = np.sqrt(((x[at] - vector) ** 2).sum(axis=1))
                best = np.lexsort((ids[at], distance))[:k]
                rows.extend((query, int(ids[at[b]]), float(distance[b])) for b in best)
        columns = list(zip(*rows)) or [[]] * 3
        return pa.table(
            {
                "query_id": pa.array(columns[0], pa.int64()),
                "vec_id": pa.array(columns[1], pa.int64()),
                "score": pa.array(columns[2], pa.float64()),
            }
        )

    return run


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 10,
    sample_vectors: int = 20_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors of each query, by Euclidean distance.

    ``is_query`` is a condition on the rows of ``vectors``; every vector but the
    query's own is a candidate. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (the distance, in double precision), ties by the
    smaller ``vec_id``; fewer than ``k`` rows only if there are fewer candidates.

    Rows without an id, and vectors that are null, all zero, of another length
    than most, or that hold null or non-finite components take no part. Of rows
    that share an id one is kept. ``sample_vectors`` bounds what the codes are
    learned from. Other columns of the input are ignored.
    """
    v = F.col("vector")
    whole = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    usable = (
        vectors.select(
            F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asked"),
        )
        .filter(F.col("id").isNotNull() & v.isNotNull() & whole)
        .groupBy("id")
        .agg(F.min(F.struct("vector", "asked")).alias("one"))
        .select("id", "one.vector", "one.asked")
    )
    usable = materialize(usable)
    spark = vectors.sparkSession
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.filter(F.size("vector") == lengths.n)
    n = usable.count()
    chosen = usable.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < math.ceil(1_000_000 * min(1.0, sample_vectors / n)))
    sample = np.array([r.vector for r in chosen.select("vector").limit(2 * sample_vectors).collect()]).reshape(-1, lengths.n)
    codes = learn_codes(sample, k) if len(sample) > 1 else Codes(np.zeros(lengths.n), np.ones((lengths.n, 16)), 16)

    def search(queries: DataFrame, radius: int) -> DataFrame:
        blocks, query_blocks = math.ceil(n / BLOCK_VECTORS), math.ceil(max(1, queries.count()) / BLOCK_QUERIES)
        own = lambda count: F.pmod(F.xxhash64("id", F.lit("block")), F.lit(count)).cast("int")
        every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
        left = queries.select("id", "vector", own(query_blocks).alias("q"), every(blocks).alias("b"))
        right = usable.select("id", "vector", own(blocks).alias("b"), every(query_blocks).alias("q"))
        found = left.groupBy("q", "b").cogroup(right.groupBy("q", "b")).applyInArrow(
            _search(codes, k, radius), "query_id bigint, vec_id bigint, score double"
        )
        order = Window.partitionBy("query_id").orderBy("score", "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    queries = usable.filter("asked")
    found = materialize(search(queries, codes.radius))
    full = found.groupBy("query_id").count().filter(F.col("count") >= min(k, n - 1)).select(F.col("query_id").alias("id"))
    short = materialize(queries.join(full, "id", "left_anti"))
    if not short.isEmpty():
        again = search(short, codes.rotations.shape[1])
        kept = found.join(full, F.col("query_id") == F.col("id"), "left_semi")
        found = kept.unionByName(again)
    return found.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
