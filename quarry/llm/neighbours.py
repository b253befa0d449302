"""Nearest neighbours by inner product, with a forest of sorted hash strings per block of vectors.

The vectors are dealt to blocks of bounded size, and a block's vectors to slices
by length. Each slice holds several trees; a tree is the sorted array of its vectors' hash strings, long strings of
random-hyperplane bits. A query descends every tree to its longest matching
prefix and then ascends all trees together, one bit at a time, until the
matching ranges hold enough vectors. Those candidates are scored exactly, and
the blocks' best are merged. Every vector is indexed, and a query's work per
block is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

# Hash strings of 32 bits in 48 trees per slice. A query's ranges hold at least CANDIDATES vectors before
# doubles are removed; with random 64-dimensional vectors that finds well over nine in ten true neighbours.
BITS, TREES = 32, 48
BLOCK_VECTORS = 8_192
LENGTH_SLICES = 4
CANDIDATES = 4_500
QUERIES_AT_ONCE = 16_384


class HashForest:
    """Trees of sorted hash strings over distinct vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 9):
        # One more dimension makes all lengths equal, so that a large inner product means a small angle.
        lengths = (vectors**2).sum(axis=1)
        extra = np.sqrt(np.maximum(lengths.max(initial=0) - lengths, 0))
        planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS))
        self.planes, self.trees = planes, trees
        hashes = self._hash(np.column_stack([vectors, extra]))
        self.order = np.argsort(hashes, axis=0, kind="stable")
        self.sorted = np.take_along_axis(hashes, self.order, axis=0)

    def _hash(self, points: np.ndarray) -> np.ndarray:
        bits = (points @ self.planes > 0).reshape(len(points), self.trees, BITS)
        return bits @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Per query, the positions of all vectors in the ranges at the depth where they first hold ``wanted``."""
        hashes = self._hash(np.column_stack([queries, np.zeros(len(queries))]))
        low = np.zeros((BITS + 1, self.trees, len(queries)), np.int64)
        high = np.full_like(low, len(self.order))
        for depth in range(1, BITS + 1):
            free = np.uint64(BITS - depth)
            prefix = hashes >> free << free
            for tree in range(self.trees):
                column = self.sorted[:, tree]
                low[depth, tree] = np.searchsorted(column, prefix[:, tree])
                high[depth, tree] = np.searchsorted(column, prefix[:, tree] + (np.uint64(1) << free))
        enough = (high - low).sum(axis=1) >= wanted
        enough[0] = True
        depths = BITS - np.argmax(enough[::-1], axis=0)
        for query, depth in enumerate(depths):
            found = np.zeros(len(self.order), bool)
            for tree in range(self.trees):
                found[self.order[low[depth, tree, query] : high[depth, tree, query], tree]] = True
            yield np.flatnonzero(found)


class LengthForests:
    """One forest per slice of vectors of similar length; slices of longer vectors yield more candidates.

    Long vectors have most of the large inner products. Hashed on their own, short ones don't blur their angles.
    """

    def __init__(self, vectors: np.ndarray):
        lengths = (vectors**2).sum(axis=1)
        self.slices = [part for part in np.array_split(np.argsort(lengths), LENGTH_SLICES) if len(part)]
        self.forests = [HashForest(vectors[part]) for part in self.slices]
        longest = np.array([lengths[part[-1]] for part in self.slices])
        self.shares = longest / longest.sum()

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Per query, the positions of all vectors found in any slice."""
        found = [forest.candidates(queries, int(wanted * share) + 1) for forest, share in zip(self.forests, self.shares)]
        for parts in zip(*found):
            yield np.concatenate([part[at] for part, at in zip(self.slices, parts)])


def _usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    values = F.transform(F.col(embedding), lambda x: x.cast("double"))
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), values.alias("embedding")).where(
        F.col("embedding").isNotNull() & ~bad & some
    )


def nearest(
    queries: DataFrame, vectors: DataFrame, k: int = 20, wanted: int = CANDIDATES, vec_id: str = "vec_id", embedding: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors found with the largest inner product.

    Scores are in double precision, ties go to the smaller vec_id, and a vector
    with the query's own id is left out. Vectors that are null, zero or hold a
    null or non-finite value take no part, nor do those of another length than
    the query. All vectors of a block that equal each other are one candidate.
    """
    vectors, queries = _usable(vectors, vec_id, embedding), stored(_usable(queries, vec_id, embedding))
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    shares = max(1, -(-queries.count() // QUERIES_AT_ONCE))
    size = F.size("embedding")
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    sides = (
        vectors.select("*", block(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(False).alias("asks"))
        .unionByName(queries.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), block(shares).alias("share"), F.lit(True).alias("asks")))
        .withColumn("size", size)
    )

    def search(rows: pa.Table) -> pa.Table:
        asks = rows.column("asks").to_numpy(zero_copy_only=False)
        ids = rows.column("vec_id").to_numpy()
        width = rows.column("size")[0].as_py()
        points = rows.column("embedding").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        own, asked, asked_ids = points[~asks], points[asks], ids[asks]
        out = []
        if len(own) and len(asked):
            by_id = np.argsort(ids[~asks], kind="stable")
            own, own_ids = own[by_id], ids[~asks][by_id]
            distinct, place = np.unique(own, axis=0, return_inverse=True)
            place = place.reshape(-1)
            members = np.argsort(place, kind="stable")  # by distinct vector, then by id
            first = np.searchsorted(place[members], np.arange(len(distinct) + 1))
            forest = LengthForests(distinct)
            for at in range(0, len(asked), 256):
                part = asked[at : at + 256]
                for query, point, found in zip(asked_ids[at : at + 256], part, forest.candidates(part, wanted)):
                    scores = distinct[found] @ point
                    # k + 1 distinct vectors and as many rows of each are enough, the query itself being one.
                    if len(found) > k + 1:
                        edge = np.partition(scores, -k - 1)[-k - 1]
                        found, scores = found[scores >= edge], scores[scores >= edge]
                    near = np.concatenate([members[first[i] : min(first[i + 1], first[i] + k + 1)] for i in found])
                    scores = np.repeat(scores, np.minimum(first[found + 1] - first[found], k + 1))
                    near_ids = own_ids[near]
                    near_ids, scores = near_ids[near_ids != query], scores[near_ids != query]
                    best = np.lexsort((near_ids, -scores))[:k]
                    out.append((np.full(len(best), query), near_ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [[], [], []]
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=["query_id", "vec_id", "score"])

    found = sides.groupBy("block", "share", "size").applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
