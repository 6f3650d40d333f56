"""Exact nearest vectors by inner product, with an impact-ordered index.

Each task indexes one block of vectors: for every dimension, the block's vectors in order
of their quantised component. A query adds up postings score at a time, those of highest
impact (query component times vector component) in any dimension first. What is left can
change a score by a known amount at most; once that proves all but a few vectors too low,
the remaining ones are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.sources.tables import read_table

BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 512
STEP = 4
"""Components are indexed in steps of this size."""


def integer_components(column: pa.ChunkedArray) -> np.ndarray:
    """floor(256 x) of every component; shorter vectors end in zeros."""
    values = column.combine_chunks()
    count = values.value_lengths().to_numpy()
    out = np.zeros((len(count), int(count.max(initial=0))), np.int64)
    flat = np.floor(256 * values.flatten().to_numpy(zero_copy_only=False).astype(float)).astype(np.int64)
    out[np.arange(out.shape[1]) < count[:, None]] = flat
    return out


class ImpactIndex:
    """One block of vectors: ``order[d]`` are its vectors by falling component in dimension d,
    ``level[d]`` their components there, rounded to the middle of a step."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        levels = (vectors // STEP * STEP + STEP / 2).T
        self.order = np.argsort(-levels, axis=1, kind="stable")
        self.level = np.take_along_axis(levels, self.order, axis=1)
        self._rising = -self.level  # for binary search

    def search(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids, scores) of the k best vectors, exactly; equal scores go to the smaller id."""
        n, dims = self.vectors.shape
        score = np.zeros(n)
        score[self.ids == own_id] = -np.inf
        weight = np.abs(query).astype(float)
        active = np.flatnonzero(weight)
        reach = np.maximum(np.abs(self.level[:, 0]), np.abs(self.level[:, -1])) if n else np.zeros(dims)
        head, tail = np.zeros(dims, np.int64), np.full(dims, n)
        impact = float((weight * reach).max(initial=0))
        possible = np.flatnonzero(score > -np.inf)
        while len(active) and len(possible) > max(4 * k, n // 8):
            impact /= 4
            last = impact < STEP
            left = 0.0  # how far the unread postings can still move a score
            for d in active:
                least = 0.0 if last else impact / weight[d]
                a = b = int(tail[d])  # at last, all that lies between
                if not last:
                    a = int(np.searchsorted(self._rising[d], -least, side="right"))
                    b = max(a, int(np.searchsorted(self._rising[d], least, side="left")))
                for low, high in ((head[d], a), (b, tail[d])):
                    if low < high:
                        score[self.order[d, low:high]] += query[d] * self.level[d, low:high]
                head[d], tail[d] = max(head[d], a), min(tail[d], b)
                left += weight[d] * (min(least, reach[d]) + STEP / 2)  # half a step for rounding
            if n > k:
                floor = np.partition(score, n - k)[n - k]
                possible = np.flatnonzero((score >= floor - 2 * left - 1) & (score > -np.inf))
            if last:
                break
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][best], exact[best]


def _each_once(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One vector for each id, the first in order of components."""
    order = np.lexsort((*vectors.T[::-1], ids))
    first = order[np.flatnonzero(np.diff(ids[order], prepend=ids[order[0]] - 1))]
    return ids[first], vectors[first]


def _search_block(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            a, b = integer_components(vectors["embedding"]), integer_components(queries["embedding"])
            width = max(a.shape[1], b.shape[1])
            a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))
            (ids, a), (own_ids, b) = _each_once(vectors["vec_id"].to_numpy(), a), _each_once(queries["vec_id"].to_numpy(), b)
            index = ImpactIndex(ids, a)
            for own, query in zip(own_ids.tolist(), b):
                ids, scores = index.search(own, query, k)
                found.append((np.full(len(ids), own), ids, scores))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, both given as (vec_id, embedding).

    A component x counts as floor(256 x). Returns query_id, rank (from 1), vec_id, score; equal
    scores go to the smaller vec_id, a query never finds its own vec_id, and all others are
    returned if there are fewer than ``k``. Null vectors, vectors with a null or non-finite
    component and rows without vec_id take no part; a shorter vector counts as padded with
    zeros. A vec_id that comes again counts once, with the vector that is first in order. Other columns are ignored.

    Queries and vectors meet in blocks of bounded size, so every vector is sent once for each
    block of queries.
    """
    bad = "exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"

    def usable(df: DataFrame) -> DataFrame:
        return df.select("vec_id", "embedding").where(f"vec_id is not null and embedding is not null and not {bad}")

    vectors, queries = usable(vectors), usable(queries)
    vector_blocks = vectors.count() // BLOCK_VECTORS + 1
    query_blocks = queries.count() // BLOCK_QUERIES + 1
    dealt = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    left = vectors.withColumn("block", dealt(vector_blocks)).withColumn("query_block", every(query_blocks))
    right = queries.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(vector_blocks))
    found = (
        left.groupBy("block", "query_block")
        .cogroup(right.groupBy("block", "query_block"))
        .applyInArrow(_search_block(k), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every 50th vector of the embeddings table."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
