"""Exact nearest vectors by inner product, with Fagin's threshold algorithm.

Vectors are dealt into blocks. In each block the vectors are listed once for
every dimension, in the order of that component. A query walks down all lists
together, from the end that favours it, and scores what it meets in full. No
vector that it has not met yet can score more than the components last read
would give together; once that bound is below the k-th best score, the block
is done. The best of all blocks are merged.

Queries pass through a block in batches, so neither side has to fit in memory
as a whole, and no pair of vectors is ever a row.

Defined results: vectors that are null, hold a null or have no id take no part,
neither do candidates with the query's own id. Of several queries with one id,
the smallest vector asks. A candidate that is stored twice can be found twice.
Vectors of unequal length count as if filled up with zeros. Equal scores go by
the smaller id. Scores outside the range of a long become its nearest end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one block, at most about; and entries first read from each list.
BLOCK, FIRST_READ = 100_000, 32
#: Whole numbers up to here are exact as doubles.
EXACT = 2**53


def as_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of one array, short ones filled up with zeros."""
    width = max(map(len, vectors), default=0)
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return rows


class Lists:
    """A block of vectors with, for each dimension, their places in ascending order of that component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors.T, axis=1, kind="stable").astype(np.int32)
        self.largest = max((abs(int(v)) for v in (vectors.min(initial=0), vectors.max(initial=0))), default=0)
        self.exact = self.vectors.astype(np.float64)

    def scores(self, places: np.ndarray, query: np.ndarray, small: bool) -> np.ndarray:
        if small:
            return (self.exact[places] @ query.astype(np.float64)).astype(np.int64)
        whole = self.vectors[places].astype(object) @ query.astype(object)
        return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in whole], dtype=np.int64)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors for a query, best first."""
        width = min(len(query), self.vectors.shape[1])
        used = np.flatnonzero(query[:width])
        own = np.zeros(self.vectors.shape[1], np.int64)
        own[:width] = query[:width]
        small = self.largest * int(np.abs(own).max(initial=0)) * len(own) < EXACT
        count = len(self.ids)
        met = np.zeros(count, bool)
        met[np.searchsorted(self.ids, query_id, "left"):np.searchsorted(self.ids, query_id, "right")] = True
        top, top_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        down = own[used] > 0
        depth, read = 0, FIRST_READ
        while not met.all():
            stop = min(count, depth + read)
            if stop == count or not len(used):
                fresh = np.flatnonzero(~met)
            else:
                falling = self.order[used[down], count - stop:count - depth]
                rising = self.order[used[~down], depth:stop]
                seen = np.zeros(count, bool)
                seen[falling.ravel()] = seen[rising.ravel()] = True
                fresh = np.flatnonzero(seen & ~met)
            met[fresh] = True
            top, top_scores = np.concatenate([top, fresh]), np.concatenate([top_scores, self.scores(fresh, own, small)])
            if len(top) > k:
                least = np.partition(top_scores, len(top) - k)[len(top) - k]
                left = top_scores >= least
                top, top_scores = top[left], top_scores[left]
                chosen = np.lexsort((top, -top_scores))[:k]  # places follow ids
                top, top_scores = top[chosen], top_scores[chosen]
            if stop == count or not len(used):
                break
            last = np.where(down, self.order[used, count - stop], self.order[used, stop - 1])
            bound = sum(int(a) * int(b) for a, b in zip(own[used], self.vectors[last, used], strict=True))
            if len(top) == k and top_scores.min() > bound:
                break
            depth, read = stop, 2 * read
        chosen = np.lexsort((top, -top_scores))
        return self.ids[top[chosen]], top_scores[chosen]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """The `k` candidates of highest inner product for each query: `query_id`, `rank` from 1, `vec_id` and `score`.

    Both sides have the columns `vec_id` and `vector`, an array of whole numbers.
    """
    spark = candidates.sparkSession
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull()) & F.col("vec_id").isNotNull()
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")]
    candidates, queries = candidates.select(*columns).where(whole), queries.select(*columns).where(whole)
    blocks = max(spark.sparkContext.defaultParallelism, -(-candidates.count() // BLOCK))
    asked = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    dealt = candidates.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(0).alias("role"), "*").union(
        asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(1).alias("role"), "*"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, held, lists = None, [], None
        for rows in batches:
            found = []
            for (block, role), some in rows.groupby(["block", "role"], sort=True):
                if block != at:
                    at, held, lists = block, [], None
                if role == 0:
                    held.append((some.vec_id.to_numpy(), as_rows(some.vector)))
                    continue
                if held:
                    width = max(v.shape[1] for _, v in held)
                    lists = Lists(np.concatenate([i for i, _ in held]), np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in held]))
                    held = []
                if lists is None:
                    continue
                for query_id, vector in zip(some.vec_id, some.vector, strict=True):
                    ids, scores = lists.best(query_id, np.asarray(vector, np.int64), k)
                    found.append(np.column_stack([np.full(len(ids), query_id), ids, scores]))
            yield pd.DataFrame(np.concatenate(found) if found else np.zeros((0, 3), np.int64), columns=["query_id", "vec_id", "score"])

    parts = dealt.repartition(blocks, "block").sortWithinPartitions("block", "role").mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return parts.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
