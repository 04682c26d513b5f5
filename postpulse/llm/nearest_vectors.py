"""Nearest vectors by largest inner product, with collision-counting hashing.

An extra component gives all vectors one length, after which the largest inner product is the smallest
distance. Each of PROJECTIONS random lines has the vectors' places on it in a sorted array. A query
looks at a window around its own place on every line and counts how many windows each vector lies in: a near
one is in most. Vectors with enough such collisions are compared exactly. The windows start narrow, where only close vectors
collide, and widen together until they are as wide as the distance of the nearest ones found, so no index is built for any one width.

Vectors and queries are dealt into blocks, and each pair of blocks is a task of bounded size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.text import hashed_sample

PROJECTIONS = 64
BLOCK_ROWS = 8192
#: So many vectors, those with the smallest hashes, give each query a first bound on its distances.
SAMPLE_ROWS = 4096
#: A vector at the distance searched lies in a window with this chance; so many standard errors less still count.
INSIDE, SLACK = 0.6827, 1.6
#: The first windows are so much narrower than a query's first bound, and all widen by this factor.
WIDENING = 2


class Block:
    """The sorted projections of some vectors, given with their extra component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, lines: np.ndarray):
        self.ids, self.vectors = ids, vectors
        extra = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        places = lines @ np.column_stack([vectors, extra]).T
        order = np.argsort(places, axis=1)
        self.places = np.take_along_axis(places, order, axis=1)
        #: Where each vector stands in each sorted array.
        self.ranks = np.empty(order.shape, np.uint16)
        np.put_along_axis(self.ranks, order, np.arange(len(ids), dtype=np.uint16)[None], axis=1)
        self.longest, self.lines = longest, lines
        self.room = np.empty_like(vectors)

    def collisions(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """In how many of the windows of this half width each vector lies."""
        ends = np.array([places.searchsorted((c - radius, c + radius)) for places, c in zip(self.places, centre)]).astype(np.uint16)
        first, last = ends[:, :1], ends[:, 1:]
        # Ranks below the first wrap around to large numbers, so one comparison checks both ends.
        return (self.ranks - first < last - first).view(np.uint8).sum(axis=0, dtype=np.uint8)

    def nearest(self, query_id: int, query: np.ndarray, k: int, radius: float, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best but the query itself.

        radius: the half width of the first windows; reach: no further distance matters.
        """
        stretched = query * (self.longest / np.sqrt((query ** 2).sum()))
        centre = self.lines[:, :-1] @ stretched
        done = self.ids == query_id
        found = np.zeros(0, np.int64), np.zeros(0)
        least = PROJECTIONS * INSIDE - SLACK * np.sqrt(PROJECTIONS * INSIDE * (1 - INSIDE))
        while True:
            new = np.flatnonzero((self.collisions(centre, radius) >= least) & ~done)
            done[new] = True
            # A quick product picks those worth the exact one, whose result is the same for equal vectors.
            quick = np.take(self.vectors, new, axis=0, out=self.room[:len(new)], mode="clip") @ query
            if len(new) > k:
                new = new[quick >= np.partition(quick, -k)[-k] - 1e-9 * self.longest * np.abs(query).sum()]
            scores = np.r_[found[1], (self.vectors[new] * query).sum(axis=1)]
            ids = np.r_[found[0], self.ids[new]]
            best = np.lexsort((ids, -scores))[:k]
            found = ids[best], scores[best]
            if radius >= reach:
                return found
            if len(best) == k:
                reach = min(reach, distance(found[1][-1], query, self.longest))
            radius = min(radius * WIDENING, max(reach, radius))


def distance(score: float, query: np.ndarray, longest: float) -> float:
    """How far a vector with this inner product is from the query once both have the longest length."""
    return float(np.sqrt(max(2 * longest ** 2 - 2 * score * longest / np.sqrt((query ** 2).sum()), 0)) * (1 + 1e-9) + 1e-12)


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector (array of double) of the rows that can take part.

    Left out: rows without an id, null and zero vectors, those with null or non-finite components and those that
    don't have the usual number of components. Of repeated ids, one row stays.
    """
    value = F.col("embedding").cast("array<double>")
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), value.alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0)).dropDuplicates(["vec_id"])
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (usual.n if usual else 0))


def search(vectors: DataFrame, is_query: Column, k: int = 20, seed: int = 5) -> DataFrame:
    """query_id, rank from 1, vec_id and score of the k largest inner products of every query.

    Every usable row but the query's own is a candidate; equal scores are ranked by id. See ``usable`` for odd rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    n, queries, longest, dimensions = rows.agg(F.count("*"), F.count_if(is_query), F.max(size), F.max(F.size("vector"))).first()
    blocks, chunks = -(-n // BLOCK_ROWS) or 1, -(-queries // BLOCK_ROWS) or 1
    sample = hashed_sample(rows, "vec_id", SAMPLE_ROWS, n).toPandas()
    shared = spark.sparkContext.broadcast((sample.vec_id.to_numpy(), np.array(sample.vector.to_list(), float)))

    def best(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(data) and len(asked):
            lines = np.random.default_rng(seed).standard_normal((PROJECTIONS, dimensions + 1))
            block = Block(data.vec_id.to_numpy(), np.stack(data.vector.to_numpy()), longest, lines)
            sample_ids, sample_vectors = shared.value
            for query_id, query in zip(asked.vec_id, asked.vector):
                known = (sample_vectors @ query)[sample_ids != query_id]
                bound = np.partition(known, -k)[-k] if len(known) >= k else -np.inf
                reach = distance(bound, query, longest) if np.isfinite(bound) else 4 * longest
                ids, scores = block.nearest(query_id, query, k, reach / (WIDENING if np.isfinite(bound) else 16), reach)
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    data = dealt(rows, "block", blocks, "chunk", chunks).groupBy("block", "chunk")
    asked = dealt(rows.filter(is_query), "chunk", chunks, "block", blocks).groupBy("block", "chunk")
    found = data.cogroup(asked).applyInPandas(best, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return search(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
