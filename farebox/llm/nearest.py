"""Exact search for the vectors with the highest inner products, by KD-trees.

Vectors are dealt into shards, each with a tree of median splits whose nodes
keep the tight box around their vectors. No vector in a box can score higher
with a query than the box's best corner does, so a search visits nodes from the
best bound down and stops when the rest can't reach its k-th best score. Each
query first searches its own shard; the k-th score found there travels with it
to all other shards, where most nodes then need no visit.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, saved

K = 20
SCALE = 64
SHARD = 8192
LEAF = 512
NO_ID = np.iinfo(np.int64).max
FOUND = "query_id long, vec_id long, score long"


class Tree:
    """Vectors of a shard in leaf order, and the boxes of its nodes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = LEAF):
        order = np.arange(len(ids))
        nodes: list[tuple[int, int, int]] = []  # start, end, first of two children

        def split(start: int, end: int) -> None:
            at = len(nodes)
            nodes.append((start, end, 0))
            pending.append(at)

        pending: list[int] = []
        split(0, len(ids))
        while pending:
            at = pending.pop()
            start, end, _ = nodes[at]
            part = vectors[order[start:end]]
            if end - start > leaf:
                axis = int(np.argmax(part.max(0) - part.min(0)))
                half = (end - start) // 2
                order[start:end] = order[start:end][np.argpartition(part[:, axis], half)]
                nodes[at] = (start, end, len(nodes))
                split(start, start + half)
                split(start + half, end)
        self.nodes = nodes
        small = len(ids) == 0 or (vectors.min() >= -(2**31) and vectors.max() < 2**31)
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int32 if small else np.int64)
        self.low = np.array([self.vectors[a:b].min(0) for a, b, _ in nodes], np.float64)
        self.high = np.array([self.vectors[a:b].max(0) for a, b, _ in nodes], np.float64)
        self.least_id = np.array([self.ids[a:b].min() for a, b, _ in nodes])

    def search(self, ids: np.ndarray, queries: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the best ``k`` others for each query, of those that reach its ``known`` score."""
        queries = queries.astype(np.float64)
        scores = np.full((len(ids), k), -np.inf)
        found = np.full((len(ids), k), NO_ID)
        limit, limit_id = known.copy(), np.full(len(ids), NO_ID)
        up, down = queries.clip(0), queries.clip(None, 0)
        bound = up @ self.high.T + down @ self.low.T
        open_nodes = np.full(bound.shape, -np.inf)
        open_nodes[:, 0] = bound[:, 0]
        every = np.arange(len(ids))
        while True:
            # A node that only ties with the k-th score is of use if it holds a smaller id.
            ties = (open_nodes == limit[:, None]) & (self.least_id < limit_id[:, None]) & np.isfinite(open_nodes)
            useful = np.where((open_nodes > limit[:, None]) | ties, open_nodes, -np.inf)
            best = useful.argmax(1)
            alive = np.isfinite(useful[every, best])
            if not alive.any():
                return scores, found
            for node in np.unique(best[alive]):
                rows = np.flatnonzero(alive & (best == node))
                open_nodes[rows, node] = -np.inf
                start, end, child = self.nodes[node]
                if child:
                    open_nodes[rows, child : child + 2] = bound[rows, child : child + 2]
                    continue
                own = self.ids[start:end]
                new = queries[rows] @ self.vectors[start:end].T.astype(np.float64)
                new[ids[rows, None] == own] = -np.inf
                better = (new >= limit[rows, None]).any(1)
                rows, new = rows[better], new[better]
                all_scores = np.hstack([scores[rows], new])
                all_ids = np.hstack([found[rows], np.broadcast_to(own, new.shape)])
                top = np.lexsort((all_ids, -all_scores))[:, :k]
                scores[rows] = np.take_along_axis(all_scores, top, 1)
                found[rows] = np.take_along_axis(all_ids, top, 1)
                full = scores[rows, -1] >= limit[rows]
                limit[rows[full]], limit_id[rows[full]] = scores[rows[full], -1], found[rows[full], -1]


def _build(part: pd.DataFrame) -> pd.DataFrame:
    tree = Tree(part["vec_id"].to_numpy(), np.stack(part["vector"].to_numpy()))
    return pd.DataFrame({"size": part["size"].iloc[:1], "shard": part["shard"].iloc[:1], "tree": [pickle.dumps(tree)]})


def _search(k: int, last_only: bool):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, block in zip(batch["tree"], batch["queries"], strict=True):
                ids = np.array([q["vec_id"] for q in block])
                queries = np.stack([q["vector"] for q in block])
                known = np.array([q["known"] for q in block], np.float64)
                scores, found = pickle.loads(tree).search(ids, queries, known, k)
                if last_only:
                    scores, found = scores[:, -1:], np.maximum(found[:, -1:], 0)
                row, at = np.nonzero(np.isfinite(scores))
                yield pd.DataFrame({"query_id": ids[row], "vec_id": found[row, at], "score": scores[row, at].astype(np.int64)})

    return search


def top_matches(vectors: DataFrame, is_query: Column, k: int = K, shard: int = SHARD) -> DataFrame:
    """For each query among (vec_id, vector of whole numbers) rows its ``k`` best others.

    Returns query_id, rank, vec_id and score; equal scores go by vec_id, and
    fewer rows come back where there are fewer others. Only vectors of equal
    size are compared. Rows that repeat a vec_id are candidates each, but one
    query, and no candidates of their own. NULL ids or vectors take no part.
    """
    vectors = vectors.where("vec_id is not null and vector is not null and size(vector) > 0")
    shards = max(1, -(-vectors.count() // shard))
    vectors = vectors.select("vec_id", "vector", F.size("vector").alias("size"), F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int").alias("shard"))
    trees = saved(vectors.groupBy("size", "shard").applyInPandas(_build, "size int, shard int, tree binary"), "trees")
    queries = vectors.where(is_query).groupBy("vec_id", "size", "shard").agg(F.min("vector").alias("vector"))

    def blocks(rows: DataFrame) -> DataFrame:
        one = F.struct("vec_id", "vector", "known")
        return rows.groupBy("size", "shard").agg(F.collect_list(one).alias("queries"))

    at_home = blocks(queries.withColumn("known", F.lit(-float("inf")))).join(trees, ["size", "shard"])
    known = at_home.select("tree", "queries").mapInPandas(_search(k, True), FOUND).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("known"))
    informed = queries.join(known, "vec_id", "left").fillna({"known": -float("inf")})
    everywhere = blocks(informed).select("size", "queries", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = everywhere.join(trees, ["size", "shard"]).select("tree", "queries").mapInPandas(_search(k, False), FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth vector of the ``embeddings`` table, in 64ths."""
    rows = read_table(spark, folder, "embeddings")
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    vectors = rows.where("embedding is not null").where(~unusable).select("vec_id", whole.alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 20 == 0)
