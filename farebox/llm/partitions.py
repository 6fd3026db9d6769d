"""Nearest neighbours by cosine over learned partitions.

A sample of the vectors and their nearest neighbours form a graph, which is cut
into parts of about equal size so that few neighbours are separated. A small
network learns from it which parts hold the neighbours of a vector. It deals
every vector to its most probable part, and sends each query to as many parts,
from the most probable on, as held-out vectors of the sample needed to find their
own neighbours. Only the vectors there are compared, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, saved

K = 5
# The network is fitted on about so many vectors, whatever their number, and finds this share of their neighbours.
SAMPLE = 8192
RECALL = 0.97
PARTS = 64
LEAST_IN_PART = 64
NEIGHBOURS = 10
HIDDEN = 64
# Vectors, and queries, that one task compares at once.
BLOCK = 8192
QUERIES = 512
FOUND = "query_id long, vec_id long, score double"


def neighbours(vectors: np.ndarray, among: np.ndarray, k: int, own: np.ndarray | None = None) -> np.ndarray:
    """Places of the ``k`` unit vectors nearest to each; ``own`` places are passed over."""
    found = []
    for start in range(0, len(vectors), QUERIES):
        near = vectors[start : start + QUERIES] @ among.T
        if own is not None:
            near[np.arange(len(near)), own[start : start + QUERIES]] = -np.inf
        found.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def cut_graph(vectors: np.ndarray, near: np.ndarray, parts: int, sweeps: int = 15, slack: float = 0.1) -> np.ndarray:
    """The part of each vector: halves along the widest direction first, then moves towards neighbours that keep the balance."""
    part = np.zeros(len(vectors), np.int64)
    pending = [(np.arange(len(vectors)), 0, parts)]
    while pending:
        rows, first, many = pending.pop()
        if many == 1:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(0)
        along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order, left = np.argsort(along, kind="stable"), many // 2
        at = len(rows) * left // many
        pending += [(rows[order[:at]], first, left), (rows[order[at:]], first + left, many - left)]
    # Neighbours count both ways.
    ends = np.concatenate([near.ravel(), np.repeat(np.arange(len(near)), near.shape[1])])
    starts = np.concatenate([np.repeat(np.arange(len(near)), near.shape[1]), near.ravel()])
    size = np.bincount(part, minlength=parts)
    most, least = (1 + slack) * len(vectors) / parts, (1 - slack) * len(vectors) / parts
    for _ in range(sweeps):
        there = np.bincount(starts * parts + part[ends], minlength=len(vectors) * parts).reshape(-1, parts)
        gain = there - there[np.arange(len(part)), part][:, None]
        best = gain.argmax(1)
        moved = 0
        for i in np.argsort(-gain.max(1), kind="stable"):
            a, b = part[i], best[i]
            if gain[i, b] <= 0:
                break
            if size[b] < most and size[a] > least:
                part[i], moved = b, moved + 1
                size[a], size[b] = size[a] - 1, size[b] + 1
        if not moved:
            break
    return part


class Router:
    """A network with one hidden layer that tells in which parts a vector's neighbours are."""

    def __init__(self, sample: np.ndarray, k: int = K, recall: float = RECALL):
        self.parts = max(1, min(PARTS, len(sample) // LEAST_IN_PART))
        random = np.random.default_rng(13)
        width = sample.shape[1]
        self.weights = [random.normal(0, (2 / width) ** 0.5, (width, HIDDEN)), np.zeros(HIDDEN), random.normal(0, 0.1, (HIDDEN, self.parts)), np.zeros(self.parts)]
        self.enough = 1.0
        if self.parts == 1:
            return
        sample = sample[random.permutation(len(sample))]
        held_out, known = np.split(sample, [len(sample) // 8])
        near = neighbours(known, known, NEIGHBOURS, np.arange(len(known)))
        part = cut_graph(known, near, self.parts)
        wanted = np.zeros((len(known), self.parts))
        np.add.at(wanted, (np.repeat(np.arange(len(known)), NEIGHBOURS + 1), part[np.hstack([near, np.arange(len(known))[:, None]])].ravel()), 1 / (NEIGHBOURS + 1))
        self._learn(known, wanted, random)
        # How much probability comes before the part that holds a neighbour of a vector not learned from.
        near = neighbours(held_out, known, k)
        part = self.probabilities(known).argmax(1)
        before = self._before(self.probabilities(held_out))
        self.enough = float(np.quantile(before[np.arange(len(near))[:, None], part[near]], recall))

    def _learn(self, x: np.ndarray, wanted: np.ndarray, random: np.random.Generator, steps: int = 1500, rate: float = 0.005) -> None:
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(x), 256)
            a, b, c, d = self.weights
            hidden = np.maximum(x[rows] @ a + b, 0)
            error = (self._softmax(hidden @ c + d) - wanted[rows]) / len(rows)
            back = error @ c.T * (hidden > 0)
            for w, g, (m, v) in zip(self.weights, (x[rows].T @ back, back.sum(0), hidden.T @ error, error.sum(0)), moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - step / steps) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)

    @staticmethod
    def _softmax(x: np.ndarray) -> np.ndarray:
        x = np.exp(x - x.max(1, keepdims=True))
        return x / x.sum(1, keepdims=True)

    @staticmethod
    def _before(chances: np.ndarray) -> np.ndarray:
        """For each part the probability of all more probable ones."""
        order = np.argsort(-chances, axis=1, kind="stable")
        ordered = np.take_along_axis(chances, order, 1)
        out = np.empty_like(chances)
        np.put_along_axis(out, order, np.cumsum(ordered, 1) - ordered, 1)
        return out

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return self._softmax(np.maximum(x @ a + b, 0) @ c + d)

    def routes(self, x: np.ndarray) -> np.ndarray:
        """Which parts each query visits."""
        return self._before(self.probabilities(x)) <= self.enough


def _units(lists: pa.ListArray, width: int) -> np.ndarray:
    """Vectors of length one, with zeros at the end of short ones."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width))
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.sqrt((out * out).sum(1, keepdims=True))


def _matrix(rows: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), np.float64).reshape(-1, width)


def compare(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(query id, id, score) of the ``k`` nearest others of each query among some vectors; equal scores go by id."""
    for start in range(0, len(queries), QUERIES):
        some, own = queries[start : start + QUERIES], query_ids[start : start + QUERIES]
        near = some @ vectors.T
        near[own[:, None] == ids] = -np.inf
        least = np.partition(near, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -2.0)
        # Sums of products in a fixed order, so that equal vectors have equal scores.
        row, at = np.nonzero(near >= np.maximum(least, -2.0)[:, None] - 1e-12)
        score = (some[row] * vectors[at]).sum(1)
        order = np.lexsort((ids[at], -score, row))
        row, at, score = row[order], at[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        yield own[row[best]], ids[at[best]], score[best]


def nearest_by_parts(vectors: DataFrame, is_query: Column, k: int = K, sample: int = SAMPLE, block: int = BLOCK) -> DataFrame:
    """For each query among (vec_id, vector) rows its ``k`` nearest others by cosine, of those that its parts hold.

    Returns query_id, rank, vec_id and score; equal scores go by vec_id, and
    fewer rows come back where fewer others are found. NULL ids, and vectors that
    are NULL or zero or hold NULL or infinite components or NaN, take no part. A
    shorter vector counts as one with zeros at its end. Rows that repeat a vec_id
    are candidates each, but one query, and no candidates of their own.
    """
    spark = vectors.sparkSession
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    usable = vectors.where(F.col("vec_id").isNotNull() & F.coalesce(good, F.lit(False)))
    usable = usable.select("vec_id", F.col("vector").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    many, asking, width = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    if not asking:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    share = min(1.0, sample / many)
    drawn = usable.where(F.xxhash64("vec_id") / F.lit(2.0**64) + 0.5 <= share).select("vector").toArrow()["vector"].combine_chunks()
    router = Router(np.unique(_units(drawn, width), axis=0) if len(drawn) else np.zeros((0, width)), k)
    shared = spark.sparkContext.broadcast(router)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column(1), width)
                part = shared.value.probabilities(units).argmax(1).astype(np.int32)
                asks = batch.column(2).to_numpy(zero_copy_only=False)
                visits = [np.flatnonzero(r).astype(np.int32) if a else [] for r, a in zip(shared.value.routes(units), asks, strict=True)]
                columns = [batch.column(0), pa.array(part), pa.array([u.tobytes() for u in units]), pa.array(visits, pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "part", "unit", "visits"])

    dealt = saved(usable.mapInArrow(deal, "vec_id long, part int, unit binary, visits array<int>"), "dealt-vectors")
    sizes = {r["part"]: -(-r["count"] // block) for r in dealt.groupBy("part").count().collect()}
    shards = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("part"))

    def pack(table: pa.Table) -> pa.Table:
        # Of equal vectors in a shard, no query can need more than the k + 1 with the least ids.
        table = table.sort_by([("unit", "ascending"), ("vec_id", "ascending")])
        ids, units = table["vec_id"].to_numpy(), _matrix(table["unit"].to_pylist(), width)
        first = np.append(True, (units[1:] != units[:-1]).any(1))
        starts = np.flatnonzero(first)[np.cumsum(first) - 1]
        kept = np.arange(len(ids)) - starts <= k
        return pa.table({"part": table["part"][:1], "shard": table["shard"][:1], "ids": [ids[kept].tobytes()], "units": [units[kept].tobytes()]})

    stored = dealt.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shards).cast("int")).select("part", "shard", "vec_id", "unit")
    stored = saved(stored.groupBy("part", "shard").applyInArrow(pack, "part int, shard int, ids binary, units binary"), "vector-shards")

    queries = dealt.where(F.size("visits") > 0).groupBy("vec_id").agg(F.min(F.struct("unit", "visits")).alias("q")).select("vec_id", "q.*")
    sent = queries.select("vec_id", "unit", F.explode("visits").alias("part")).where(shards.isNotNull())
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(-(-asking // block))).alias("block")
    sent = sent.groupBy("part", blocks).agg(F.collect_list(F.struct("vec_id", "unit")).alias("queries"))
    sent = sent.select("part", "queries", F.explode(F.sequence(F.lit(0), shards - 1)).alias("shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for asked, ids, units in zip(*batch.columns, strict=True):
                asked = asked.values
                query_ids, queries = asked.field("vec_id").to_numpy(), _matrix(asked.field("unit").to_pylist(), width)
                for found in compare(query_ids, queries, np.frombuffer(ids.as_py(), np.int64), _matrix([units.as_py()], width), k):
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])

    found = sent.join(stored, ["part", "shard"]).select("queries", "ids", "units").mapInArrow(search, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 nearest others found for every fiftieth vector of the ``embeddings`` table."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_by_parts(rows, F.col("vec_id") % 50 == 0)
