"""Ranking all documents for many queries by the words they share, with blocks to skip.

A document's score is the sum, over a query's terms, of the term's weight times
its impact in the document. The documents that hold a term are clustered by
their similarity into blocks, and each block keeps the greatest impact of every
term in any of its documents. No document of a block can score higher than these
maxima do together, so a query passes over each block whose bound stays below
its k-th best score so far, and the results are exact. A first search among a
share of the documents gives every task a score to start from.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import read_table, saved

K = 50
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Documents of a block, about, and impacts of documents that are held at once.
BLOCK = 32
CELLS = 1 << 23
# Bytes of queries that are answered in one pass, about.
QUERY_BYTES = 1 << 20
# One in so many documents is searched first.
FIRST = 16
FOUND = "query int, doc_id long, score long"


def _impacts(times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * times) // (1000 * times + 20 * lengths)


class Blocks:
    """The documents that hold one term, clustered, and where each block begins."""

    def __init__(self, rows: np.ndarray, sketches: np.ndarray):
        if len(rows) > BLOCK:
            centres = rows[:: BLOCK]
            near = (sketches[rows] @ sketches[centres].T).argmax(1)
            order = np.argsort(near, kind="stable")
            self.rows = rows[order]
            self.starts = np.flatnonzero(np.diff(near[order], prepend=-1))
        else:
            self.rows, self.starts = rows, np.zeros(1, np.int64)
        self.ends = np.append(self.starts[1:], len(self.rows))

    def greatest(self, impacts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """The greatest impact of each of some terms in every block."""
        return np.maximum.reduceat(impacts[self.rows[:, None], terms], self.starts, axis=0)


class Search:
    """The best documents so far for each query, a list of terms, and the scores they must reach."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, known: np.ndarray, k: int):
        self.queries, self.weights, self.k = queries, weights, k
        self.known = known.astype(np.float64)
        self.scores = [np.zeros(0)] * len(queries)
        self.ids = [np.zeros(0, np.int64)] * len(queries)
        self.sides = np.random.default_rng(11).choice([-1.0, 1.0], (len(weights), 16)).astype(np.float32)

    def add(self, ids: np.ndarray, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        """Search some documents, given the impact of each term in each."""
        dense = np.zeros((len(ids), len(self.weights)), np.float32)
        dense[rows, terms] = impacts
        greatest = dense.max(0).astype(np.float64) * self.weights
        asking: dict[int, list[int]] = {}
        reached = np.zeros((len(self.queries), len(ids)), bool)
        for q, query in enumerate(self.queries):
            if self.known[q] <= 0:
                reached[q] = True
                continue
            # Terms that can't reach the known score together are found through the others.
            order = np.argsort(greatest[query], kind="stable")
            for t in query[order][np.cumsum(greatest[query][order]) >= self.known[q]].tolist():
                asking.setdefault(t, []).append(q)
        if asking:
            sketches = (dense * self.weights.astype(np.float32)) @ self.sides
            sketches /= np.sqrt((sketches**2).sum(1, keepdims=True)) + 1e-9
            order = np.argsort(terms, kind="stable")
            holders, bounds = rows[order], np.searchsorted(terms[order], np.arange(len(self.weights) + 1))
            for t, some in asking.items():
                if bounds[t] == bounds[t + 1]:
                    continue
                blocks = Blocks(holders[bounds[t] : bounds[t + 1]], sketches)
                needed = np.unique(np.concatenate([self.queries[q] for q in some]))
                summary = blocks.greatest(dense, needed).astype(np.float64)
                for q in some:
                    query = self.queries[q]
                    bound = summary[:, np.searchsorted(needed, query)] @ self.weights[query]
                    for block in np.flatnonzero(bound >= self.known[q]).tolist():
                        reached[q, blocks.rows[blocks.starts[block] : blocks.ends[block]]] = True
        for q, query in enumerate(self.queries):
            here = np.flatnonzero(reached[q])
            if len(here):
                scores = dense[here[:, None], query].astype(np.float64) @ self.weights[query]
                good = scores >= max(self.known[q], 1)
                self._keep(q, ids[here[good]], scores[good])

    def _keep(self, q: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[q], ids]), np.concatenate([self.scores[q], scores])
        best = np.lexsort((ids, -scores))[: self.k]
        self.ids[q], self.scores[q] = ids[best], scores[best]
        if len(best) == self.k:
            self.known[q] = max(self.known[q], self.scores[q][-1])


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document its number of terms, and which of a vocabulary it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch.column(1):
                words = (text.as_py() or "").encode("utf-8", "replace").translate(TERMS).split()
                held = Counter(map(number, words))
                held.pop(None, None)
                sizes.append(len(words))
                terms.append(list(held.keys()))
                times.append(list(held.values()))
            lists = [pa.array(x, pa.list_(pa.int32())) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "times"])

    return docs.mapInArrow(index, "doc_id long, n long, terms array<int>, times array<int>")


def _search(indexed: DataFrame, queries: list[np.ndarray], weights: np.ndarray, known: np.ndarray, total: tuple[int, int], k: int) -> DataFrame:
    shared = indexed.sparkSession.sparkContext.broadcast((queries, weights, known))
    many = max(BLOCK, CELLS // max(1, len(weights)))
    documents, length = total

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Search(*shared.value, k)
        for batch in batches:
            for start in range(0, batch.num_rows, many):
                part = batch.slice(start, many)
                ids, sizes, terms, times = part.columns
                held = terms.value_lengths().to_numpy()
                lengths = np.array([50 + 50 * n * documents // length for n in sizes.to_pylist()])
                terms, times = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                found.add(ids.to_numpy(), np.repeat(np.arange(len(ids)), held), terms, _impacts(times, np.repeat(lengths, held)))
        for q, (ids, scores) in enumerate(zip(found.ids, found.scores, strict=True)):
            if len(ids):
                columns = [pa.array(np.full(len(ids), q, np.int32)), pa.array(ids), pa.array(scores.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    columns = indexed.where("size(terms) > 0").select("doc_id", "n", "terms", "times")
    best = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return columns.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = K, first: int = FIRST, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` best documents (doc_id, text) for each item (item_id, text), with score above 0.

    Returns item_id, rank, doc_id and score; equal scores go by doc_id. Rows that
    share an item_id, NULL or not, are one item with the terms of all. Items and
    documents without terms find and are nothing. Documents with a NULL doc_id
    take no part; repeated rows are ranked each. Items are answered in passes of
    about ``query_bytes`` of their text, so any number of them can be ranked.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    items = items.where("text is not null").select("item_id", "text")
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // query_bytes + 1
    found = [spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")]
    for number in range(passes):
        held: dict[int | None, set[bytes]] = {}
        for item_id, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toLocalIterator():
            held.setdefault(item_id, set()).update(text.encode("utf-8", "replace").translate(TERMS).split())
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}
        if not vocabulary:
            continue
        indexed = saved(index_documents(docs, vocabulary), "terms")
        documents, length = indexed.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not documents:
            continue
        holding = np.zeros(len(vocabulary), np.int64)
        for term, n in indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.float64)
        queries = [np.array(sorted(map(vocabulary.get, terms)), np.int64) for terms in held.values()]
        known = np.zeros(len(queries))
        early = indexed.where(F.pmod(F.xxhash64("doc_id"), F.lit(first)) == 0)
        for query, score in _search(early, queries, weights, known, (documents, length), k).where(F.col("rank") == k).select("query", "score").collect():
            known[query] = score
        names = spark.createDataFrame(list(enumerate(held)), "query int, item_id long")
        ranked = _search(indexed, queries, weights, known, (documents, length), k)
        found.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, found)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match each item of the ``benchmark`` table."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
