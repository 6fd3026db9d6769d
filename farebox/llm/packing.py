"""Packing documents into sequences of a fixed number of tokens by best fit.

Documents and the gaps of begun sequences are sorted into ranges by length. In
each round all waiting documents look for a place at once: from the longest
range to the shortest, each takes the tightest gaps that no longer document
has taken in this round; within a range, documents get gaps by rank. Then the
gaps are updated and the next round begins. Documents that no gap can hold
begin new sequences.

Lengths are whole numbers up to the capacity, so there are never more ranges
than that, and the sweeps need only the ranges' counts. The documents stay
distributed: each one finds its place from its length and its rank in it.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.tables import read_table, saved

CAPACITY = 2048
END = 0
# How the vocabulary's makers split a text before merging, and their only special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
# White space as the pattern above sees it, in runs too long for the pattern: up to
# the last character, which belongs to the next word, or to the end of the text.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANK = re.compile(rf"[{WHITE}]{{100000,}}(?:(?=<\|endoftext\|>|\Z)|(?=[{WHITE}]))")
# Pieces of one length are ranked in parts of about so many rows.
RANKED = 100_000
PIECES = T.ArrayType(
    T.StructType().add("start", T.LongType()).add("length", T.LongType()).add("ids_crc32", T.LongType())
)
PLACE = T.StructType().add("sequence_id", T.LongType()).add("offset", T.LongType())


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and ranks."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of a text of any length."""
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:  # the splitting pattern gave up on a very long run of white space
        runs = list(LONG_BLANK.finditer(text))
        if not runs:
            raise
    ids, done = [], 0
    for run in runs:
        ids += encoding.encode(text[done : run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(run[0])
        done = run.end()
    return ids + encoding.encode(text[done:], allowed_special="all")


def cut_into_pieces(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY) -> DataFrame:
    """A row per piece of each document's ids, with piece, start, length and ids_crc32.

    A document's ids end with one 0. Only documents over ``capacity`` are cut,
    and the first piece takes the remainder. A NULL text is an empty one.
    """

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        encoding = tokenizer(ranks_file)

        def cut(text: str | None) -> list[dict]:
            ids = np.array([*token_ids(encoding, text or ""), END], "<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            return [
                {"start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes())}
                for a, b in zip(edges, edges[1:], strict=False)
            ]

        return texts.map(cut, na_action=None)

    kept = [F.col(c) for c in docs.columns if c != "text"]
    return docs.select(*kept, F.posexplode(pieces("text")).alias("piece", "cut")).select(*kept, "piece", "cut.*")


class Packing:
    """Where the pieces of each length go, by rank: runs of pieces in runs of sequences."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY):
        waiting = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
        placed = dict.fromkeys(waiting, 0)
        gaps: dict[int, list[tuple[int, int]]] = {}  # by size: runs of (first sequence, number)
        self.sequences = 0
        runs = []
        while waiting:
            sizes = sorted(gaps)
            fresh: dict[int, list[tuple[int, int]]] = {}
            fresh_sizes: list[int] = []

            def put(length: int, first: int, n: int, gap: int, fresh=fresh, fresh_sizes=fresh_sizes) -> None:
                runs.append((length, placed[length], first, capacity - gap))
                placed[length] += n
                waiting[length] -= n
                if gap > length:
                    if gap - length not in fresh:
                        insort(fresh_sizes, gap - length)
                    fresh.setdefault(gap - length, []).append((first, n))

            for length in list(waiting):
                at = bisect_left(sizes, length)
                while waiting[length] and at < len(sizes):
                    first, n = gaps[sizes[at]].pop()
                    taken = min(n, waiting[length])
                    if taken < n:
                        gaps[sizes[at]].append((first + taken, n - taken))
                    put(length, first, taken, sizes[at])
                    if not gaps[sizes[at]]:
                        del gaps[sizes.pop(at)]
                if waiting[length] and (not fresh_sizes or fresh_sizes[-1] < length):
                    new = -(-waiting[length] // (capacity // length))
                    put(length, self.sequences, new, capacity)
                    self.sequences += new
                if not waiting[length]:
                    del waiting[length]
            for size, found in fresh.items():
                gaps.setdefault(size, []).extend(found)
        table = np.array(sorted(runs), np.int64).reshape(-1, 4)
        self.length, self.rank, self.first, self.offset = table.T
        self.key = self._key(self.length, self.rank)

    @staticmethod
    def _key(length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return (length << 48) + rank

    def place(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces of these lengths and ranks."""
        run = np.searchsorted(self.key, self._key(length, rank), "right") - 1
        return self.first[run] + rank - self.rank[run], self.offset[run]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (doc_id, piece, length and others) with sequence_id and offset.

    Pieces of one length are ranked in parts, so that a length that a third of
    all documents share is still spread over many tasks.
    """
    pieces = saved(pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(Packing(counts, capacity))
    parts = max(counts.values(), default=0) // RANKED + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = dealt.groupBy("length", "part").count()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = dealt.join(sizes, ["length", "part"]).withColumn("rank", F.row_number().over(within) - 1 + F.col("before"))

    @F.pandas_udf(PLACE)
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value.place(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("place", place("length", "rank")).select(*pieces.columns, "place.*")


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their places; the vocabulary defaults to the one in TOKENIZER_DIR."""
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(cut_into_pieces(docs.select("doc_id", "text"), ranks_file, capacity), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all pieces of the ``documents`` table in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
