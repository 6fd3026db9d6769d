"""Aligning the tokens that two tokenizers make of the same texts.

Wherever tokens of both end at the same byte, a group of tokens closes. What a
range of bytes says about this is a fragment: the tokens that end in the range
and the places where both do. Tokens before the first place are an open prefix,
those after the last an open suffix, and groups lie between. Putting two
neighbouring fragments together joins the suffix of one with the prefix of the
other. That is associative, so the fragments of a very long text are made in
many tasks and put together in a tree.

A single space between two other characters ends the tokens of both tokenizers,
whatever stands around it. So the texts of a task are cut into the stretches
between such spaces, and each different stretch is aligned once, all of them as
if they were one text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.packing import WHITE, tokenizer
from farebox.llm.tables import read_table, saved

# Bytes of a long text that one task aligns, and fragments that are put together at once.
RANGE = 1 << 16
TOGETHER = 8
# Characters of short texts that are aligned at once.
BATCH = 1 << 20
# Most frequent pairs of ids whose counts every task knows.
KNOWN_PAIRS = 2_000_000

SPACE = re.compile(r"(?<=\S) (?=\S)")
LONG_BLANK = re.compile(rf"[{WHITE}]{{100000,}}(?:\Z|(?=[{WHITE}]))")
B_BITS = 15
FRAGMENT = "row long, doc_id long, part int, a binary, b binary, a_cuts binary, b_cuts binary, same boolean"
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, times array<int>"


class Fragment(NamedTuple):
    """Tokens of both tokenizers in a range of bytes, and how many of each lie before every common end."""

    a: np.ndarray
    b: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def __add__(self, other: Fragment) -> Fragment:
        return Fragment(
            np.concatenate([self.a, other.a]),
            np.concatenate([self.b, other.b]),
            np.concatenate([self.a_cuts, other.a_cuts + len(self.a)]),
            np.concatenate([self.b_cuts, other.b_cuts + len(self.b)]),
        )

    @staticmethod
    def of(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray) -> Fragment:
        _, at_a, at_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        return Fragment(a, b, at_a + 1, at_b + 1)

    def sides(self) -> list[np.ndarray]:
        """The group of every token, of a text that ends with one."""
        return [np.repeat(np.arange(len(cuts)), np.diff(cuts, prepend=0)) for cuts in (self.a_cuts, self.b_cuts)]

    def texts(self, ends: np.ndarray) -> list[str]:
        """The ids of all groups up to each of some group numbers, with a semicolon after every group."""
        a_group, b_group = self.sides()
        last = [np.append(np.diff(g) > 0, True) for g in (a_group, b_group)]
        marks = np.concatenate([np.where(last[0], ord("|"), ord(",")), np.where(last[1], ord(";"), ord(","))])
        order = np.argsort(np.concatenate([a_group * 2, b_group * 2 + 1]), kind="stable")
        codes = (marks.astype(np.int64) << 16 | np.concatenate([self.a, self.b]))[order]
        different, at = np.unique(codes, return_inverse=True)
        names = [f"{code & 0xFFFF}{chr(code >> 16)}" for code in different.tolist()]
        flat = list(map(names.__getitem__, at.tolist()))
        cuts = np.append(0, self.a_cuts + self.b_cuts)[ends].tolist()
        return ["".join(flat[i:j]) for i, j in zip([0, *cuts], cuts, strict=False)]

    def links(self, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For the owner of each group, its pairs of ids that share a group, and how often each does."""
        # Repeated ids of a group count first, so a long group costs its different pairs only.
        (a, a_times), (b, b_times) = (
            np.unique(group.astype(np.int64) << 16 | ids, return_counts=True) for group, ids in zip(self.sides(), (self.a, self.b), strict=True)
        )
        per_group = np.bincount(b >> 16, minlength=len(self.b_cuts))
        width = per_group[a >> 16]
        left = np.repeat(np.arange(len(a)), width)
        right = _ranges((np.cumsum(per_group) - per_group)[a >> 16], width)
        return _summed(owner[a[left] >> 16] << 32 | (a[left] & 0xFFFF) << B_BITS | (b[right] & 0xFFFF), a_times[left] * b_times[right])


def _ranges(first: np.ndarray, width: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one after another."""
    return np.arange(width.sum()) + np.repeat(first - (np.cumsum(width) - width), width)


def _summed(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, and the sum of their times."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class Aligner:
    """Both tokenizers, and how many bytes each of their tokens has."""

    def __init__(self, ranks_file: str, model_file: str):
        self.first = tokenizer(ranks_file)
        self.first_sizes = np.array([len(self.first.decode_single_token_bytes(i)) for i in range(self.first.n_vocab)])
        self.second = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(self.second.get_piece_size())
        names = map(self.second.id_to_piece, ids)
        self.spelled = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, names, strict=True)]
        self.second_sizes = np.array([len(x) for x in self.spelled])

    def _first_ids(self, text: str) -> list[int]:
        try:
            return self.first.encode_ordinary(text)
        except ValueError:  # the splitting pattern gives up on very long white space
            ids, done = [], 0
            for run in LONG_BLANK.finditer(text):
                ids += self.first.encode_ordinary(text[done : run.start()]) + self.first._encode_single_piece(run[0])
                done = run.end()
            return ids + self.first.encode_ordinary(text[done:])

    def tokens(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and ends of both tokenizers' tokens over stretches with a space before each, and which stretches the second changed.

        A changed stretch counts as a single letter, so that the others stay in place.
        """
        second = self.second.encode(stretches, num_threads=1)
        changed = np.zeros(len(stretches), bool)
        whole = f" {' '.join(stretches)}"
        if b"".join([self.spelled[i] for ids in second for i in ids]) != whole.encode():
            spelled = (b"".join([self.spelled[i] for i in ids]) for ids in second)
            changed[:] = [x != f" {text}".encode() for x, text in zip(spelled, stretches, strict=True)]
            return *self.tokens(["a" if c else text for c, text in zip(changed, stretches, strict=True)])[:4], changed
        a = np.array(self._first_ids(whole), np.uint16)
        b = np.fromiter(chain.from_iterable(second), np.uint16)
        return a, np.cumsum(self.first_sizes[a]), b, np.cumsum(self.second_sizes[b]), changed


@lru_cache(maxsize=1)
def aligner(ranks_file: str, model_file: str) -> Aligner:
    return Aligner(ranks_file, model_file)


def _rows(doc_ids: list, texts: list[str], known: Aligner) -> pa.RecordBatch:
    """Aligned texts, of which none is empty."""
    cut = [SPACE.split(text) for text in texts]
    place: dict[str, int] = {}
    at = np.array([place.setdefault(s, len(place)) for parts in cut for s in parts])
    bounds = np.cumsum([0, *map(len, cut)])
    stretches = list(place)
    a, a_ends, b, b_ends, changed = known.tokens(stretches)
    found = Fragment.of(a, a_ends, b, b_ends)

    sizes = [2 if c else len(s.encode()) + 1 for c, s in zip(changed, stretches, strict=True)]
    last = np.searchsorted(a_ends[found.a_cuts - 1], np.cumsum(sizes)) + 1
    owner = np.repeat(np.arange(len(stretches)), np.diff(last, prepend=0))
    keys, times = found.links(owner)
    groups = found.texts(last)
    counts = [np.diff(np.append(0, cuts)[last], prepend=0) for cuts in (found.a_cuts, found.b_cuts)]
    linked = np.bincount(keys >> 32, times, len(stretches)).astype(np.int64)
    totals = np.add.reduceat(np.stack([*counts, np.diff(last, prepend=0), linked, changed], 1)[at], bounds[:-1])
    same = totals[:, 4] == 0
    digests = [
        hashlib.sha256("".join([groups[i] for i in at[i:j].tolist()])[:-1].encode()).hexdigest() if ok else ""
        for i, j, ok in zip(bounds[:-1].tolist(), bounds[1:].tolist(), same.tolist(), strict=True)
    ]
    # Stretches that a text repeats are counted before their pairs are listed.
    used, often = np.unique(np.repeat(np.arange(len(texts)), np.diff(bounds)) * len(stretches) + at, return_counts=True)
    text, stretch = used // len(stretches), used % len(stretches)
    text, stretch, often = (x[same[text]] for x in (text, stretch, often))
    many = np.bincount(keys >> 32, minlength=len(stretches))
    width = many[stretch]
    each = _ranges((np.cumsum(many) - many)[stretch], width)
    keys, times = _summed(np.repeat(text, width) << 32 | keys[each] & 0xFFFFFFFF, times[each] * np.repeat(often, width))
    return _aligned(doc_ids, totals * same[:, None], digests, np.searchsorted(keys, np.arange(len(texts) + 1) << 32), keys & 0xFFFFFFFF, times)


def _aligned(doc_ids: list, totals: np.ndarray, digests: list[str], offsets: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
    offsets = pa.array(offsets, pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, pa.array(x.astype(np.int32))) for x in (pairs, times)]
    columns = [pa.array(doc_ids, pa.int64()), *(pa.array(totals[:, i], pa.int64()) for i in range(4)), pa.array(digests, pa.string()), *lists]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in ALIGNED.split(", ")])


def _align_short(docs: DataFrame, files: tuple[str, str]) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*files)
        for batch in batches:
            doc_ids, texts = (c.to_pylist() for c in batch.columns)
            sizes = np.cumsum([len(t) for t in texts])
            start = 0
            while start < len(texts):
                done = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, done + BATCH, "right")))
                yield _rows(doc_ids[start:end], texts[start:end], known)
                start = end

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def _align_long(docs: DataFrame, files: tuple[str, str], size: int) -> DataFrame:
    """Texts aligned by ranges of ``size`` bytes in many tasks, whose fragments are put together in a tree."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Stretches that reach into a range go with it, so that all tokens that end there are found.
                parts = SPACE.split(text)
                ends = np.cumsum([len(p.encode()) + 1 for p in parts])
                for part, start in enumerate(range(0, int(ends[-1]), size)):
                    first = int(np.searchsorted(ends, start, "right"))
                    last = int(np.searchsorted(ends, start + size)) + 1
                    before = int(ends[first - 1]) if first else 0
                    columns = [[row], [doc_id], [part], [start - before], [" ".join(parts[first:last])]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    names, types = ["row", "doc_id", "part", "start", "text"], [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.string()]
    fields = [c.split()[0] for c in FRAGMENT.split(", ")]

    def packed(row: int, doc_id: int, part: int, found: Fragment, same: bool) -> list:
        return [row, doc_id, part, *(x.astype(t).tobytes() for x, t in zip(found, ("<u2", "<u2", "<i8", "<i8"), strict=True)), same]

    def unpacked(r: dict) -> Fragment:
        return Fragment(*(np.frombuffer(r[c], t) for c, t in (("a", "<u2"), ("b", "<u2"), ("a_cuts", "<i8"), ("b_cuts", "<i8"))))

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(*files)
        for batch in batches:
            for r in batch.to_pylist():
                a, a_ends, b, b_ends, changed = known.tokens(SPACE.split(r["text"]))
                here = [(e > r["start"]) & (e <= r["start"] + size) for e in (a_ends, b_ends)]
                part, same = Fragment.of(a[here[0]], a_ends[here[0]], b[here[1]], b_ends[here[1]]), not changed.any()
                row = packed(r["row"], r["doc_id"], r["part"], part, same)
                yield pa.RecordBatch.from_pylist([dict(zip(fields, row, strict=True))], schema)

    schema = pa.schema(zip(fields, [pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4, pa.bool_()], strict=True))

    def join(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: r["part"])
        found = unpacked(rows[0])
        for r in rows[1:]:
            found += unpacked(r)
        joined = packed(rows[0]["row"], rows[0]["doc_id"], rows[0]["part"] // TOGETHER, found, all(r["same"] for r in rows))
        return pa.Table.from_pylist([dict(zip(fields, joined, strict=True))], schema)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                found = unpacked(r)
                pairs, times = found.links(np.zeros(len(found.a_cuts), np.int64)) if r["same"] else (found.a[:0], found.a[:0])
                totals = np.array([[len(found.a), len(found.b), len(found.a_cuts), times.sum()]]) * r["same"]
                digest = hashlib.sha256(found.texts(np.array([len(found.a_cuts)]))[0][:-1].encode()).hexdigest() if r["same"] else ""
                yield _aligned([r["doc_id"]], totals, [digest], np.array([0, len(pairs)]), pairs, times)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    cuts = saved(rows.mapInArrow(cut, "row long, doc_id long, part int, start long, text string"), "text-ranges")
    parts = cuts.agg(F.max("part")).first()[0]
    found = cuts.repartition("row", "part").mapInArrow(fragments, FRAGMENT)
    while parts:
        found = found.groupBy("row", F.floor(F.col("part") / TOGETHER).alias("joined")).applyInArrow(join, FRAGMENT)
        parts //= TOGETHER
    return found.mapInArrow(finish, ALIGNED)


def align_documents(docs: DataFrame, ranks_file: str, model_file: str, size: int = RANGE, known_pairs: int = KNOWN_PAIRS) -> DataFrame:
    """Token groups and links of each (doc_id, text) row; other columns are passed over.

    The first tokenizer is a byte-level BPE given by its ranks, with up to
    65,536 ids, and reads a space before each text. The second is a SentencePiece
    model with up to 32,768 ids, no piece of which has a space after another
    character. Two tokens are linked if they share a group. A pair of ids counts
    as many rows as have it linked.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose pair counts
    most among all pairs of its first id), count_sum (over links) and a digest of
    the groups. NULL and empty texts, and those that the second tokenizer
    changes, have no tokens: zeros and an empty digest. Repeated rows count each.
    """
    files = ranks_file, model_file
    docs = docs.select("doc_id", "text")
    text = docs.where("text <> ''")
    long = text.where(F.octet_length("text") > size)
    found = _align_short(text.where(F.octet_length("text") <= size), files)
    if not long.isEmpty():
        found = found.union(_align_long(long, files, size))
    found = saved(found, "aligned").withColumn("row", F.monotonically_increasing_id())

    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    first = F.shiftright("pair", B_BITS)
    most = saved(counts, "pair-counts").withColumn("a", first)
    best = most.groupBy("a").agg(F.max("n").alias("most"))
    counts = saved(most.join(best, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "pairs")

    # Pairs that count at least so much are known to every task.
    least, held = 1, 0
    for n, many in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        held += many
        if held > known_pairs:
            least = n + 1
            break
    frequent = counts.where(F.col("n") >= least).toArrow().combine_chunks().sort_by("pair")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "n", "best")))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = (np.append(x, 0) for x in shared.value)
        for batch in batches:
            kept = [batch.column(c) for c in batch.schema.names if c not in ("pairs", "times")]
            lists = batch.column(batch.schema.get_field_index("pairs"))
            pairs, times = (batch.column(batch.schema.get_field_index(c)).flatten().to_numpy() for c in ("pairs", "times"))
            at = np.searchsorted(known[:-1], pairs)
            here = (known[at] == pairs) & (at < len(known) - 1)
            bounds = np.cumsum([0, *lists.value_lengths().to_numpy()])
            sums = [np.diff(np.cumsum(np.append(0, x * times * here))[bounds]) for x in (best[at], n[at])]
            rest = np.cumsum(np.append(0, ~here))[bounds]
            others = pa.StructArray.from_arrays([pa.array(pairs[~here]), pa.array(times[~here])], ["pair", "times"])
            columns = [*kept, *(pa.array(x.astype(np.int64)) for x in sums), pa.ListArray.from_arrays(pa.array(rest, pa.int32()), others)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in scored.split(", ")])

    scored = ALIGNED[: ALIGNED.index(", pairs")] + ", row long, n_best long, count_sum long, others array<struct<pair:int,times:int>>"
    result = found.mapInArrow(score, scored)
    if least > 1:
        result = saved(result, "scored")
        rare = result.select("row", F.inline("others")).join(counts.where(F.col("n") < least), "pair").groupBy("row")
        rare = rare.agg(F.sum(F.col("times") * F.col("n")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best"))
        result = result.join(rare, "row", "left").withColumn("n_best", F.col("n_best") + F.coalesce("more_best", F.lit(0)))
        result = result.withColumn("count_sum", F.col("count_sum") + F.coalesce("more", F.lit(0)))
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    zeros = [F.lit(0).cast("long").alias(c) for c in columns[1:-1]]
    return result.select(columns).union(docs.where("text is null or text = ''").select("doc_id", *zeros, F.lit("").alias("groups_sha256")))


def aligned_documents(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """Alignment of every document's tokens; the vocabularies default to those in TOKENIZER_DIR."""
    vocabularies = vocabularies or os.environ["TOKENIZER_DIR"]
    return align_documents(read_table(spark, folder, "documents"), f"{vocabularies}/byte_bpe_50k.tiktoken", f"{vocabularies}/piece_bpe_32k.model")
