"""Near-duplicate documents by SetSketch registers, verified on full shingle sets.

A document is the set of its runs of a few words. Each of its registers holds
the least hash value of the set under one hash function, on an exponentially
spaced, truncated scale; the registers of a union are the larger ones of both
sides. Documents that agree in all registers of a band fall into one bucket.

Buckets only say which documents might belong together. Documents that buckets
connect form a group, and each group is settled exactly: a joint likelihood
estimate from two documents' registers tells which pairs can be similar enough,
and these are compared on their full sets. Copies are one document until the
end. A group's first document is compared with all others, and after that only
those which this leaves unconnected, so a large group of copies takes time in
proportion to its size. A large group is first split bucket by bucket: only
documents whose registers allow a link stay together, which sets apart pages that
merely share a template. What is still large is dealt over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.tables import read_table, saved
from farebox.llm.words import mixed, word_ids

WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
# Registers grow by one when the least hash value falls by this factor.
BASE = 1.001
# Pairs are compared in full if their estimate is at most so many standard errors too low.
ERRORS = 5
# Shingles that one task of the comparison holds at once, about.
SHINGLES_PER_TASK = 1 << 20
# Buckets of more documents are not split; their documents stay in one group.
BUCKET = 1 << 12

_random = np.random.default_rng(8)
_SEEDS = _random.integers(1, 2**63, REGISTERS, dtype=np.uint64)
_FACTORS = _random.integers(1, 2**63, REGISTERS, dtype=np.uint64) | np.uint64(1)
_STEPS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, sorted shingle hashes of each row) for groups of rows.

    A text with fewer words than a shingle has one shingle of all its words;
    one without words has none.
    """
    for row, ids, bounds, _ in word_ids(column):
        hashed = np.zeros(max(0, len(ids) - words + 1), np.uint64)
        for i in range(words):
            hashed = (hashed + ids[i : i + len(hashed)]) * _STEPS[i % 3]
            hashed ^= hashed >> np.uint64(29)
        hashed = mixed(hashed)
        sets = []
        for a, b in zip(bounds, bounds[1:], strict=False):
            if b - a >= words:
                sets.append(np.unique(hashed[a : b - words + 1]))
            else:
                total = np.uint64(b - a)
                for x in ids[a:b].tolist():
                    total = np.uint64((int(total) * 0x9E3779B97F4A7C15 + x) % 2**64)
                sets.append(mixed(np.array([total] if b > a else [], np.uint64)))
        yield row, sets


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of register values for each set; sets must not be empty."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = np.empty((REGISTERS, len(sets)), np.uint64)
    for i in range(REGISTERS):
        least[i] = np.minimum.reduceat((joined ^ _SEEDS[i]) * _FACTORS[i], starts)
    scale = -np.log((least.T.astype(np.float64) + 1) / 2.0**64) / np.log(BASE)
    return scale.clip(0, 65535).astype(np.uint16)


def similarity(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a set to others by maximum likelihood, from registers and set sizes."""
    u, v = size / (size + sizes), sizes / (size + sizes)
    above, below = (one > many).sum(1), (one < many).sum(1)
    equal = REGISTERS - above - below
    a, b = u * u * (equal + below), v * v * (equal + above)
    root = np.sqrt((a - b) ** 2 + 4 * above * below * u * u * v * v)
    return (a + b - root) / (2 * REGISTERS * u * v)


def likely(one: np.ndarray, many: np.ndarray, size: int, sizes: np.ndarray, least: float) -> np.ndarray:
    """Which sets may have a similarity of ``least`` with one, by their registers and sizes."""
    error = ERRORS * np.sqrt(least * (1 - least) / REGISTERS)
    return (similarity(one, many, size, sizes) >= least - error) & (np.minimum(size, sizes) >= least * np.maximum(size, sizes) - 1e-9)


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``docs`` (with a ``text``) and for each row its set size, a digest of its set, registers and band keys."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in shingle_sets(batch.column("text"), words):
                filled = [s for s in sets if len(s)]
                sizes = np.array([len(s) for s in sets])
                values = np.zeros((len(sets), REGISTERS), np.uint16)
                digests = np.zeros((len(sets), 2), np.int64)
                if filled:
                    values[sizes > 0] = registers(filled)
                    digests[sizes > 0] = [(int(s.sum()) - 2**63, int(mixed(s ^ _SEEDS[0]).sum()) - 2**63) for s in filled]
                keys = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for i in range(ROWS):
                    keys = mixed(keys * _STEPS[0] + values[:, i::ROWS].astype(np.uint64))
                part = batch.slice(row, len(sets))
                added = [
                    pa.array(sizes),
                    pa.array([d.tobytes() for d in digests], pa.binary()),
                    pa.array([v.tobytes() for v in values], pa.binary()),
                    pa.array(list(keys.view(np.int64)), pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, *ADDED])

    schema = T.StructType(list(docs.schema.fields)).add(ADDED[0], "long").add(ADDED[1], "binary").add(ADDED[2], "binary")
    return docs.mapInArrow(sketch, schema.add(ADDED[3], T.ArrayType(T.LongType())))


ADDED = ("__size", "__digest", "__registers", "__bands")


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for (a, b) edges: the least node that each node is connected with.

    Every round first ties each node's larger neighbours, then its smaller
    ones, to the least of its neighbourhood, until all groups are stars.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = saved(edges.distinct(), "edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        wide = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a")
        edges = near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least).distinct()
        edges = saved(edges, "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())


def likely_heads(values: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """For each set the first one that a chain of likely links leads to."""
    head, left = np.zeros(len(sizes), np.int64), np.arange(len(sizes))
    while len(left):
        first, reached, left = left[0], [left[0]], left[1:]
        while reached:
            i = reached.pop()
            head[i] = first
            if len(left):
                near = likely(values[i], values[left], sizes[i], sizes[left], least)
                reached.extend(left[near])
                left = left[~near]
    return head


def split_groups(nodes: DataFrame, least: float) -> DataFrame:
    """(node, root) of the documents (node, __size, __registers, __bands) that likely links within buckets connect.

    Documents without such a link are left out. Each bucket is looked at by
    itself, and only registers are sent there.
    """

    def edges(bucket: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, node, sizes = (bucket[c].to_numpy() for c in ("key", "node", "__size"))
        values = np.frombuffer(b"".join(bucket["__registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        cuts = [0, *np.flatnonzero(np.diff(keys)) + 1, len(keys)]
        heads = [a + likely_heads(values[a:b], sizes[a:b], least) for a, b in zip(cuts, cuts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(node[np.concatenate(heads)])], ["a", "b"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                rows = pa.Table.from_batches([batch])
                rows = rows if held is None else pa.concat_tables([held, rows])
                keys = rows["key"].to_numpy()
                last = int(np.searchsorted(keys, keys[-1]))
                if last:
                    yield from edges(rows.slice(0, last))
                held = rows.slice(last)
        if held is not None:
            yield from edges(held)

    banded = nodes.select("node", F.explode("__bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    dealt = saved(banded.join(buckets, "key"), "buckets")
    small = dealt.where(F.col("n") <= BUCKET).select("key", "node").join(nodes.select("node", "__size", "__registers"), "node")
    found = small.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")
    return connected(found.union(dealt.where(F.col("n") > BUCKET).select("node", "hub")))


class Group:
    """Documents that might belong together, and which of them turn out to be linked."""

    def __init__(self, nodes: np.ndarray, sets: list[np.ndarray], values: np.ndarray, least: float):
        self.nodes, self.values, self.least = nodes, values, least
        self.sizes = np.array([len(s) for s in sets])
        self.starts = np.cumsum([0, *self.sizes])
        known, self.shingles = np.unique(np.concatenate(sets), return_inverse=True)
        self.marked = np.zeros(len(known), bool)
        self.parent = np.arange(len(nodes))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def compare(self, i: int) -> None:
        """Find all links of document ``i``."""
        size, sizes = self.sizes[i], self.sizes
        others = np.flatnonzero(likely(self.values[i], self.values, size, sizes, self.least))
        others = others[others != i]
        if not len(others):
            return
        own = self.shingles[self.starts[i] : self.starts[i + 1]]
        self.marked[own] = True
        if len(others) * 4 > len(sizes):
            common = np.add.reduceat(self.marked[self.shingles], self.starts[:-1], dtype=np.int64)[others]
        else:
            common = np.array([self.marked[self.shingles[self.starts[j] : self.starts[j + 1]]].sum() for j in others])
        self.marked[own] = False
        either = size + sizes[others] - common
        # In whole hundredths, so that a similarity of exactly the limit counts.
        for j in others[100 * common >= round(100 * self.least) * either]:
            a, b = self.root(i), self.root(j)
            self.parent[max(a, b)] = min(a, b)

    def settle(self, asked: np.ndarray) -> np.ndarray:
        """The first linked node of each; ``asked`` are compared, or where there are none, all that need it."""
        for i in np.flatnonzero(asked) if asked.any() else range(len(self.nodes)):
            # Links among documents that are connected with the first one tell nothing new.
            if asked.any() or i == 0 or self.root(i) != self.root(0):
                self.compare(i)
        return self.nodes[[self.root(i) for i in range(len(self.nodes))]]


def _linked(rows: DataFrame, words: int, least: float) -> DataFrame:
    """(a, b): each node and the first it is linked with, among rows of one task and group."""

    def link(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("group", "ascending"), ("node", "ascending")])
        text = table["text"].combine_chunks()
        sets = [s for _, part in shingle_sets(text.chunk(0) if isinstance(text, pa.ChunkedArray) else text, words) for s in part]
        values = np.frombuffer(b"".join(table["__registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        nodes, asked, groups = (table[c].to_numpy() for c in ("node", "asked", "group"))
        cuts = [0, *np.flatnonzero(np.diff(groups)) + 1, len(groups)]
        first = [Group(nodes[a:b], sets[a:b], values[a:b], least).settle(asked[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table({"a": nodes, "b": np.concatenate(first)})

    columns = rows.select("task", "group", "node", "asked", "text", "__registers")
    return columns.groupBy("task").applyInArrow(link, "a long, b long")


def group_documents(docs: DataFrame, words: int = WORDS, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``docs`` (doc_id, text and others) with n_shingles, component_id and kept.

    Two documents are linked if their shingle sets have a Jaccard similarity of
    ``least`` (in whole hundredths) or more. component_id is the least doc_id
    that links lead to, and ``kept`` marks one row of each component. Texts
    without words, NULL or not, are linked with nothing. Other columns stay, but
    for ones with the names of the new ones.
    """
    new = ["n_shingles", "component_id", "kept"]
    found, own = _grouped(docs, words, least)
    return found.select(*(column for c, column in own.items() if c not in new), *new)


def _grouped(docs: DataFrame, words: int, least: float) -> tuple[DataFrame, dict[str, Column]]:
    """What :func:`group_documents` finds about each row, and the row's own columns, which have neutral names till the end."""
    names = {c: c if c in ("doc_id", "text") else f"__own_{i}" for i, c in enumerate(docs.columns)}
    docs = docs.select(*(F.col(c).alias(name) for c, name in names.items()))
    sketched = saved(sketch_documents(docs, words).withColumn("__row", F.monotonically_increasing_id()), "sketches")
    full = sketched.where("__size > 0")
    first = full.groupBy("__digest", "__size").agg(F.min("__row").alias("node"))
    nodes = full.join(first.select("node"), full["__row"] == F.col("node"), "left_semi")

    banded = nodes.select(F.col("__row").alias("node"), F.explode("__bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = saved(connected(banded.join(buckets, "band").select(F.col("node").alias("a"), F.col("hub").alias("b"))), "groups")

    nodes = nodes.withColumnRenamed("__row", "node")
    volume = _volumes(groups, nodes)
    large = volume.where(F.col("volume") > SHINGLES_PER_TASK)
    if not large.isEmpty():
        inside = nodes.join(groups.join(large, "root", "left_semi"), "node", "left_semi")
        groups = saved(groups.join(large, "root", "left_anti").select("node", "root").union(split_groups(inside, least)), "groups")
        volume = _volumes(groups, nodes)

    members = groups.join(nodes, "node").select("node", "root", "__size", "__registers", "text")
    tasks = int((volume.agg(F.sum("volume")).first()[0] or 0) // SHINGLES_PER_TASK + 1)
    parts = F.ceil(F.col("volume") / SHINGLES_PER_TASK)
    dealt = members.join(volume.withColumn("parts", parts), "root")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    task = F.when(F.col("parts") > 1, F.xxhash64("root", part)).otherwise(F.pmod(F.xxhash64("root"), F.lit(tasks)))
    dealt = dealt.select("root", "parts", "node", "text", "__registers", task.alias("task"), F.col("root").alias("group"), F.lit(False).alias("asked"))
    large = not volume.where(F.col("volume") > SHINGLES_PER_TASK).isEmpty()
    dealt = saved(dealt, "members") if large else dealt
    links = saved(_linked(dealt, words, least), "links")
    if large:
        links = _link_parts(dealt.where("parts > 1"), links, words, least)

    named = full.select("__row", "__digest", "__size").join(first, ["__digest", "__size"]).select("__row", "node")
    linked = named.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select("__row", F.coalesce("b", "node").alias("root"))
    owned = sketched.join(linked, "__row", "left").withColumn("root", F.coalesce("root", "__row"))
    heads = owned.groupBy("root").agg(F.min(F.struct("doc_id", "__row")).alias("head"))
    return owned.join(heads, "root").select(
        *names.values(),
        F.col("__size").alias("n_shingles"),
        F.col("head.doc_id").alias("component_id"),
        (F.col("__row") == F.col("head.__row")).alias("kept"),
    ), {c: F.col(name).alias(c) for c, name in names.items()}


def _volumes(groups: DataFrame, nodes: DataFrame) -> DataFrame:
    """(root, volume): how many shingles the documents of each group have."""
    return saved(groups.join(nodes.select("node", "__size"), "node").groupBy("root").agg(F.sum("__size").alias("volume")), "volumes")


def _link_parts(dealt: DataFrame, links: DataFrame, words: int, least: float) -> DataFrame:
    """``links`` with those between the parts of large groups.

    First one document of each component found so far is compared with all
    parts, which joins the large components. Then all documents outside their
    group's largest component are, and no link can be left.
    """
    for heads_only in (True, False):
        named = dealt.join(links.select(F.col("a").alias("node"), F.col("b").alias("found")), "node")
        sizes = named.groupBy("root", "found").count()
        main = sizes.groupBy("root").agg(F.max(F.struct("count", "found"))["found"].alias("main"))
        asking = named.where("node = found") if heads_only else named.join(main, "root").where("found <> main")
        everywhere = asking.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        asking = everywhere.withColumn("task", F.xxhash64("root", "part")).withColumn("asked", F.lit(True))
        columns = ["task", "group", "node", "asked", "text", "__registers"]
        there = asking.select("task").distinct()
        rows = asking.select(columns).union(dealt.join(there, "task", "left_semi").select(columns))
        found = saved(_linked(rows, words, least), "links")
        joined = connected(links.select("a", "b").union(found)).select(F.col("node").alias("a"), F.col("root").alias("b"))
        alone = links.join(joined, "a", "left_anti")
        links = saved(joined.union(alone.select("a", "b")), "links")
    return links


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, with its own columns."""
    found, own = _grouped(docs, WORDS, LEAST_SIMILARITY)
    return found.where("kept").select(*own.values())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every document, linked by at least 85% of common three-word shingles."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = group_documents(docs, words=3, least=0.85)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
