"""Mixing sources to target weights by pivotal dependent rounding.

A source whose target is 1.4 times its size needs 1.4 copies of each document:
one copy of all and a second one with probability 0.4. Rounding each document
on its own would miss the target by chance. Pivotal rounding meets it: two
documents at a time move probability mass, counted in words, from one to the
other in a random direction until one of them is taken or left for certain, so
every document keeps its expected number of copies while the words taken stay
constant. Only the last document of a source is rounded alone, to the nearer
number of copies, so a source misses its target by half a document at most.

The pairing runs as a reduction tree. Documents of a source are dealt into
small blocks; each block settles all its documents but one, and the remaining
ones are dealt into blocks again. A hot source only means more blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.tables import WORD, read_table, same, saved

BLOCK = 64
MOST_COPIES = 3
WEIGHTS = (5, 2, 1)
SETTLED = 1e-9


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source its size in words and its target.

    Sources in code point order, NULL last, take ``weights`` in turn and share
    the total by them. A target stops at ``most`` times its source's size; the
    excess is shared by weight among the others until none is above. As
    sources reach that limit in the order of size by weight, running sums over
    this order find the ones that stop.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    limit = F.col("source_size") * most
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = weighed.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
        / F.sum("weight").over(onwards),
    )
    free = F.col("level") * F.col("weight") <= limit
    # All sources from the first free one on share that one's level.
    common = F.min(F.when(free, F.struct(F.col("source_size") / F.col("weight"), F.col("level")))).over(everything)
    shared = level.withColumn("common", common["level"])
    target = F.least(limit.cast("double"), F.coalesce(F.col("common") * F.col("weight"), limit.cast("double")))
    return shared.select("source", "source_size", "n_rows", target.alias("target"))


def _unit_random(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _pair(state: Column, unit: Column) -> Column:
    """Settle one of two documents and keep the other open."""
    held = state["open"]
    held_mass, held_room = held["share"] * held["size"], (1 - held["share"]) * held["size"]
    unit_mass, unit_room = unit["share"] * unit["size"], (1 - unit["share"]) * unit["size"]
    to_held, to_unit = F.least(held_room, unit_mass), F.least(held_mass, unit_room)
    moved = F.when(unit["draw"] * (to_held + to_unit) < to_unit, to_held).otherwise(-to_unit)

    def changed(one: Column, mass: Column) -> Column:
        share = one["share"] + mass / one["size"]
        snapped = F.when(share < SETTLED, 0.0).when(share > 1 - SETTLED, 1.0).otherwise(share)
        return F.struct(one["draw"].alias("draw"), one["unit"].alias("unit"), one["size"].alias("size"), snapped.alias("share"))

    def settle(pair: Column) -> Column:
        first_done = pair["a"]["share"].isin(0.0, 1.0)
        return F.struct(
            F.when(first_done, pair["b"]).otherwise(pair["a"]).alias("open"),
            F.concat(state["done"], F.array(F.when(first_done, pair["a"]).otherwise(pair["b"]))).alias("done"),
        )

    both = F.struct(changed(held, moved).alias("a"), changed(unit, -moved).alias("b"))
    return F.transform(F.array(both), settle)[0]


def round_shares(units: DataFrame, most_units: int, seed: int = 0, block: int = BLOCK) -> DataFrame:
    """Round ``share`` of every (source, unit, size, share) to 0 or 1.

    Within a source the sum of size times share stays the same, but for one
    unit. ``most_units`` is the number of units of the largest source.
    Returns (source, unit, taken).
    """
    settled = []
    level = 0
    while True:
        blocks = -(-most_units // block)
        dealt = units.select(
            "source",
            F.pmod(F.xxhash64("unit", F.lit(seed), F.lit(level)), F.lit(blocks)).alias("block"),
            F.struct(
                _unit_random(F.col("unit"), F.lit(seed), F.lit(level), F.lit("draw")).alias("draw"),
                "unit",
                F.col("size").cast("double").alias("size"),
                F.col("share").cast("double").alias("share"),
            ).alias("one"),
        )
        listed = dealt.groupBy("source", "block").agg(F.sort_array(F.collect_list("one")).alias("units"))
        empty = F.slice("units", 1, 0)
        start = F.struct(F.element_at("units", 1).alias("open"), empty.alias("done"))
        rest = F.slice("units", F.lit(2), F.size("units"))
        folded = saved(listed.select("source", F.aggregate(rest, start, _pair).alias("state")), "mix-level")
        settled.append(folded.select("source", F.explode("state.done").alias("one")))
        units = folded.select("source", "state.open.unit", "state.open.size", "state.open.share")
        if blocks == 1:
            break
        most_units, level = blocks, level + 1
    last = units.select("source", "unit", (F.col("share") >= 0.5).cast("int").alias("taken"))
    for done in settled:
        last = last.unionByName(done.select("source", "one.unit", F.col("one.share").cast("int").alias("taken")))
    return last


def copies_per_document(sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Copies of each document that the mix takes, for (doc_id, source, size) rows.

    Adds source_size, target and copies. Rows that share doc_id and source are
    one unit and get equal copies. Documents without words carry no mass and
    are rounded alone; a NULL source is a source; an empty table gives none.
    """
    sizes = saved(sizes, "mix-sizes")
    targets = source_targets(sizes)
    most = sizes.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    unit = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("unit")
    rated = sizes.withColumn("unit", unit).join(targets, same(sizes, targets, ["source"])).drop(targets["source"])
    whole = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    rated = rated.withColumn("rate", whole).withColumn("whole", F.floor(F.col("rate") + SETTLED))
    rated = rated.withColumn("share", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))
    open_units = (
        rated.where((F.col("share") > SETTLED) & (F.col("size") > 0))
        .groupBy("source", "unit")
        .agg(F.sum("size").alias("size"), F.first("share").alias("share"))
    )
    rounded = round_shares(open_units, most, seed)
    alone = (_unit_random(F.col("unit"), F.lit(seed), F.lit("alone")) < F.col("share")).cast("int")
    joined = rated.join(rounded, same(rated, rounded, ["source", "unit"]), "left").drop(rounded["source"], rounded["unit"])
    extra = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(alone)
    return joined.select("doc_id", rated["source"], "size", "source_size", "target", (F.col("whole") + extra).alias("copies"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents in the mix, each as often as it is taken, with their own columns."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = copies_per_document(sizes, seed).groupBy("doc_id", "source").agg(F.max("copies").alias("copies"))
    joined = docs.join(copies, same(docs, copies, ["doc_id", "source"]))
    times = F.explode(F.array_repeat(F.lit(0), copies["copies"].cast("int")))
    return joined.select(*(docs[c] for c in docs.columns), times.alias("__copy")).drop("__copy")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of each document of the ``documents`` table."""
    docs = read_table(spark, folder, "documents")
    mixed = copies_per_document(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"
    )
