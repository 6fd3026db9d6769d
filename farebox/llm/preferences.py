"""Formatting pairs of conversations for preference training.

A chosen and a rejected conversation usually begin alike. Their longest common
run of turns becomes the prompt, rendered once; what follows on either side
becomes a completion, with the places of the assistant's words, which are the
only ones to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.tables import let

ROLE = "<|{}|>\n"
CLOSE = "<|end|>\n"
LEARNED = "assistant"


def _header(turn: Column) -> Column:
    before, after = ROLE.split("{}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def render(turns: Column) -> Column:
    """Turns as one text: each with its role in front and an end mark behind."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), t["text"], F.lit(CLOSE))), "")


def learned_spans(turns: Column) -> Column:
    """(start, end) in the rendered text of what the assistant says, end marks included."""
    spans = F.array().cast("array<struct<start:int,end:int>>")

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(_header(turn))
        end = start + F.length(turn["text"]) + len(CLOSE)
        span = F.struct(start.alias("start"), end.alias("end"))
        longer = F.concat(state["spans"], F.array(span))
        return F.struct(end.alias("at"), F.when(turn["role"] == LEARNED, longer).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), spans.alias("spans")), step, lambda s: s["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per pair from rows of (pair_id, chosen, turn, role, text).

    ``chosen`` tells the two sides apart. Returns pair_id, common_turns,
    prompt, and for each side its completion and learned spans. A NULL role or
    text is an empty one; turns with equal numbers go by role and text; exact
    repeats of a turn count once. A side that is missing or ends where the
    other goes on has an empty completion, and two equal sides have two.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda chosen: F.array_sort(F.collect_set(F.when(F.col("chosen") == chosen, said)))
    pairs = turns.groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
    plain = lambda turn: F.struct(turn["role"], turn["text"])
    shorter = F.least(F.size("a"), F.size("b"))
    places = F.sequence(F.lit(0), shorter)
    differ = F.filter(places, lambda i: (i == shorter) | (plain(F.get("a", i)) != plain(F.get("b", i))))
    pairs = pairs.withColumn("common_turns", F.get(differ, F.lit(0)))
    rest = lambda name: F.slice(name, F.col("common_turns") + 1, F.size(name))
    return pairs.select(
        "pair_id",
        "common_turns",
        render(F.slice("a", F.lit(1), F.col("common_turns"))).alias("prompt"),
        let(rest("a"), lambda t: F.struct(render(t).alias("text"), learned_spans(t).alias("learned"))).alias("chosen"),
        let(rest("b"), lambda t: F.struct(render(t).alias("text"), learned_spans(t).alias("learned"))).alias("rejected"),
    )
