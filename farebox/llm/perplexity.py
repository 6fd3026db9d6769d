"""Scoring texts by a class-based bigram model with Brown clustering.

Words fall into classes, and a text's probability is that of its sequence of
classes times that of each word within its class. Words are assigned to classes
by exchange: each pass over the corpus counts the classes on both sides of every
word, and the word moves to the class that makes the corpus most likely. The
first passes move the most frequent words only, the later ones every word of the
corpus. Unseen words have classes of their own, by their last byte; words seen
once stand in for them when it is counted which classes follow each other.

Counts and classes of all words are kept in one table. The most frequent word of
each slot of a fixed number of slots is sent to every task, and so are frequent
words that lost their slot to another; only the remaining, rare words of a text
meet the table in a join, so no key of the join is hot.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.languages import remainder
from farebox.llm.tables import PassingTables, read_table, saved
from farebox.llm.words import word_ids

SLOT_BITS = 20
# The neighbours of so many words are counted in arrays; those of all other words are shuffled.
FREQUENT = 8192
CLASSES = 32
ENDINGS = 16
END_CLASS = CLASSES + ENDINGS
ALL = END_CLASS + 1
# Passes that move the frequent words, and then all words.
PASSES = 3
FULL_PASSES = 2
BLOCKS = 32
# Sums of so many tasks are added first, then those of all.
TASKS = 64
# A token is its class; for a word seen once, the class it has when unseen comes on top, from this bit on.
ONCE_BIT = 6
CLASS_BITS = (1 << ONCE_BIT) - 1
ADDED = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "logs", "ways", "rare", "sequence", "learned", "more", "rest")
# Coded texts are worked on together up to so many bytes; a longer one is taken alone.
PART = 1 << 20
# Words are counted together until so many different ones are held.
HELD = 1 << 19


def tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word numbers whose last bits are the class by last byte; see :func:`word_ids`."""
    for row, ids, bounds, last in word_ids(column):
        yield row, (ids & ~np.uint64(ENDINGS - 1)) | (last % ENDINGS).astype(np.uint64), bounds


def _sums(ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(ids)
    ids, counts = ids[order], counts[order]
    first = np.flatnonzero(np.diff(ids, prepend=~ids[:1]))
    return ids[first], np.add.reduceat(counts, first) if len(first) else counts


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> tuple[np.ndarray, np.ndarray]:
        return _sums(np.concatenate([i for i, _ in held]), np.concatenate([n for _, n in held]))

    def rows(ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(counts)], ["word", "n"])

    for batch in batches:
        for _, ids, _ in tokens(batch.column(0)):
            held.append(np.unique(ids, return_counts=True))
        if sum(len(i) for i, _ in held) > 4 * HELD:
            held = [merged()]
            if len(held[0][0]) > 2 * HELD:
                yield rows(*held.pop())
    if held:
        yield rows(*merged())


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) for every different word of a column of texts."""
    return texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def unseen_class(ids: np.ndarray) -> np.ndarray:
    """The classes that words have as long as nothing is known about them."""
    return CLASSES + (ids & np.uint64(ENDINGS - 1)).astype(np.int64)


@dataclass
class Lexicon:
    """What every task knows: per slot its most frequent word, its count and its class.

    Frequent words that lost their slot follow after the last slot, in order.
    """

    word: np.ndarray
    count: np.ndarray
    place: np.ndarray  # row of a frequent word in the counts of neighbours, else -1
    group: np.ndarray  # class of the slot's word
    order: np.ndarray  # slots by falling count of their words

    def classes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slot, whether the slot holds the word, and class of each word."""
        slots = (ids >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        own = self.word[slots] == ids
        more = self.word[1 << SLOT_BITS :]
        if len(more):
            missed = np.flatnonzero(~own)
            at = np.searchsorted(more, ids[missed]).clip(max=len(more) - 1)
            met = more[at] == ids[missed]
            slots[missed[met]] = (1 << SLOT_BITS) + at[met]
            own[missed[met]] = True
        return slots, own, np.where(own, self.group[slots], unseen_class(ids))

    def words(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """For some texts at a time: first row, numbers of the words, slots, whether these hold the words, classes and bounds.

        Texts come as ``text``, or as :func:`looked_up` leaves them.
        """
        if "text" in batch.schema.names:
            for row, ids, bounds in tokens(batch.column(batch.schema.get_field_index("text"))):
                yield row, ids, *self.classes(ids), bounds
            return
        for row, part in in_parts(batch, "ranks"):
            ranks, bounds = numbers(part.column(part.schema.get_field_index("ranks")), np.int32)
            own, slots = ranks >= 0, self.order[ranks]
            ids, group = self.word[slots], self.group[slots]
            others = np.flatnonzero(~own)
            ids[others] = part.column(part.schema.get_field_index("rare")).flatten().flatten()[1].to_numpy().view(np.uint64)
            group[others] = unseen_class(ids[others])
            if "learned" in part.schema.names:
                learned = part.column(part.schema.get_field_index("learned"))
                at, classes = (x.to_numpy() for x in learned.flatten().flatten())
                group[np.repeat(bounds[:-1], learned.value_lengths().to_numpy()) + at] = classes & CLASS_BITS
            yield row, ids, slots, own, group, bounds


def numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All numbers in a column of binary values, and the bounds of each row's."""
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1] // np.dtype(kind).itemsize
    return np.frombuffer(data or b"", kind)[bounds[0] : bounds[-1]], (bounds - bounds[0]).astype(np.int64)


def packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A column of binary values with the numbers between the bounds; reverses :func:`numbers`."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def with_ends(group: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The class of every token, with one end after each text, and where the words are among them."""
    at = np.arange(len(group)) + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    token = np.full(len(group) + len(bounds) - 1, END_CLASS)
    token[at] = group
    return token, at


def rare_words(ids: np.ndarray, own: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each text the places and numbers of the words that the lexicon lacks."""
    at = np.arange(len(ids)) - np.repeat(bounds[:-1], np.diff(bounds))
    words = pa.StructArray.from_arrays([pa.array(at[~own].astype(np.int32)), pa.array(ids[~own].view(np.int64))], ["at", "word"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(~own)])[bounds], pa.int32()), words)


def looked_up(texts: DataFrame, lexicon: Lexicon, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The texts with their words looked up once for all passes.

    ``ranks`` has four bytes for each word: its rank by count, or -1 if the
    lexicon lacks it; ``rare`` has the places and numbers of those words.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        ranks = np.empty(len(known.order), np.int32)
        ranks[known.order] = np.arange(len(ranks))
        for batch in batches:
            for _, ids, slots, own, _, bounds in known.words(batch):
                columns = [packed(np.where(own, ranks[slots], np.int32(-1)), bounds), rare_words(ids, own, bounds)]
                yield pa.RecordBatch.from_arrays(columns, ["ranks", "rare"])

    found = texts.select("text").mapInArrow(look_up, "ranks binary, rare array<struct<at:int,word:long>>")
    found = save(found.withColumn("__row", F.monotonically_increasing_id()), "looked-up")
    shared.destroy()
    return found


def frequent_words(counts: DataFrame) -> Lexicon:
    """The most frequent word of each slot and all frequent ones without; their number is bounded by the slots."""
    counts = saved(counts, "word-counts")
    slot = F.shiftrightunsigned("word", 64 - SLOT_BITS)
    best = counts.groupBy(slot.alias("slot")).agg(F.max(F.struct("n", "word")).alias("best"))
    found = best.select("slot", "best.*").toArrow()
    slots, n = found["slot"].to_numpy(), found["n"].to_numpy()
    ids = found["word"].to_numpy().view(np.uint64)
    # Fewer than FREQUENT slots hold a word above this count, so few other words are above it.
    least = int(np.sort(n)[-FREQUENT:][0]) if len(n) else 0
    others = counts.where(F.col("n") > least).toArrow()
    other_ids, other_n = others["word"].to_numpy().view(np.uint64), others["n"].to_numpy()
    lost = np.flatnonzero(~np.isin(other_ids, ids))
    lost = lost[np.argsort(other_ids[lost])]
    slots = np.concatenate([slots, (1 << SLOT_BITS) + np.arange(len(lost))])
    ids, n = np.concatenate([ids, other_ids[lost]]), np.concatenate([n, other_n[lost]])

    size = (1 << SLOT_BITS) + len(lost)
    word, count = np.zeros(size, np.uint64), np.zeros(size, np.int64)
    place, group = np.full(size, -1, np.int32), np.zeros(size, np.int64)
    word[slots], count[slots] = ids, n
    group[slots] = unseen_class(ids)
    top = np.lexsort((ids, -n))[:FREQUENT]
    place[slots[top]] = np.arange(len(top))
    group[slots[top]] = np.arange(len(top)) % CLASSES
    return Lexicon(word, count, place, group, np.argsort(-count, kind="stable").astype(np.int32))


def words_between(batch: pa.RecordBatch, known: Lexicon) -> Iterator[tuple[np.ndarray, ...]]:
    """For some texts at a time: every word, its place among the frequent ones, the steps of all tokens, and the classes before and after each word."""
    for _, ids, slots, own, group, bounds in known.words(batch):
        token, at = with_ends(group, bounds)
        yield ids, np.where(own, known.place[slots], -1), steps_taken(token), np.concatenate([[END_CLASS], token])[at], token[at + 1]


def neighbour_counts(texts: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """Counts of class pairs, and of the classes before and after each frequent word.

    Every task adds up its own texts; the sums are then added by blocks of
    words, first for some tasks at a time. The result's size depends on the numbers of words and classes only.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    cells = FREQUENT * ALL

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        pairs, near = np.zeros(ALL * ALL, np.int64), np.zeros((2, cells), np.int64)
        for batch in batches:
            for _, place, steps, before, after in words_between(batch, known):
                pairs += np.bincount(steps, minlength=ALL * ALL)
                here = place >= 0
                row = place[here].astype(np.int64) * ALL
                near[0] += np.bincount(row + before[here], minlength=cells)
                near[1] += np.bincount(row + after[here], minlength=cells)
        parts = [pairs.tobytes(), *(np.ascontiguousarray(x).tobytes() for x in np.split(near.reshape(2, BLOCKS, -1), BLOCKS, axis=1))]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["block", "sums"])

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, total = None, 0
        for part in parts:
            for block, sums in zip(part["block"], part["sums"], strict=True):
                total = total + np.frombuffer(sums, np.int64)
        yield pd.DataFrame({"block": [block], "sums": [total.tobytes()]})

    add.__annotations__ = {"parts": Iterator[pd.DataFrame], "return": Iterator[pd.DataFrame]}
    summed = texts.mapInArrow(count, "block int, sums binary").withColumn("some", F.floor(F.spark_partition_id() / TASKS))
    for keys in (["block", "some"], ["block"]):
        summed = summed.groupBy(keys).applyInPandas(add, "block int, sums binary")
    found = {r["block"]: np.frombuffer(r["sums"], np.int64) for r in summed.collect()}
    shared.destroy()
    pairs = found.pop(0, np.zeros(ALL * ALL, np.int64)).reshape(ALL, ALL)
    near = [found[b].reshape(2, -1, ALL) for b in sorted(found)]
    return pairs, np.concatenate(near, axis=1) if near else np.zeros((2, FREQUENT, ALL), np.int64)


def _gains(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each class before a word, and each after it, adds to the log probability of the word's possible classes."""
    joint = np.log(pairs + 0.1)
    total = np.log(pairs.sum(0) + 0.1 * ALL)[:CLASSES]
    return joint[:, :CLASSES] - total, joint[:CLASSES].T - total


def exchange(lexicon: Lexicon, pairs: np.ndarray, near: np.ndarray, turn: int) -> Lexicon:
    """Move each frequent word to its most likely class, given where the others stand.

    Words move in two alternating halves, so that words that share their
    neighbours don't swap classes back and forth.
    """
    before, after = _gains(pairs)
    gain = near[0] @ before + near[1] @ after
    slots = np.flatnonzero(lexicon.place >= 0)
    moving = slots[(lexicon.place[slots] + turn) % 2 == 0] if turn else slots
    group = lexicon.group.copy()
    group[moving] = gain[lexicon.place[moving]].argmax(1)
    return replace(lexicon, group=group)


def learn_classes(texts: DataFrame, lexicon: Lexicon, passes: int = PASSES) -> Lexicon:
    """The lexicon after ``passes`` rounds of exchange of the frequent words over the texts."""
    for turn in range(passes):
        lexicon = exchange(lexicon, *neighbour_counts(texts, lexicon), turn)
    return lexicon


def learn_all_classes(texts: DataFrame, lexicon: Lexicon, passes: int = FULL_PASSES) -> tuple[Lexicon, DataFrame, np.ndarray]:
    """The lexicon, the table of the other words and the number of different words by class after ``passes`` exchanges of all words.

    The texts come as :func:`looked_up` leaves them.
    """
    for turn in range(passes):
        with PassingTables(texts.sparkSession) as tables:
            known = texts
            if turn:
                known = tables.saved(with_learned(texts, rest).select("ranks", "rare", "learned"), "known-classes")
            pairs, near = neighbour_counts(known, lexicon)
            rest = remaining_words(known, lexicon, pairs)
        lexicon, kinds = settle(exchange(lexicon, pairs, near, turn + 1), rest)
    return lexicon, rest, kinds


def remaining_words(texts: DataFrame, lexicon: Lexicon, pairs: np.ndarray) -> DataFrame:
    """(word, n, group, held) of every word that is not among the frequent ones, with its most likely class.

    ``held`` tells whether the lexicon has the word. Every task brings the
    neighbours of each of its words together before they are dealt out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(lexicon)
    before_gain, after_gain = _gains(pairs)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            words, nears = [np.zeros(0, np.uint64)], [np.zeros(0, np.int16)]
            for ids, place, _, before, after in words_between(batch, known):
                here = place < 0
                words.append(ids[here])
                nears.append((before[here] * ALL + after[here]).astype(np.int16))
            word, near = np.concatenate(words), np.concatenate(nears)
            order = np.argsort(word)
            word = word[order]
            first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
            columns = [pa.array(word[first].view(np.int64)), packed(near[order], np.append(first, len(word)))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "near"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lists, word = batch.column("near"), batch.column("word")
            near, bounds = numbers(lists.flatten(), np.int16)
            bounds = bounds[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
            row = np.repeat(np.arange(len(lists)) * ALL, np.diff(bounds))
            cells = len(lists) * ALL
            before = np.bincount(row + near // ALL, minlength=cells).reshape(-1, ALL)
            after = np.bincount(row + near % ALL, minlength=cells).reshape(-1, ALL)
            group = (before @ before_gain + after @ after_gain).argmax(1)
            ids = word.to_numpy().view(np.uint64)
            held = known.classes(ids)[1]
            columns = [word, pa.array(before.sum(1)), pa.array(group.astype(np.int32)), pa.array(held)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "group", "held"])

    seen = texts.mapInArrow(neighbours, "word long, near binary").repartition("word")
    lists = seen.groupBy("word").agg(F.collect_list("near").alias("near"))
    rest = saved(lists.mapInArrow(choose, "word long, n long, group int, held boolean"), "remaining-words")
    shared.destroy()
    return rest


def settle(lexicon: Lexicon, rest: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """The lexicon with the classes of all its words, and the number of different words by class."""
    found = rest.where("held").select("word", "group").toArrow()
    group = lexicon.group.copy()
    group[lexicon.classes(found["word"].to_numpy().view(np.uint64))[0]] = found["group"].to_numpy()
    kinds = np.bincount(group[lexicon.place >= 0], minlength=ALL)
    for row in rest.groupBy("group").agg(F.count("*").alias("n")).collect():
        kinds[row["group"]] += row["n"]
    return replace(lexicon, group=group), kinds


def with_learned(found: DataFrame, rest: DataFrame) -> DataFrame:
    """``found`` with what the table of the other words tells about the words in ``rare``.

    ``learned`` has the places and classes of those that are in ``rest``,
    ``more`` their number and ``rest`` the sum of the logarithms of their counts plus one.
    """
    unseen = F.lit(CLASSES) + F.col("word").bitwiseAND(F.lit(ENDINGS - 1))
    code = F.col("group") + F.when(F.col("n") == 1, F.shiftleft(unseen, ONCE_BIT)).otherwise(0)
    known = rest.where("not held").select("word", "n", code.cast("int").alias("group"))
    rare = found.select("__row", F.inline("rare")).join(known, "word").select("__row", "at", "group", "n").repartition("__row")
    learned = rare.groupBy("__row").agg(
        F.collect_list(F.struct("at", "group")).alias("learned"), F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("rest")
    )
    nothing = {"learned": F.array().cast("array<struct<at:int,group:int>>"), "more": F.lit(0), "rest": F.lit(0.0)}
    return found.join(learned, "__row", "left").withColumns({c: F.coalesce(c, value) for c, value in nothing.items()})


def class_sequences(
    docs: DataFrame, lexicon: Lexicon, rest: DataFrame, kept: list[str], save: Callable[[DataFrame, str], DataFrame] = saved
) -> DataFrame:
    """The columns ``kept`` of ``docs`` with the classes of the tokens of ``text``.

    ``sequence`` has two bytes for each token, see ``ONCE_BIT``, where words
    that the lexicon lacks count as unseen; ``learned`` has the places and
    classes of those that are in ``rest`` after all. ``n_known`` and ``logs`` count the known words and add
    up the logarithms of their counts plus one. ``save`` keeps the table that the result is read from.
    """
    shared = docs.sparkSession.sparkContext.broadcast((lexicon, np.log10(lexicon.count + 1.0)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            for row, ids, slots, own, group, bounds in known.words(batch):
                once = np.flatnonzero(own & (known.count[slots] == 1))
                group[once] |= unseen_class(ids[once]) << ONCE_BIT
                size = len(bounds) - 1
                count = np.concatenate([[0.0], np.cumsum(np.where(own, logs[slots], 0.0))])
                met = np.concatenate([[0], np.cumsum(own)])
                found = [
                    packed(with_ends(group, bounds)[0].astype(np.int16), bounds + np.arange(size + 1)),
                    rare_words(ids, own, bounds),
                    pa.array(np.diff(met[bounds])),
                    pa.array(np.diff(count[bounds])),
                ]
                yield pa.RecordBatch.from_arrays([*(c.slice(row, size) for c in columns), *found], [*kept, "sequence", "rare", "n_known", "logs"])

    schema = T.StructType(list(docs.select(*kept).schema)).add("sequence", "binary")
    schema = schema.add("rare", T.ArrayType(T.StructType().add("at", "integer").add("word", "long"))).add("n_known", "long").add("logs", "double")
    source = ["text"] if "text" in docs.columns else ["ranks", "rare"]
    found = docs.select(*dict.fromkeys([*kept, *source])).mapInArrow(place, schema)
    found = save(found.withColumn("__row", F.monotonically_increasing_id()), "sequences")
    shared.destroy()
    n_known, logs = (F.col("n_known") + F.col("more")).alias("n_known"), (F.col("logs") + F.col("rest")).alias("logs")
    return with_learned(found, rest).select(*kept, "sequence", "learned", n_known, logs)


def coded_tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All tokens of some texts as ``ONCE_BIT`` describes, and where each text begins."""
    learned = part.column(part.schema.get_field_index("learned"))
    token, bounds = numbers(part.column(part.schema.get_field_index("sequence")), np.int16)
    token, first = token.copy(), bounds[:-1]
    at, group = (x.to_numpy() for x in learned.flatten().flatten())
    token[np.repeat(first, learned.value_lengths().to_numpy()) + at] = group
    return token, first


def in_parts(batch: pa.RecordBatch, coded: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batch, some texts at a time by the size of the column ``coded``, with the row at which each part begins."""
    bounds = numbers(batch.column(batch.schema.get_field_index(coded)), np.int8)[1]
    row = 0
    while row < batch.num_rows:
        last = max(row + 1, int(np.searchsorted(bounds, bounds[row] + PART, "right")) - 1)
        yield row, batch.slice(row, last - row)
        row = last


def steps_taken(classes: np.ndarray) -> np.ndarray:
    """The pair of each token's class and that of the token before it, as one number."""
    return np.concatenate([[END_CLASS], classes[:-1]]).astype(classes.dtype) * ALL + classes


def count_pairs(sequences: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each class follows each, first as words are and then with words seen once taken as unseen."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(2 * ALL * ALL, np.int64)
        for batch in batches:
            for _, part in in_parts(batch, "sequence"):
                token = coded_tokens(part)[0]
                own, unseen = token & CLASS_BITS, token >> ONCE_BIT
                pairs[: ALL * ALL] += np.bincount(steps_taken(own), minlength=ALL * ALL)
                pairs[ALL * ALL :] += np.bincount(steps_taken(np.where(unseen > 0, unseen, own)), minlength=ALL * ALL)
        cells = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(pairs[cells])], ["cell", "n"])

    pairs = np.zeros(2 * ALL * ALL, np.int64)
    for row in sequences.select("sequence", "learned").mapInArrow(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        pairs[row["cell"]] = row["n"]
    return tuple(pairs.reshape(2, ALL, ALL))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of the ``text`` of ``docs``, learned from the one column of ``training``.

    Adds n_tokens, n_known, train_tokens, base_score (single words with add-one
    smoothing) and score (the class model). Tokens are words and one end per
    text; a NULL or empty text is one end. All other columns stay, but for ones
    with the names of the new ones.
    """
    texts = training.toDF("text")
    lexicon = frequent_words(count_words(texts))
    with PassingTables(docs.sparkSession) as tables:
        texts = looked_up(texts, lexicon, tables.saved)
        lexicon, rest, kinds = learn_all_classes(texts, learn_classes(texts, lexicon))
        pairs, with_unseen = count_pairs(class_sequences(texts, lexicon, rest, [], tables.saved))
    ends = int(pairs[:, END_CLASS].sum())
    kinds[END_CLASS] = ends > 0
    total, different = int(pairs.sum()), int(kinds.sum())

    # Steps to and from unseen words are those of words seen once.
    unseen = np.isin(np.arange(ALL), np.arange(CLASSES, END_CLASS))
    taken = pairs + np.where(unseen | unseen[:, None], with_unseen, 0)
    # A class's words share its tokens, with one more for each and one for all unseen words.
    steps = np.log10((taken + 1) / (taken.sum(1, keepdims=True) + ALL)) - np.log10(pairs.sum(0) + kinds + 1)
    steps = steps.ravel()
    per_token = float(np.log10(total + different + 1))
    kept = [c for c in docs.columns if c not in ("text", *ADDED)]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, part in in_parts(batch, "sequence"):
                token, first = coded_tokens(part)
                ways = steps[steps_taken(token & CLASS_BITS)]
                parts.append((np.add.reduceat(ways, first), np.diff(first, append=len(token))))
            if parts:
                ways, n = (pa.array(np.concatenate(x)) for x in zip(*parts, strict=True))
                columns = [batch.column(batch.schema.get_field_index(c)) for c in (*kept, "n_known", "logs")]
                yield pa.RecordBatch.from_arrays([*columns, n.cast(pa.int64()), ways], [*kept, "n_known", "logs", "n_tokens", "ways"])

    sequences = class_sequences(docs, lexicon, rest, kept)
    schema = T.StructType(list(sequences.select(*kept, "n_known", "logs").schema)).add("n_tokens", "long").add("ways", "double")
    logs = F.col("logs") + float(np.log10(ends + 1))
    return sequences.mapInArrow(score, schema).select(
        *kept,
        "n_tokens",
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * per_token).alias("base_score"),
        (logs + F.col("ways")).alias("score"),
    )


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every document, learned from all but a held-out seventh."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 7) == 2, F.lit(False))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), docs.where(~held_out).select("text"))
