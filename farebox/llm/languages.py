"""Language identification by partial matching over bytes.

For each language a tree of byte contexts up to ``ORDER`` bytes long counts
which bytes follow. The code length of a byte after a context is that of its
count there or, if it never followed, an escape plus its code length after the
next shorter context. The statistics are frozen after training, so every such
code length is worked out once, into one table for all languages; a text's
language is the one that codes it shortest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.tables import read_table

ORDER = 3
# About so many labelled texts per language are fitted, each as a whole.
TEXTS_PER_LANGUAGE = 400
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
# Bytes of text scored at once.
CHUNK = 1 << 20
PREDICTION = T.StructType().add("lang", T.StringType()).add("score", T.DoubleType())


def count_runs(texts: Iterable[str], order: int = ORDER) -> list[tuple[np.ndarray, np.ndarray]]:
    """Different runs of 1 to ``order`` + 1 bytes, as numbers with the last byte lowest, and how often each occurs."""
    found: list[tuple[np.ndarray, np.ndarray]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (order + 1)
    for text in texts:
        data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
        for n in range(order + 1):
            for start in range(0, len(data), CHUNK):
                part = data[max(0, start - n) : start + CHUNK].astype(np.int64)
                keys = sum(part[i : len(part) - n + i] << 8 * (n - i) for i in range(n + 1)) if len(part) > n else part[:0]
                found[n] = _added(found[n], np.unique(keys, return_counts=True))
    return found


def _added(*counts: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in counts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in counts]), len(keys)).astype(np.int64)


class ContextModel:
    """Code lengths of bytes after variable-length contexts, for several languages.

    Contexts are numbered; ``step[i][context, byte]`` gives the number of the
    longest known context of i + 1 bytes after one more byte, and
    ``bits[context, byte]`` one code length per language.
    """

    def __init__(self, runs: dict[str, list[tuple[np.ndarray, np.ndarray]]], order: int = ORDER):
        self.languages = sorted(runs)
        seen = np.unique(np.concatenate([each[0][0] for each in runs.values()] or [np.zeros(0, np.int64)]))
        # One symbol for each byte seen in training and one for all others.
        self.symbol = np.full(256, len(seen), np.int64)
        self.symbol[seen] = np.arange(len(seen))
        size = len(seen) + 1
        self.size, self.order = size, order
        # A context's key reads its bytes as digits, the latest one last.
        grams = [
            [(sum(self.symbol[keys >> 8 * i & 255] * size**i for i in range(n + 1)), counts) for n, (keys, counts) in enumerate(runs[language])]
            for language in self.languages
        ]
        self.contexts = [np.zeros(1, np.int64)]
        for n in range(1, order + 1):
            self.contexts.append(np.unique(np.concatenate([g[n][0] // size for g in grams] or [np.zeros(0, np.int64)])))
        first = np.cumsum([0] + [len(c) for c in self.contexts])
        bits = np.empty((first[-1], size, max(1, len(grams))), np.float32)
        for at, by_order in enumerate(grams):
            lengths = np.full((1, size), np.log2(size))
            for n in range(order + 1):
                keys, counts = by_order[n]
                known = self.contexts[n]
                row = np.searchsorted(known, keys // size)
                table = np.zeros((len(known), size))
                table[row, keys % size] = counts
                total, kinds = table.sum(1, keepdims=True), (table > 0).sum(1, keepdims=True)
                if n:
                    lengths = lengths[np.searchsorted(self.contexts[n - 1], known % size ** (n - 1)).clip(0, len(lengths) - 1)]
                with np.errstate(divide="ignore", invalid="ignore"):
                    own = -np.log2(table / (total + kinds))
                    escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
                lengths = np.where(table > 0, own, escape + lengths)
                bits[first[n] : first[n + 1], :, at] = lengths
        self.bits = bits.reshape(-1, bits.shape[2])
        # The context number for each run of up to ``order`` symbols that can occur.
        self.numbers = np.zeros(1, np.int32)
        for n in range(1, order + 1):
            self.numbers = np.tile(self.numbers, size)
            self.numbers[self.contexts[n]] = first[n] + np.arange(len(self.contexts[n]))

    def _keys(self, symbols: np.ndarray, n: int) -> np.ndarray:
        keys = symbols[: len(symbols) - n + 1].copy()
        for i in range(1, n):
            keys = keys * self.size + symbols[i : len(symbols) - n + 1 + i]
        return keys

    def code_lengths(self, joined: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bits per language of the texts that begin at ``starts`` in ``joined``; each has ``order`` bytes before it."""
        symbols = self.symbol[joined]
        context = self._keys(symbols, self.order)[:-1] if len(symbols) > self.order else symbols[:0]
        bits = self.bits[self.numbers[context] * np.int64(self.size) + symbols[self.order :]]
        # What a text would say of the next one's leading bytes doesn't count.
        bits[(starts[1:, None] - np.arange(1, self.order + 1)).ravel()] = 0
        return np.add.reduceat(bits, starts, axis=0, dtype=np.float64)

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language and its probability given the code lengths; ``und`` and 0 for texts without letters."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        lead = b" " * self.order
        batch: list[tuple[int, bytes]] = []
        total = np.zeros((len(texts), len(self.languages)))

        def flush() -> None:
            if batch:
                joined = np.frombuffer(b"".join(b for _, b in batch), np.uint8)
                starts = np.cumsum([0] + [len(b) for _, b in batch[:-1]])
                np.add.at(total, [i for i, _ in batch], self.code_lengths(joined, starts))
                batch.clear()

        room = CHUNK
        for i, text in enumerate(texts):
            if self.languages and text is not None and LETTER.search(text):
                out[i] = None
                data = lead + text.lower().encode("utf-8", "replace")
                for start in range(self.order, len(data), CHUNK):
                    # Each piece brings the bytes before it as its context.
                    batch.append((i, data[start - self.order : start + CHUNK]))
                    room -= len(batch[-1][1])
                    if room <= 0:
                        flush()
                        room = CHUNK
        flush()
        for i, row in enumerate(total):
            if out[i] is None:
                best = int(row.argmin())
                out[i] = (self.languages[best], float(1 / np.exp2(np.clip(row[best] - row, -1000, 0)).sum()))
        return pd.DataFrame(out, columns=["lang", "score"])


def train(labelled: DataFrame, texts: int = TEXTS_PER_LANGUAGE) -> ContextModel:
    """Fit a model on (doc_id, text, lang) rows: about ``texts`` rows per language, picked by hash.

    Their whole texts are counted where they lie, and only the counts are brought
    together. Rows with a NULL text or language are passed over.
    """
    rows = labelled.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    shares = {r["lang"]: texts / r["count"] for r in rows.groupBy("lang").count().collect()}
    chosen = F.lit(False)
    for language, share in shares.items():
        chosen = chosen | ((F.col("lang") == language) & (F.col("draw") / F.lit(2.0**64) + 0.5 <= share))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, written = (column.to_pylist() for column in batch.columns)
            for language in dict.fromkeys(languages):
                for n, (keys, times) in enumerate(count_runs(t for name, t in zip(languages, written, strict=True) if name == language)):
                    columns = [pa.array([language] * len(keys), pa.string()), pa.array([n] * len(keys), pa.int32()), pa.array(keys), pa.array(times)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "n", "run", "times"])

    runs = rows.where(chosen).select("lang", "text").mapInArrow(count, "lang string, n int, run long, times long")
    table = runs.groupBy("lang", "n", "run").agg(F.sum("times").alias("times")).toPandas().sort_values("run")
    nothing = np.zeros(0, np.int64)
    found = {language: [(nothing, nothing)] * (ORDER + 1) for language in shares}
    for (language, n), part in table.groupby(["lang", "n"]):
        found[language][n] = part["run"].to_numpy(), part["times"].to_numpy()
    return ContextModel({language: each for language, each in found.items() if len(each[0][0])})


def predict_languages(docs: DataFrame, model: ContextModel, text: str = "text") -> DataFrame:
    """``docs`` with a ``predicted`` struct of lang and score; existing columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(PREDICTION)
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts)

    return docs.withColumn("predicted", predicted(text))


def remainder(doc_id: Column, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id written as text, which splits documents for training and testing."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside a held-out quarter."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(remainder(F.col("doc_id"), 4) == 2, F.lit(False)).alias("held_out")
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = predict_languages(docs.select("doc_id", held_out, "text"), model)
    return found.select("doc_id", "held_out", F.col("predicted.lang").alias("lang_pred"), F.col("predicted.score").alias("score"))
