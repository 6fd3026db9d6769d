"""Quality rules: plain word statistics and robust multivariate outliers.

Some texts fail fixed rules: too few words, or mostly repeated passages. The
rest are compared with their peers. For each language and source a minimum
covariance determinant estimate finds the centre and spread of the tightest
half of them, which junk cannot pull along while it is the smaller part, and
documents far from it by Mahalanobis distance are rejected. The search for the
tightest half begins at several places and keeps the one that ends with the
least determinant.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.tables import SPACES, let, read_table, same, saved

LEAST_WORDS = 50
# The search starts where each statistic has these quantiles within its group, once
# with distances in units of the least spreads and once in the statistics' own ranges.
STARTS = [0.5, 0.25, 0.75]
# Steps from every start, and further ones from the best.
STEPS = (2, 2)
# Were the four statistics normal, one clean document in 200,000 would lie farther out.
FARTHEST = 30.0

# Transformed statistics, and the spread below which differences don't matter.
FEATURES = {
    "word_length": (lambda: F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))), 0.1),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.greatest("word_chars", F.lit(1))), 0.05),
    "lines_repeated": (lambda: F.sqrt(F.col("n_dup_lines") / F.greatest("n_words", F.lit(1))), 0.05),
    "words_repeated": (lambda: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)), 0.1),
}
NAMES = list(FEATURES)
PAIRS = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[: i + 1]]
GROUP = ["lang", "source"]


def _widening(share: float) -> float:
    """Variance of four normal statistics over that of the ``share`` of rows nearest to their centre."""
    low, high = 0.0, 50.0
    for _ in range(60):
        x = (low + high) / 2
        low, high = (x, high) if 1 - math.exp(-x) * (1 + x) < share else (low, x)
    return share / (share - math.exp(-low) * low * low / 2)


# Sizes a core can have, as shares of its group.
SHARES = [percent / 100 for percent in range(50, 101)]
WIDENING = [_widening(share) for share in SHARES]


def _repeated_words(words: Column) -> Column:
    """Words inside any window of three words that occurs twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda x, i: F.struct(x.alias("w"), i.alias("at"))))

        def repeated(rows: Column) -> Column:
            again = F.filter(
                rows,
                lambda x, i: (F.get(rows, i - 1)["w"] == x["w"]) | (F.get(rows, i + 1)["w"] == x["w"]),
            )
            places = F.array_sort(F.transform(again, lambda x: x["at"]))
            start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
            step = lambda s, x: F.struct(x.alias("last"), (s["n"] + F.least(F.lit(3), x - s["last"])).alias("n"))
            return F.aggregate(places, start, step, lambda s: s["n"])

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(ordered, repeated))

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(starts, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(windows, covered))


def word_statistics(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        repeated_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            repeated_lines.cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return let(F.array_remove(F.split(text, SPACES), ""), of_words)


def _distance(features: DataFrame, shape: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of each row from its group's centre, by forward substitution; NULL without a centre.

    A row comes once for each start that ``shape`` has for its group.
    """
    joined = features.join(shape, same(features, shape, GROUP), "left").drop(*(shape[c] for c in GROUP))
    solved: dict[str, Column] = {}
    for i, a in enumerate(NAMES):
        rest = F.col(a) - F.col(f"mean_{a}")
        for b in NAMES[:i]:
            rest = rest - F.col(f"root_{a}_{b}") * F.col(f"z_{b}")
        joined = joined.withColumn(f"z_{a}", rest / F.col(f"root_{a}_{a}"))
        solved[a] = F.col(f"z_{a}") * F.col(f"z_{a}")
    return joined.select(*features.columns, "start", sum(solved.values()).alias("distance"))


def _shape(rows: DataFrame) -> DataFrame:
    """Per group and start the mean and the Cholesky root of the covariance of all its rows, given the core's and its ``widening``.

    The least spreads are added. ``log_determinant`` is that of the covariance.
    """
    sums = [F.avg(a).alias(f"mean_{a}") for a in NAMES]
    sums += [(F.covar_pop(a, b) * F.first("widening")).alias(f"root_{a}_{b}") for a, b in PAIRS]
    shape = rows.groupBy(*GROUP, "start").agg(*sums)
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[: i + 1]):
            value = F.col(f"root_{a}_{b}") + F.lit(FEATURES[a][1] ** 2 if a == b else 0.0)
            for c in NAMES[:j]:
                value = value - F.col(f"root_{a}_{c}") * F.col(f"root_{b}_{c}")
            # The least spread is a lower bound, but for rounding.
            value = F.sqrt(F.greatest(value, F.lit(FEATURES[a][1] ** 2))) if a == b else value / F.col(f"root_{b}_{b}")
            shape = shape.withColumn(f"root_{a}_{b}", value)
    return shape.withColumn("log_determinant", sum(2 * F.log(f"root_{a}_{a}") for a in NAMES))


def _concentrated(peers: DataFrame, shape: DataFrame) -> DataFrame:
    """One concentration step: the shape of the half of each group that is nearest by ``shape``, for every start."""
    rows = _distance(peers, shape)
    keys = [*GROUP, "start"]
    n = F.count("*")
    size = F.least(F.floor(50 * (n + len(NAMES) + 1) / n), F.lit(100)).cast("int") - 50
    cut = rows.groupBy(*keys).agg(
        F.get(F.percentile_approx("distance", SHARES, 1000), size).alias("cut"),
        F.get(F.array(*map(F.lit, WIDENING)), size).alias("widening"),
    )
    near = rows.join(cut, same(rows, cut, keys)).drop(*(cut[c] for c in keys)).where("distance <= cut")
    return saved(_shape(near), "quality-shape")


def tightest_shape(peers: DataFrame, steps: tuple[int, int] = STEPS) -> DataFrame:
    """Centre, spread and log determinant of the tightest half of each group of ``peers``, a row per group.

    Concentration steps: measure all rows from a centre, keep the nearest half
    of each group, and estimate centre and spread again from these, which never
    raises the determinant. All starts take the first steps side by side; the
    one with the least determinant goes on. Small groups have a larger core, up
    to all of five rows, as a spread in four directions needs that many. All
    steps are aggregates that combine before the shuffle, so a hot source costs
    no more than others.
    """
    places = peers.groupBy(*GROUP).agg(*(F.percentile_approx(a, STARTS, 1000).alias(a) for a in NAMES))
    place, own = F.floor(F.col("start") / 2).cast("int"), F.col("start") % 2
    span = {a: F.sqrt(own * F.pow(F.array_max(a) - F.array_min(a), 2) + FEATURES[a][1] ** 2) for a in NAMES}
    shape = places.select("*", F.explode(F.sequence(F.lit(0), F.lit(2 * len(STARTS) - 1))).alias("start")).select(
        *GROUP,
        "start",
        *(F.get(a, place).alias(f"mean_{a}") for a in NAMES),
        *((span[a] if a == b else F.lit(0.0)).alias(f"root_{a}_{b}") for a, b in PAIRS),
    )
    shape = saved(shape, "quality-starts")
    for _ in range(steps[0]):
        shape = _concentrated(peers, shape)
    whole = F.struct(*(c for c in shape.columns if c not in GROUP))
    shape = shape.groupBy(*GROUP).agg(F.min_by(whole, F.struct("log_determinant", "start")).alias("best")).select(*GROUP, "best.*")
    for _ in range(steps[1]):
        shape = _concentrated(peers, shape)
    return shape


def outlier_distance(features: DataFrame) -> DataFrame:
    """``features`` (lang, source, base_failed and the transformed statistics) with each row's robust squared distance.

    Rows with base_failed are measured, but take no part in the estimate; where
    all rows of a group failed, the distance is NULL.
    """
    return _distance(features, tightest_shape(features.where(~F.col("base_failed")))).drop("start")


def judge_documents(docs: DataFrame, farthest: float = FARTHEST) -> DataFrame:
    """Statistics and verdict for each row of (doc_id, text, lang, source).

    Returns doc_id, lang, source, the statistics, base_failed, distance and
    kept. NULL languages and sources form groups of their own; a group's only
    row has distance 0, or NULL if it failed the fixed rules. Repeated rows are judged alike.
    """
    measured = docs.select("doc_id", "lang", "source", word_statistics(F.col("text")).alias("s")).select("doc_id", *GROUP, "s.*")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = saved(measured.withColumn("base_failed", failed), "quality-statistics")
    features = measured.select("*", *(make().alias(name) for name, (make, _) in FEATURES.items()))
    judged = outlier_distance(features)
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= farthest))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their own columns.

    Rows that share a doc_id stay if one of them passes.
    """
    verdicts = judge_documents(docs).where("kept").select("doc_id")
    return docs.join(verdicts, same(docs, verdicts, ["doc_id"]), "left_semi")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics and quality verdict of every document of the ``documents`` table."""
    return judge_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )
