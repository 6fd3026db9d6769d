"""The search for the tightest half of a group, against trying every half."""

import itertools
import math

import numpy as np

from farebox.llm import quality

SCHEMA = "lang string, source string, base_failed boolean, " + ", ".join(f"{name} double" for name in quality.NAMES)
ROWS = 13
SHARE = (50 * (ROWS + 5) // ROWS) / 100
CORE = math.ceil(SHARE * ROWS)


def groups(far: bool) -> dict[tuple, np.ndarray]:
    """Made-up statistics: slanted clouds, in which four rows lie far out or none does, and equal rows."""
    r = np.random.default_rng(4)
    found = {}
    for i in range(12):
        rows = r.normal(1, 0.3, (ROWS, 4)) @ (np.eye(4) + r.uniform(0, 0.5, (4, 4)))
        if far:
            rows[:4] += 4 * (-1) ** i * np.roll([1, 1, 0, 0.5], i)
        found[f"l{i % 2}", None if i == 5 else f"s{i}"] = rows
    found[None, "equal"] = np.ones((ROWS, 4))
    return found


def determinant(rows: np.ndarray) -> float:
    widening = quality.WIDENING[round(100 * SHARE) - 50]
    least = np.diag([quality.FEATURES[name][1] ** 2 for name in quality.NAMES])
    return float(np.log(np.linalg.det(np.cov(rows.T, bias=True) * widening + least)))


def compared(spark, far: bool) -> list[float]:
    """By how much each group's log determinant exceeds the least of all halves."""
    made = groups(far)
    table = spark.createDataFrame([(*key, False, *map(float, row)) for key, rows in made.items() for row in rows], SCHEMA)
    found = {(r["lang"], r["source"]): r["log_determinant"] for r in quality.tightest_shape(table).collect()}
    assert found.keys() == made.keys()
    least = {key: min(determinant(rows[list(core)]) for core in itertools.combinations(range(ROWS), CORE)) for key, rows in made.items()}
    return [found[key] - least[key] for key in made]


def test_a_clear_core_is_found(spark):
    assert max(map(abs, compared(spark, far=True))) < 1e-6


def test_more_starts_find_tighter_cores(spark, monkeypatch):
    several = compared(spark, far=False)
    monkeypatch.setattr(quality, "STARTS", [0.5])
    one = compared(spark, far=False)
    assert min(several) > -1e-6
    assert sum(several) < sum(one)


def test_rows_that_failed_the_fixed_rules_have_no_say(spark):
    row = lambda failed, x: ("l", "s", failed, x, x / 2, 0.0, 0.0)
    rows = [row(False, i / 100) for i in range(20)] + [row(True, 9.0)] * 60 + [("l", "only failed", True, 1.0, 1.0, 1.0, 1.0)]
    found = quality.outlier_distance(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    assert all((r["distance"] > quality.FARTHEST) == r["base_failed"] for r in found if r["source"] == "s")
    assert [r["distance"] for r in found if r["source"] == "only failed"] == [None]


def test_no_rows(spark):
    assert quality.outlier_distance(spark.createDataFrame([], SCHEMA)).count() == 0
