"""Properties of the column helpers against brute-force Python."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.feeds import GUARDED_COLUMNS
from farebox.functions.exact import exact_average, exact_sum, rounded_ratio
from farebox.functions.gate import has_negative, has_null, passes_gate
from farebox.functions.months import batch_key, month_range, parse_month


def half_away(units: int, n: int) -> float:
    q = (Decimal(units) / Decimal(n)).quantize(Decimal(1), rounding=ROUND_HALF_UP)
    return float(q) / 100


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_rounded_ratio_is_exact_half_away_from_zero(spark, pairs):
    df = spark.createDataFrame(pairs, "u long, n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("u"), F.col("n"))).collect()]
    assert got == [half_away(u, n) for u, n in pairs]


def test_rounded_ratio_ties_and_zero_denominator(spark):
    df = spark.createDataFrame([(2025, 2), (-2025, 2), (1, 3), (0, 5), (7, 0)], "u long, n long")
    got = [r[0] for r in df.select(rounded_ratio(F.col("u"), F.col("n"))).collect()]
    assert got == [10.13, -10.13, 0.0, 0.0, None]


def test_sums_are_exact_and_nan_stays_in_its_group(spark):
    nan, inf = float("nan"), float("inf")
    groups = {
        "cents": [0.29, 20.25, 358890.23, -0.0, -12.35, None],
        "below a cent": [1.004, 1.004, 1.004],
        "half": [0.005, 0.0],
        "nan": [nan, 1.0],
        "infinite": [inf, 2.5],
        "missing": [None],
        "huge": [1e15, 9e14],
    }
    df = spark.createDataFrame([(g, v) for g, values in groups.items() for v in values], "g string, x double")
    found = df.groupBy("g").agg(exact_sum("x").alias("s"), exact_average("x", F.count("*")).alias("a")).collect()
    found = {r["g"]: (r["s"], r["a"]) for r in found}
    assert str(found.pop("nan")) == "(nan, nan)"
    assert found == {
        "cents": (358898.42, 59816.4),
        "below a cent": (3.012, 1.0),
        "half": (0.005, 0.0),
        "infinite": (inf, inf),
        "missing": (None, None),
        "huge": (1.9e15, 9.5e14),
    }


row_values = st.one_of(st.none(), st.floats(-5, 5), st.just(float("nan")), st.just(-0.0))


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(*[row_values] * len(GUARDED_COLUMNS)), min_size=1, max_size=20))
def test_gate_predicates_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in GUARDED_COLUMNS))
    got = [
        tuple(r)
        for r in df.select(
            passes_gate(GUARDED_COLUMNS), has_negative(GUARDED_COLUMNS), has_null(GUARDED_COLUMNS)
        ).collect()
    ]
    want = []
    for r in rows:
        negative = any(v is not None and v == v and v < 0 for v in r)
        null = any(v is None for v in r)
        want.append((not negative and not null, negative, null))
    assert got == want


def test_month_helpers():
    assert [str(m) for m in month_range("2022-11", "2023-02")] == ["2022-11", "2022-12", "2023-01", "2023-02"]
    assert month_range("2023-05", "2023-01") == []
    assert parse_month((2023, 5)) == parse_month("2023-05")
    assert batch_key("yellow_tripdata_2023-03.parquet") == "yellow_tripdata_2023_03"
