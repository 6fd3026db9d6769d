"""Physical plans: pushdown, pruning and no Python in the hot path."""

import contextlib
import io

from farebox.jobs import answers, quality


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_answer_scan_pushes_gate_and_prunes_columns(spark, sf001):
    text = plan(answers.yellow_monthly_average_fare(spark, sf001))
    assert "PushedFilters: [IsNotNull(tpep_pickup_datetime), In(source_file" in text
    assert "GreaterThanOrEqual(total_amount,0.0)" in text
    assert "green_trips" not in text
    assert "airport_fee" not in text and "PULocationID" not in text


def test_no_python_evaluation_anywhere(spark, sf001):
    for df in (
        answers.may_passengers_by_day_hour(spark, sf001),
        quality.exact_duplicate_rows(spark, sf001),
        quality.reversed_trips(spark, sf001),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rollup_uses_partial_aggregation(spark, sf001):
    text = plan(answers.daily_trip_totals_by_fleet(spark, sf001))
    assert "partial_sum" in text and "partial_count" in text
