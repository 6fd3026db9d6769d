"""Tables that only serve a step in between."""

import os

from farebox.llm.tables import PassingTables, saved


def folder_of(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file://"))


def test_passing_tables_go_and_others_stay(spark):
    with PassingTables(spark) as tables:
        first = tables.saved(spark.range(5), "first")
        kept = saved(first.selectExpr("id + 1 as id"), "kept")
        passing = folder_of(first)
        assert os.path.isdir(passing)
    assert not os.path.exists(passing)
    assert sorted(r["id"] for r in kept.collect()) == [1, 2, 3, 4, 5]
