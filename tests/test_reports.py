"""Quality reports over hand-made trips, with the expected rows written out."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.feeds import GREEN, YELLOW
from farebox.operators import quality
from farebox.plans.bronze import bronze_rows
from farebox.sources.deliveries import FileDirectory
from tests.golden import write_golden

D = dt.date


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    write_golden(spark, root)
    files = FileDirectory(spark, root)

    def read(feed, *months):
        first, *others = files.scan([feed.file_name(2023, m) for m in months])
        for rows in others:
            first = first.unionByName(rows)
        return first

    return read


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rows_outside_their_month(delivered):
    assert rows(quality.out_of_month_rows(delivered(YELLOW, 1, 3, 5), YELLOW)) == [
        ("yellow_tripdata_2023_01", 6, 1, 0, 0),
        ("yellow_tripdata_2023_03", 1, 0, 0, 0),
        ("yellow_tripdata_2023_05", 5, 0, 1, 1),
    ]


def test_exact_repeats(delivered):
    assert rows(quality.exact_duplicate_rows(delivered(GREEN, 4, 5), "green_trips")) == [
        ("green_trips", "green_tripdata_2023-04.parquet", 1, 1, 0),
        ("green_trips", "green_tripdata_2023-05.parquet", 3, 2, 1),
    ]


def test_lineage_and_reversed_trips(delivered):
    bronze = bronze_rows(delivered(YELLOW, 5), YELLOW, F.lit("may"))
    assert rows(quality.batch_lineage_summary(bronze, YELLOW)) == [("may", 4, D(2023, 5, 1), D(2023, 6, 1), 3, 1)]
    assert [tuple(r)[:3] for r in quality.reversed_trips(bronze, YELLOW).collect()] == [("yellow", "may", 1)]
