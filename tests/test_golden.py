"""End-to-end run over hand-made trips whose every result is known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.feeds import GREEN, YELLOW
from farebox.operators import quality
from farebox.operators.rollup import monthly_average_amount, passengers_by_day_hour, passengers_by_hour_of_day
from farebox.plans.refresh import refresh_all_layers
from farebox.sources.deliveries import FileDirectory
from farebox.sources.warehouse import Warehouse
from tests.golden import EXPECTED_GOLD, write_golden
from tests.reference import normalise


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_golden(spark, f"{root}/files")
    files = FileDirectory(spark, f"{root}/files")
    warehouse = Warehouse(spark, f"{root}/warehouse")
    refresh_all_layers({GREEN: files, YELLOW: files}, warehouse, "2023-01", "2023-05")
    return warehouse


def gold_rows(warehouse):
    return sorted(
        (tuple(r) for r in warehouse.read_gold().collect()),
        key=lambda r: (r[0] is not None, r[0] or dt.date.min, r[1] or 0, r[2]),
    )


def test_bronze_and_silver_counts(golden):
    assert golden.read_bronze(YELLOW).count() == 9
    assert golden.read_bronze(GREEN).count() == 4
    assert golden.read_silver().count() == 13


def test_gold_rows(golden):
    expected = sorted(EXPECTED_GOLD, key=lambda r: (r[0] is not None, r[0] or dt.date.min, r[1] or 0, r[2]))
    assert gold_rows(golden) == expected


def test_monthly_average_is_ratio_of_sums_rounded_half_up(golden):
    got = [tuple(r) for r in monthly_average_amount(golden.read_gold()).collect()]
    assert got == [(2023, 5, 10.13), (2023, 3, 0.0), (2023, 1, 30.0)]


def test_passengers_by_day_and_hour(golden):
    got = [tuple(r) for r in passengers_by_day_hour(golden.read_gold(), dt.date(2023, 5, 1), dt.date(2023, 5, 31)).collect()]
    assert got == [(31, 23, 3.0), (2, 0, 5.0), (1, 23, 2.0), (1, 0, 0.67)]


def test_passengers_by_hour_of_day(golden):
    got = sorted(tuple(r) for r in passengers_by_hour_of_day(golden.read_gold(), dt.date(2023, 5, 1), dt.date(2023, 5, 31)).collect())
    assert got == [(0, 1.75), (23, 2.5)]


def test_reversed_trips_one_per_feed(golden):
    for feed in (GREEN, YELLOW):
        assert quality.reversed_trip_count(golden.read_bronze(feed), feed).collect()[0]["reversed_trips"] == 1


def test_rerun_changes_only_audit_times(spark, golden, tmp_path):
    before = gold_rows(golden)
    bronze_before = normalise(golden.read_bronze(YELLOW).drop("ingestion_datetime").collect())
    files = FileDirectory(spark, golden.root.rsplit("/", 1)[0] + "/files")
    refresh_all_layers({GREEN: files, YELLOW: files}, golden, "2023-01", "2023-05")
    assert gold_rows(golden) == before
    assert normalise(golden.read_bronze(YELLOW).drop("ingestion_datetime").collect()) == bronze_before


def test_wall_clock_hours_ignore_session_time_zone(spark, tmp_path):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        write_golden(spark, f"{tmp_path}/files")
        files = FileDirectory(spark, f"{tmp_path}/files")
        warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
        refresh_all_layers({GREEN: files, YELLOW: files}, warehouse, "2023-01", "2023-05")
        march = warehouse.read_gold().where(F.col("pickup_date") == dt.date(2023, 3, 12)).collect()
        assert [(r["pickup_hour"], r["quantity"]) for r in march] == [(2, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_layers_can_be_queried_by_name_in_sql(spark, golden):
    golden.register_tables((GREEN, YELLOW))
    by_fleet = "SELECT color, sum(quantity) FROM gold.trips_by_hour GROUP BY color"
    silver = spark.newSession().table("silver.trips").groupBy("color").count()
    assert sorted(spark.sql(by_fleet).collect()) == sorted(silver.collect())
    assert spark.table("bronze.yellow_tripdata").count() == 9
    assert spark.table("gold.trips_by_hour").schema == golden.read_gold().schema


def test_refresh_without_landing_gives_same_gold(spark, golden, tmp_path):
    files = FileDirectory(spark, golden.root.rsplit("/", 1)[0] + "/files")
    direct = Warehouse(spark, f"{tmp_path}/direct")
    refresh_all_layers({GREEN: files, YELLOW: files}, direct, "2023-01", "2023-05", land=False)
    assert gold_rows(direct) == gold_rows(golden)
    assert not direct.exists(direct.landing_path(YELLOW.batch_key(2023, 1)))


def test_refreshing_one_feed_keeps_the_other_in_silver_and_gold(spark, golden, tmp_path):
    files = FileDirectory(spark, golden.root.rsplit("/", 1)[0] + "/files")
    before = gold_rows(golden)
    refresh_all_layers({YELLOW: files}, golden, "2023-05", "2023-05")
    assert gold_rows(golden) == before
