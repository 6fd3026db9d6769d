"""Trips under way on made-up trips, forecasts against a plain guess, and percentiles against all amounts."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.jobs import answers, layers
from farebox.operators.demand import trips_under_way
from farebox.operators.rollup import amount_percentiles, hourly_amounts

T = dt.datetime


def test_trips_count_from_pickup_until_before_dropoff(spark):
    trips = [
        (T(2023, 3, 11, 22, 30), T(2023, 3, 12, 3, 0)),
        (T(2023, 3, 12, 1, 0), T(2023, 3, 12, 1, 30)),
        (T(2023, 3, 12, 1, 30), T(2023, 3, 12, 1, 45, 0, 500_000)),
        (T(2023, 3, 12, 5, 0), T(2023, 3, 12, 5, 0)),
        (T(2023, 3, 12, 6, 0), T(2023, 3, 12, 5, 0)),
        (None, T(2023, 3, 12, 5, 0)),
    ]
    silver = spark.createDataFrame([("blue", *t) for t in trips], "color string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    found = {(r["trip_date"].day, r["trip_hour"]): (r["peak_trips"], round(r["average_trips"], 9)) for r in trips_under_way(silver).collect()}
    long = round(1.75 + 0.5 / 3600, 9)
    assert found == {(11, 22): (1, 0.5), (11, 23): (1, 1.0), (12, 0): (1, 1.0), (12, 1): (2, long), (12, 2): (1, 1.0)}


def test_forecast_beats_the_average_of_each_hour(spark, sf01):
    found = answers.forecast_zone_pickups(spark, sf01).cache()
    zones = found.select("pickup_zone").distinct().count()
    assert found.count() == zones * 30 * 24 and found.where("forecast_pickups < 0 or isnan(forecast_pickups)").isEmpty()
    plain = found.groupBy("pickup_zone", "pickup_hour").agg(F.avg("forecast_pickups").alias("plain"))
    error = found.join(plain, ["pickup_zone", "pickup_hour"]).agg(
        F.sum((F.col("forecast_pickups") - F.col("actual_pickups")) ** 2), F.sum((F.col("plain") - F.col("actual_pickups")) ** 2),
        F.sum("forecast_pickups") / F.sum("actual_pickups"),
    ).first()
    assert error[0] <= 1.02 * error[1] and abs(error[2] - 1) < 0.15


def test_percentiles_hold_for_any_period(spark, sf01):
    found = layers.amount_percentiles_by_period(spark, sf01).collect()
    assert len(found) == 12
    trips = answers.silver_view(spark, sf01).select("color", "pickup_date", "total_amount").toPandas()
    for row in found:
        amounts = trips[(trips["color"] == row["color"]) & (trips["pickup_date"] >= row["first_date"]) & (trips["pickup_date"] <= row["last_date"])]["total_amount"]
        assert len(amounts) == row["trips"]
        for share, value in ((0.5, row["median_total_amount"]), (0.95, row["p95_total_amount"])):
            assert (amounts < value).mean() <= share + 0.01 and (amounts <= value).mean() >= share - 0.01


def test_amounts_that_are_no_numbers_sort_last(spark):
    nan, day = float("nan"), dt.date(2023, 1, 1)
    rows = [("one", 1.0)] * 3 + [("one", nan), ("all", nan)]
    silver = spark.createDataFrame([(c, a, day, T(2023, 1, 1, 5)) for c, a in rows], "color string, total_amount double, pickup_date date, pickup_datetime timestamp_ntz")
    found = {r["color"]: str((r["trips"], r["low"], r["high"])) for r in amount_percentiles(hourly_amounts(silver), [(day, day)], low=0.5, high=0.95).collect()}
    assert found == {"one": "(4, 1.0, nan)", "all": "(1, nan, nan)"}
