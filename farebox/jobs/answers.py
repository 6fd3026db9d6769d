"""Answer jobs: averages re-aggregated from the hourly rollup.

The rollup is built on the fly from the deliveries of the range (bronze rules
applied), so each answer is one plan: scan, gate, project, partial and final
aggregate, and a tiny final sort. Filters on dates and fleets are pushed as
far down as Catalyst can take them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, GREEN, YELLOW
from farebox.jobs import DEFAULT_FIRST, DEFAULT_LAST, bronze_views, sql
from farebox.operators.demand import forecast_pickups
from farebox.operators.demand import trips_under_way as count_under_way
from farebox.operators.rollup import (
    daily_totals_by_fleet,
    hourly_rollup,
    monthly_average_amount,
    monthly_average_from_trips,
    monthly_by_vendor,
    monthly_fare_by_fleet,
    passengers_by_date_hour,
    passengers_by_day_hour,
    passengers_by_hour_of_day,
    route_medians,
)
from farebox.operators.unify import silver_trips, union_feeds


def silver_view(spark: SparkSession, deliveries_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """Silver rows of both feeds for the range, computed without writing."""
    return silver_trips(bronze_views(spark, deliveries_dir, first, last))


def gold_view(spark: SparkSession, deliveries_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST) -> DataFrame:
    """The hourly rollup for the range, computed without writing."""
    return hourly_rollup(silver_view(spark, deliveries_dir, first, last))


def yellow_monthly_average_fare(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Average amount per yellow trip in each month of January to May 2023."""
    return monthly_average_amount(gold_view(spark, deliveries_dir), "yellow", "2023-01", "2023-05")


def may_passengers_by_day_hour(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Average passengers per trip for each day of May 2023 and pickup hour, both fleets."""
    return passengers_by_day_hour(gold_view(spark, deliveries_dir), dt.date(2023, 5, 1), dt.date(2023, 5, 31))


def passengers_by_hour(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Average passengers per trip for each hour of the day in May 2023, both fleets."""
    return passengers_by_hour_of_day(gold_view(spark, deliveries_dir), dt.date(2023, 5, 1), dt.date(2023, 5, 31))


def passengers_by_date_and_hour(
    spark: SparkSession, deliveries_dir: str, first: dt.date = dt.date(2023, 1, 1), last: dt.date = dt.date(2023, 5, 31)
) -> DataFrame:
    """Average passengers per trip per calendar date and hour over a date range."""
    return passengers_by_date_hour(gold_view(spark, deliveries_dir), first, last)


def monthly_average_fare_by_fleet(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Trips, average amount and average passengers per fleet and calendar month."""
    return monthly_fare_by_fleet(gold_view(spark, deliveries_dir))


def monthly_average_fare_from_trips(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """The yellow monthly average amount computed from trip rows, not the rollup."""
    return monthly_average_from_trips(silver_view(spark, deliveries_dir), "yellow", "2023-01", "2023-05")


def trips_by_vendor_month(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Trips, average amount and average passengers per fleet, meter vendor and month."""
    return monthly_by_vendor(silver_view(spark, deliveries_dir))


def route_fares(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Trips and median amount for every pickup and dropoff zone, both fleets together."""
    columns = ["PULocationID", "DOLocationID", "total_amount"]
    trips = [bronze.select(*columns) for bronze in bronze_views(spark, deliveries_dir).values()]
    return route_medians(trips[0].unionByName(trips[1]))


def trips_under_way(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Peak and average number of trips under way in every hour, per fleet."""
    return count_under_way(silver_view(spark, deliveries_dir))


def forecast_zone_pickups(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Pickups expected and seen in June 2023 for every zone and hour, learned from the files up to May."""
    trips = [
        bronze.select(
            F.col("PULocationID").alias("pickup_zone"), F.col(f.pickup_date).alias("pickup_date"), F.hour(f.pickup).alias("pickup_hour"),
            (F.right(BATCH_KEY, F.lit(7)) <= "2023_05").alias("known"),
        )
        for f, bronze in bronze_views(spark, deliveries_dir, last="2023-06").items()
    ]
    counts = union_feeds(trips).where("pickup_date is not null").groupBy("pickup_zone", "pickup_date", "pickup_hour")
    counts = counts.agg(F.count_if("known").alias("known"), F.count("*").alias("trips"))
    return forecast_pickups(counts, (dt.date(2023, 1, 1), dt.date(2023, 5, 31)), (dt.date(2023, 6, 1), dt.date(2023, 6, 30)))


def daily_trip_totals_by_fleet(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Trips, amount and passengers per pickup date and fleet."""
    return daily_totals_by_fleet(gold_view(spark, deliveries_dir))


_LAYERS = sql.layers()

# Reference statements (DuckDB over the delivery tables) for the answers above.
YELLOW_MONTHLY_AVERAGE_FARE_SQL = f"""WITH {_LAYERS}
SELECT CAST(year(pickup_date) AS INT) AS year, CAST(month(pickup_date) AS INT) AS month,
       {sql.ratio('sum(amount_units)', 'sum(quantity)')} AS average_total_amount
FROM gold_units
WHERE color = 'yellow' AND pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'
GROUP BY ALL ORDER BY year DESC, month DESC"""

MAY_PASSENGERS_BY_DAY_HOUR_SQL = f"""WITH {_LAYERS}
SELECT CAST(day(pickup_date) AS INT) AS day, pickup_hour,
       {sql.ratio('sum(passenger_units)', 'sum(quantity)')} AS average_passenger_count
FROM gold_units WHERE pickup_date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'
GROUP BY ALL ORDER BY day DESC, pickup_hour DESC"""

MAY_PASSENGERS_BY_HOUR_OF_DAY_SQL = f"""WITH {_LAYERS}
SELECT pickup_hour, {sql.ratio('sum(passenger_units)', 'sum(quantity)')} AS average_passenger_count
FROM gold_units WHERE pickup_date BETWEEN DATE '2023-05-01' AND DATE '2023-05-31'
GROUP BY ALL"""

PASSENGERS_BY_DATE_HOUR_SQL = f"""WITH {_LAYERS}
SELECT pickup_date, pickup_hour, {sql.ratio('sum(passenger_units)', 'sum(quantity)')} AS average_passenger_count
FROM gold_units WHERE pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'
GROUP BY ALL ORDER BY pickup_date DESC, pickup_hour DESC"""

MONTHLY_AVERAGE_FARE_BY_FLEET_SQL = f"""WITH {_LAYERS}
SELECT color, CAST(year(pickup_date) AS INT) AS year, CAST(month(pickup_date) AS INT) AS month,
       CAST(sum(quantity) AS BIGINT) AS trips,
       {sql.ratio('sum(amount_units)', 'sum(quantity)')} AS average_total_amount,
       {sql.ratio('sum(passenger_units)', 'sum(quantity)')} AS average_passenger_count
FROM gold_units WHERE pickup_date IS NOT NULL GROUP BY ALL"""

YELLOW_MONTHLY_AVERAGE_FROM_TRIPS_SQL = f"""WITH {_LAYERS}
SELECT CAST(year(pickup_date) AS INT) AS year, CAST(month(pickup_date) AS INT) AS month,
       {sql.ratio(f"sum({sql.units('total_amount')})", 'count(*)')} AS average_total_amount
FROM silver
WHERE color = 'yellow' AND pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'
GROUP BY ALL ORDER BY year DESC, month DESC"""

DAILY_TRIP_TOTALS_BY_FLEET_SQL = f"""WITH {_LAYERS}
SELECT pickup_date, color, CAST(sum(quantity) AS BIGINT) AS trips,
       {sql.from_units('sum(amount_units)')} AS total_amount,
       {sql.from_units('sum(passenger_units)')} AS passenger_count
FROM gold_units GROUP BY ALL"""

TRIPS_BY_VENDOR_MONTH_SQL = f"""WITH {_LAYERS}
SELECT color, vendor_id, CAST(year(pickup_date) AS INT) AS year, CAST(month(pickup_date) AS INT) AS month,
       count(*) AS trips,
       {sql.ratio(f"sum({sql.units('total_amount')})", 'count(*)')} AS average_total_amount,
       {sql.ratio(f"sum({sql.units('passenger_count')})", 'count(*)')} AS average_passenger_count
FROM silver WHERE pickup_date IS NOT NULL GROUP BY ALL"""

ROUTE_FARES_SQL = f"""
SELECT PULocationID AS pickup_zone, DOLocationID AS dropoff_zone, count(*) AS trips, median(total_amount) AS median_total_amount
FROM (SELECT PULocationID, DOLocationID, total_amount FROM ({sql.bronze(GREEN)})
      UNION ALL SELECT PULocationID, DOLocationID, total_amount FROM ({sql.bronze(YELLOW)})) GROUP BY ALL"""

# Cuts each trip at full hours and sweeps the parts of every hour.
TRIPS_UNDER_WAY_SQL = f"""WITH {_LAYERS},
parts AS (
  SELECT color, h, greatest(pickup_datetime, h) AS s, least(dropoff_datetime, h + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h
        FROM silver WHERE pickup_datetime < dropoff_datetime)),
steps AS (SELECT color, h, t, sum(n) AS n FROM (SELECT color, h, s AS t, 1 AS n FROM parts UNION ALL SELECT color, h, e, -1 FROM parts) GROUP BY ALL),
running AS (SELECT color, h, sum(n) OVER (PARTITION BY color, h ORDER BY t) AS trips FROM steps),
peaks AS (SELECT color, h, max(trips) AS peak FROM running GROUP BY ALL),
spent AS (SELECT color, h, sum(epoch_us(e) - epoch_us(s)) AS micros FROM parts GROUP BY ALL)
SELECT color, CAST(h AS DATE) AS trip_date, CAST(hour(h) AS INT) AS trip_hour, CAST(peak AS BIGINT) AS peak_trips,
       CAST(micros AS DOUBLE) / 3600000000 AS average_trips
FROM peaks JOIN spent USING (color, h)"""
