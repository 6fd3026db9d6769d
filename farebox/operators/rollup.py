"""Hourly rollup and weighted averages over it.

Gold is an additive rollup of silver: per pickup date, wall-clock pickup hour
and fleet, a trip count and the sums of amount and passengers. Sums are taken
exactly (see :mod:`farebox.functions.exact`), so they do not depend
on the order Spark adds rows in. Every answer is a ratio of sums over the
rollup - never an average of averages - rounded half away from zero after an
exact integer division.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.exact import exact_average, exact_sum
from farebox.functions.months import Month, parse_month

GOLD_KEYS = ("pickup_date", "pickup_hour", "color")


def hourly_rollup(silver: DataFrame) -> DataFrame:
    """Count and sums per (pickup_date, pickup_hour, color).

    ``hour`` of a timestamp without time zone is the wall-clock hour, so the
    session time zone never moves a trip. NULL pickups form one group per
    fleet; empty hours have no row.
    """
    return (
        silver.groupBy(
            F.col("pickup_date"),
            F.hour("pickup_datetime").alias("pickup_hour"),
            F.col("color"),
        )
        .agg(
            F.count(F.lit(1)).alias("quantity"),
            exact_sum("total_amount").alias("total_amount"),
            exact_sum("passenger_count").alias("passenger_count"),
        )
    )


def weighted_average(measure: str, weight: str = "quantity", places: int = 2) -> Column:
    """Aggregate: sum(measure) / sum(weight), exact, rounded half away from zero."""
    return exact_average(measure, F.sum(weight), places)


def _date_range(first: dt.date, last: dt.date) -> Column:
    return (F.col("pickup_date") >= F.lit(first)) & (F.col("pickup_date") <= F.lit(last))


def monthly_average_amount(gold: DataFrame, color: str = "yellow", first="2023-01", last="2023-05") -> DataFrame:
    """Average amount per trip for each month of a range, for one fleet.

    The month range is expressed as a date range so the filter is a plain
    comparison that partition pruning and Parquet pushdown can use.
    """
    start, end = parse_month(first), parse_month(last)
    last_day = end.next().first_day - dt.timedelta(days=1)
    return (
        gold.where(_date_range(start.first_day, last_day) & (F.col("color") == color))
        .groupBy(F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month"))
        .agg(weighted_average("total_amount").alias("average_total_amount"))
        .orderBy(F.desc("year"), F.desc("month"))
    )


def passengers_by_day_hour(gold: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Average passengers per trip by (day of month, hour) over a date range, all fleets.

    The key is the day of the month alone, so the range should lie within one
    month; :func:`passengers_by_date_hour` keeps full dates.
    """
    return (
        gold.where(_date_range(first, last))
        .groupBy(F.dayofmonth("pickup_date").alias("day"), F.col("pickup_hour"))
        .agg(weighted_average("passenger_count").alias("average_passenger_count"))
        .orderBy(F.desc("day"), F.desc("pickup_hour"))
    )


def passengers_by_hour_of_day(gold: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Average passengers per trip for each hour of the day over a date range, all fleets."""
    return (
        gold.where(_date_range(first, last))
        .groupBy("pickup_hour")
        .agg(weighted_average("passenger_count").alias("average_passenger_count"))
    )


def passengers_by_date_hour(gold: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Average passengers per trip per (calendar date, hour) over a date range, all fleets."""
    return (
        gold.where(_date_range(first, last))
        .groupBy("pickup_date", "pickup_hour")
        .agg(weighted_average("passenger_count").alias("average_passenger_count"))
        .orderBy(F.desc("pickup_date"), F.desc("pickup_hour"))
    )


def monthly_fare_by_fleet(gold: DataFrame) -> DataFrame:
    """Trips, average amount and average passengers per (fleet, year, month) with trips."""
    return (
        gold.where(F.col("pickup_date").isNotNull())
        .groupBy("color", F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month"))
        .agg(
            F.sum("quantity").alias("trips"),
            weighted_average("total_amount").alias("average_total_amount"),
            weighted_average("passenger_count").alias("average_passenger_count"),
        )
    )


def daily_totals_by_fleet(gold: DataFrame) -> DataFrame:
    """Trips, amount and passengers per (pickup date, fleet), re-aggregated from the rollup."""
    return gold.groupBy("pickup_date", "color").agg(
        F.sum("quantity").alias("trips"),
        exact_sum("total_amount").alias("total_amount"),
        exact_sum("passenger_count").alias("passenger_count"),
    )


def monthly_average_from_trips(silver: DataFrame, color: str = "yellow", first="2023-01", last="2023-05") -> DataFrame:
    """The monthly average amount taken straight from trip rows instead of the rollup."""
    start, end = parse_month(first), parse_month(last)
    last_day = end.next().first_day - dt.timedelta(days=1)
    return (
        silver.where(_date_range(start.first_day, last_day) & (F.col("color") == color))
        .groupBy(F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month"))
        .agg(exact_average("total_amount", F.count(F.lit(1))).alias("average_total_amount"))
        .orderBy(F.desc("year"), F.desc("month"))
    )


def month_bounds(month) -> tuple[dt.date, dt.date]:
    """First and last calendar day of a month."""
    m: Month = parse_month(month)
    return m.first_day, m.next().first_day - dt.timedelta(days=1)


def sum_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Row count and exact sums of ``measures`` per ``keys``."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[exact_sum(m).alias(m) for m in measures],
    )


def monthly_by_vendor(silver: DataFrame) -> DataFrame:
    """Trips, average amount and average passengers per (fleet, meter vendor, year, month).

    Read from silver, which keeps the vendor; rows without a pickup date are
    left out. Averages are exact and rounded half away from zero.
    """
    trips = F.count(F.lit(1))
    return (
        silver.where(F.col("pickup_date").isNotNull())
        .groupBy("color", "vendor_id", F.year("pickup_date").alias("year"), F.month("pickup_date").alias("month"))
        .agg(
            trips.alias("trips"),
            exact_average("total_amount", trips).alias("average_total_amount"),
            exact_average("passenger_count", trips).alias("average_passenger_count"),
        )
    )


def route_medians(trips: DataFrame) -> DataFrame:
    """Trips and the exact median amount per pickup and dropoff zone.

    The median is taken from counts of equal amounts, which combine before the
    shuffle, so a busy route costs as many rows as it has different amounts.
    """
    return trips.groupBy(
        F.col("PULocationID").alias("pickup_zone"), F.col("DOLocationID").alias("dropoff_zone")
    ).agg(F.count(F.lit(1)).alias("trips"), F.median("total_amount").alias("median_total_amount"))


# Size of the summaries of amounts: quantiles are off by less than 0.4% of the trips.
SUMMARY_SIZE = 800
_INFINITY, _HIGHEST = float("inf"), 1.7976931348623157e308


def hourly_amounts(silver: DataFrame) -> DataFrame:
    """Trip count and a summary of the amounts per (pickup_date, pickup_hour, color).

    Summaries are quantile sketches of a bounded size, which can be merged over
    any hours and dates. Sketches pass over NaN, so it goes in as infinity and
    infinity as the highest number.
    """
    amount = F.col("total_amount")
    ordered = F.when(F.isnan(amount), _INFINITY).otherwise(F.least(amount, F.lit(_HIGHEST)))
    return silver.groupBy("pickup_date", F.hour("pickup_datetime").alias("pickup_hour"), "color").agg(
        F.count(F.lit(1)).alias("quantity"), F.kll_sketch_agg_double(ordered, SUMMARY_SIZE).alias("amounts")
    )


def amount_percentiles(amounts: DataFrame, periods: Sequence[tuple[dt.date, dt.date]], **shares: float) -> DataFrame:
    """Trips and quantiles of the amount per fleet for each period of (first, last) date, from hourly summaries.

    ``shares`` names the quantiles. NaN sorts above every number.
    """
    spans = F.array(*(F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in periods))
    holding = F.filter(spans, lambda p: F.col("pickup_date").between(p["first_date"], p["last_date"]))
    merged = (
        amounts.select("color", "quantity", "amounts", F.inline(holding))
        .groupBy("color", "first_date", "last_date")
        .agg(F.sum("quantity").alias("trips"), F.kll_merge_agg_double("amounts", SUMMARY_SIZE).alias("amounts"))
    )

    def quantile(share: float) -> Column:
        value = F.kll_sketch_get_quantile_double("amounts", F.lit(share))
        return F.when(value == _INFINITY, float("nan")).when(value == _HIGHEST, _INFINITY).otherwise(value)

    return merged.select("color", "first_date", "last_date", "trips", *(quantile(share).alias(name) for name, share in shares.items()))
