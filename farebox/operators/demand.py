"""How busy the fleets are: trips under way, unusual hours, and the pickups to expect.

All three work on counts per hour. Trips meet only aggregates that combine
before the shuffle, and what follows grows with the calendar and the number of
zones, not with the number of trips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def _micros(ts: Column) -> Column:
    """Microseconds since 1970 by the clock on the wall, where every hour has 60 minutes."""
    seconds = F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def trips_under_way(silver: DataFrame) -> DataFrame:
    """Most and average trips under way in every hour that has any, per fleet.

    A trip is under way from its pickup, inclusive, to its dropoff, exclusive;
    trips that don't end after they begin, or lack a time, are left out. Pickups
    and dropoffs become steps up and down, added up per instant. Running sums
    over whole hours tell how many trips each hour begins with, so each hour's
    own steps can be swept apart from all others'.
    """
    begin, end = _micros(F.col("pickup_datetime")), _micros(F.col("dropoff_datetime"))
    ends = F.array(F.struct(begin.alias("at"), F.lit(1).alias("step")), F.struct(end.alias("at"), F.lit(-1).alias("step")))
    moves = silver.where(F.col("pickup_datetime") < F.col("dropoff_datetime")).select("color", F.inline(ends))
    hour = F.floor(F.col("at") / MICROS_PER_HOUR).alias("hour")
    steps = moves.groupBy("color", hour, "at").agg(F.sum("step").alias("step"))

    hours = steps.groupBy("color", "hour").agg(F.sum("step").alias("net"))
    by_hour = Window.partitionBy("color").orderBy("hour")
    hours = hours.select(
        "color", "hour", "net", F.sum("net").over(by_hour).alias("after"), F.lead("hour").over(by_hour).alias("next")
    )
    # Trips can also be under way in hours in which none begins or ends.
    quiet = F.when((F.col("after") > 0) & (F.col("next") > F.col("hour") + 1), F.sequence(F.col("hour") + 1, F.col("next") - 1))
    first = F.array(F.struct("hour", (F.col("after") - F.col("net")).alias("step")))
    rest = F.transform(F.coalesce(quiet, F.array().cast("array<bigint>")), lambda h: F.struct(h.alias("hour"), F.col("after").alias("step")))
    begun = hours.select("color", F.inline(F.concat(first, rest))).select("color", "hour", (F.col("hour") * MICROS_PER_HOUR).alias("at"), "step")

    # The frame takes in all rows of an instant, so each of them sees the same number of trips.
    within = Window.partitionBy("color", "hour").orderBy("at")
    swept = steps.unionByName(begun).select(
        "color", "hour", F.sum("step").over(within).alias("trips"),
        (F.coalesce(F.lead("at").over(within), (F.col("hour") + 1) * MICROS_PER_HOUR) - F.col("at")).alias("micros"),
    )
    found = swept.groupBy("color", "hour").agg(F.max("trips").alias("peak_trips"), F.sum(F.col("trips") * F.col("micros")).alias("micros"))
    return found.where("peak_trips > 0").select(
        "color",
        F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("trip_date"),
        F.pmod("hour", F.lit(24)).cast("int").alias("trip_hour"),
        "peak_trips",
        (F.col("micros") / MICROS_PER_HOUR).alias("average_trips"),
    )


def _dates(first: dt.date, last: dt.date) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _hours() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23)))


def hourly_volumes(gold: DataFrame, colors: list[str], first: dt.date, last: dt.date, times: float = 5) -> DataFrame:
    """Trips of every fleet and hour of a range of dates beside what is usual for that hour of the week.

    ``usual_trips`` is the median over the same weekday and hour, and
    ``usual_spread`` the median distance from it. An hour with fewer or more
    trips than ``times`` the spread (1 at least) away is a 'low' or 'high' alert.
    Hours without trips have none in ``gold``, and count as 0.
    """
    one = gold.sparkSession.range(1)
    grid = one.select(F.explode(F.array(*map(F.lit, colors))).alias("color"), _dates(first, last).alias("pickup_date")).select("*", _hours().alias("pickup_hour"))
    counted = gold.where(F.col("pickup_date").between(first, last)).select("color", "pickup_date", "pickup_hour", "quantity")
    trips = grid.join(counted, ["color", "pickup_date", "pickup_hour"], "left").withColumn("trips", F.coalesce("quantity", F.lit(0)))
    same_hour = Window.partitionBy("color", F.weekday("pickup_date"), "pickup_hour")
    usual = trips.withColumn("usual_trips", F.median("trips").over(same_hour))
    usual = usual.withColumn("usual_spread", F.median(F.abs(F.col("trips") - F.col("usual_trips"))).over(same_hour))
    away, bound = F.col("trips") - F.col("usual_trips"), times * F.greatest("usual_spread", F.lit(1.0))
    alert = F.when(away < -bound, "low").when(away > bound, "high")
    return usual.select("color", "pickup_date", "pickup_hour", "trips", "usual_trips", "usual_spread", alert.alias("alert"))


def forecast_pickups(counts: DataFrame, learn: tuple[dt.date, dt.date], ahead: tuple[dt.date, dt.date]) -> DataFrame:
    """Expected pickups of every known zone for each hour of the dates ``ahead``, beside the actual ones.

    ``counts`` has pickup_zone, pickup_date, pickup_hour, ``known`` trips, from
    which alone the forecast is made, and all ``trips``. A zone is expected to
    have its average for the hour of the day over the dates to ``learn`` from,
    scaled by how all zones together differ on that weekday in that hour.
    """
    weekday, days = F.weekday("pickup_date").alias("weekday"), (learn[1] - learn[0]).days + 1
    weekdays = [sum((learn[0] + dt.timedelta(i)).weekday() == w for i in range(days)) for w in range(7)]
    learned = counts.where(F.col("pickup_date").between(*learn))
    level = learned.groupBy("pickup_zone", "pickup_hour").agg((F.sum("known") / days).alias("level"))
    week = learned.groupBy(weekday, "pickup_hour").agg(F.sum("known").alias("n"))
    hourly = F.sum("n").over(Window.partitionBy("pickup_hour")) / days
    seen = F.get(F.array(*map(F.lit, weekdays)), F.col("weekday"))
    week = week.select("weekday", "pickup_hour", F.try_divide(F.col("n") / F.greatest(seen, F.lit(1)), hourly).alias("factor"))

    zones = counts.where("known > 0").select("pickup_zone").distinct()
    hours = zones.select("pickup_zone", _dates(*ahead).alias("pickup_date")).select("*", _hours().alias("pickup_hour"), weekday)
    actual = counts.where(F.col("pickup_date").between(*ahead)).select("pickup_zone", "pickup_date", "pickup_hour", "trips")
    found = hours.join(actual, ["pickup_zone", "pickup_date", "pickup_hour"], "left")
    found = found.join(level, ["pickup_zone", "pickup_hour"], "left").join(week, ["weekday", "pickup_hour"], "left")
    return found.select(
        "pickup_zone",
        "pickup_date",
        "pickup_hour",
        (F.coalesce("level", F.lit(0.0)) * F.coalesce("factor", F.lit(1.0))).alias("forecast_pickups"),
        F.coalesce("trips", F.lit(0)).alias("actual_pickups"),
    )
