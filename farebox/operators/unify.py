"""Canonical trip form shared by all feeds.

Silver keeps six columns of each bronze row under feed-independent names,
tags the fleet and stamps the processing time. Feeds are merged with a
union-all by name: repeats are kept and no row is filtered.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.feeds import FeedSpec

CANONICAL_COLUMNS = (
    "vendor_id",
    "passenger_count",
    "total_amount",
    "pickup_date",
    "pickup_datetime",
    "dropoff_datetime",
    "color",
)


def canonical_trips(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Seven canonical columns of a feed's bronze rows; ``color`` is the feed's tag."""
    return bronze.select(
        F.col(feed.vendor).alias("vendor_id"),
        F.col("passenger_count"),
        F.col("total_amount"),
        F.col(feed.pickup_date).alias("pickup_date"),
        F.col(feed.pickup).alias("pickup_datetime"),
        F.col(feed.dropoff).alias("dropoff_datetime"),
        F.lit(feed.color).alias("color"),
    )


def stamp(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``__timestamp``, the processing time of this write."""
    return df.withColumn("__timestamp", (F.current_timestamp() if clock is None else clock).cast("timestamp"))


def union_feeds(frames: Iterable[DataFrame]) -> DataFrame:
    """Union-all by column name; duplicates are kept."""
    return reduce(lambda a, b: a.unionByName(b), list(frames))


def silver_trips(bronze_by_feed: dict[FeedSpec, DataFrame], clock: Column | None = None) -> DataFrame:
    """Silver rows of several feeds: canonical columns plus one processing time."""
    return stamp(union_feeds(canonical_trips(df, f) for f, df in bronze_by_feed.items()), clock)
