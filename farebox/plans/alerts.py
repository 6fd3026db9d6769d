"""A lasting log of the reversed-trip alert.

Each run counts the reversed trips in every stored bronze table and adds its
counts to the log as one file. It changes neither bronze nor earlier entries.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import FeedSpec
from farebox.operators.quality import reversed_trip_count
from farebox.operators.unify import union_feeds
from farebox.sources.warehouse import Warehouse

ALERTS = (
    T.StructType()
    .add("run", T.IntegerType())
    .add("bronze_table", T.StringType())
    .add("reversed_trips", T.LongType())
    .add("checked_at", T.TimestampType())
)


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """The log: run, bronze_table, reversed_trips and checked_at."""
    return warehouse.read_table("alerts", "reversed_trips", ALERTS)


def log_reversed_trips(warehouse: Warehouse, feeds: Iterable[FeedSpec]) -> int:
    """Count reversed trips in the bronze tables of ``feeds``, log the counts and return the run's number."""
    run = (read_alerts(warehouse).agg(F.max("run")).first()[0] or 0) + 1
    counts = union_feeds(reversed_trip_count(warehouse.read_bronze(f), f) for f in feeds)
    entry = counts.select(F.lit(run).alias("run"), "bronze_table", "reversed_trips", F.current_timestamp().alias("checked_at"))
    entry.coalesce(1).write.mode("append").parquet(warehouse.table_path("alerts", "reversed_trips"))
    return run
