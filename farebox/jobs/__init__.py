"""Runnable jobs.

Each job takes a Spark session and the folder holding the delivery tables
(``yellow_trips.parquet``, ``green_trips.parquet`` and, for corrections,
``yellow_resend.parquet``; each row names its file in ``source_file``),
plus keyword parameters with the defaults of the regular monthly run. Jobs
that write layers do so in a fresh warehouse under the session's shared work
folder and return what they read back; the others build their answer lazily
from the deliveries, so Catalyst plans one scan per feed.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.feeds import GREEN, YELLOW, FeedSpec
from farebox.sources.deliveries import DeliveryTable

# Names of the delivery tables a deliveries folder holds, per feed.
DELIVERY_TABLES = {YELLOW: "yellow_trips.parquet", GREEN: "green_trips.parquet"}
RESEND_TABLE = "yellow_resend.parquet"

DEFAULT_FIRST = "2023-01"
DEFAULT_LAST = "2023-05"


def trip_deliveries(spark: SparkSession, deliveries_dir: str) -> dict[FeedSpec, DeliveryTable]:
    """The green and yellow delivery tables of a folder, keyed by feed."""
    root = deliveries_dir.rstrip("/")
    return {f: DeliveryTable(spark, f"{root}/{name}") for f, name in DELIVERY_TABLES.items()}


def bronze_views(spark: SparkSession, deliveries_dir: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> dict:
    """Bronze rows of both feeds for the range, computed without writing.

    Both feeds' files are checked for presence first, side by side, so a
    missing month fails the job before anything runs.
    """
    from farebox.plans.bronze import bronze_view
    from farebox.plans.concurrent import run_all
    from farebox.plans.landing import require_files

    deliveries = trip_deliveries(spark, deliveries_dir)
    run_all([lambda f=f: require_files({f: deliveries[f]}, first, last) for f in deliveries])
    return {f: bronze_view(deliveries[f], f, first, last, check=False) for f in (GREEN, YELLOW)}


def resend_delivery(spark: SparkSession, deliveries_dir: str) -> DeliveryTable:
    """The table of corrected re-deliveries in a folder."""
    return DeliveryTable(spark, f"{deliveries_dir.rstrip('/')}/{RESEND_TABLE}")
