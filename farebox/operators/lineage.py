"""Bronze lineage columns.

Each bronze row records the calendar date of its pickup (the partition
column; NULL for a NULL pickup), the key of the batch (file) it came in,
whatever its own date, and when it was loaded. The load time is taken once
per write, so reloading a batch refreshes it; pass ``clock`` to fix it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, INGESTION_TIME, FeedSpec


def add_lineage(df: DataFrame, feed: FeedSpec, batch_key: Column, clock: Column | None = None) -> DataFrame:
    """Declared columns plus pickup date, batch key and load time, in bronze order."""
    loaded_at = F.current_timestamp() if clock is None else clock
    return df.select(
        *[F.col(c) for c in feed.column_names],
        F.col(feed.pickup).cast("date").alias(feed.pickup_date),
        batch_key.cast("string").alias(BATCH_KEY),
        loaded_at.cast("timestamp").alias(INGESTION_TIME),
    )
