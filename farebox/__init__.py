"""farebox: layered batch analytics for monthly trip deliveries on Apache Spark.

Delivered monthly files are landed unchanged, conformed and gated into
per-feed bronze tables with lineage, merged into one canonical silver trip
table, rolled up by date, hour and fleet into gold, and queried for weighted
averages and data-quality reports. Everything is DataFrame code on stock
Spark; see ``farebox.jobs`` for runnable jobs.
"""

from farebox.feeds import FEEDS, GREEN, YELLOW, FeedSpec, feed
from farebox.session import build_session

__all__ = ["FEEDS", "GREEN", "YELLOW", "FeedSpec", "build_session", "feed"]
