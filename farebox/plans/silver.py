"""Silver: both feeds' bronze rows in one canonical trip table.

Silver lives at ``silver/trips``, partitioned by pickup date. A full build
overwrites every partition, so dates present only in the old contents
disappear. ``append_feed`` reproduces the two-step write (overwrite with one
feed, append the next) for callers that need it; appending is not idempotent.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.feeds import FeedSpec
from farebox.operators.unify import canonical_trips, silver_trips, stamp, union_feeds
from farebox.sources.warehouse import SILVER, Warehouse, date_dir


def build_silver(warehouse: Warehouse, feeds: Iterable[FeedSpec], clock: Column | None = None) -> None:
    """Replace silver with the canonical rows of every feed's bronze, in one write.

    Bronze is already partitioned by pickup date in right-sized files, so each
    read task holds one or a few dates and writes them without a shuffle.
    """
    with warehouse.changes() as draft:
        draft.replace_table(SILVER, silver_trips({f: draft.read_bronze(f) for f in feeds}, clock))


def append_feed(warehouse: Warehouse, feed: FeedSpec, overwrite: bool = False, clock: Column | None = None) -> None:
    """Write one feed's canonical rows to silver, by overwrite or by append (matched by name)."""
    rows = stamp(canonical_trips(warehouse.read_bronze(feed), feed), clock)
    if overwrite:
        warehouse.replace_table(SILVER, rows)
    else:
        warehouse.append(SILVER, rows)


def date_in(col: Column, dates: Sequence) -> Column:
    """``col`` is one of ``dates``; a None among them matches NULL."""
    wanted = [d for d in dates if d is not None]
    cond = col.isin(wanted) if wanted else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | col.isNull()
    return cond


def refresh_silver_dates(
    warehouse: Warehouse, feeds: Iterable[FeedSpec], dates: Sequence, clock: Column | None = None
) -> None:
    """Rebuild only the silver partitions of ``dates`` from bronze.

    Silver partitions hold every fleet of a date, so each listed date is
    recomputed from all feeds. Dates that bronze no longer has lose their rows,
    and other dates' files are untouched. Readers see all dates change at once.
    """
    if not dates:
        return
    with warehouse.changes() as draft:
        bronze = {f: draft.read_bronze(f).where(date_in(F.col(f.pickup_date), dates)) for f in feeds}
        # Only partition values are read for this.
        there = union_feeds(rows.select(F.col(f.pickup_date).alias("pickup_date")) for f, rows in bronze.items())
        present = {r[0] for r in there.distinct().collect()}
        gone = [date_dir(d) for d in dates if d not in present]
        draft.replace_parts(SILVER, silver_trips(bronze, clock), map(date_dir, present), gone)
