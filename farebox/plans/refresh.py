"""Full refresh and batch reloads across all layers.

``refresh_all_layers`` runs landing, bronze, silver and gold in order for a
month range and a set of feeds. All files are checked before any write, and
readers see bronze, silver and gold change together once all three are
complete. A run that stops anywhere changes nothing for them and is repaired by
running it again; a rerun only changes audit times.

``reload_batch`` replaces one batch from a corrected delivery and, when asked,
brings silver and gold up to date in the same change by rewriting only the dates
that the old or the new batch touches.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, FEEDS, FeedSpec
from farebox.functions.months import month_range
from farebox.operators.conform import check_conformable
from farebox.plans.bronze import load_batches, replace_batch
from farebox.plans.concurrent import DEFAULT_CONCURRENCY
from farebox.plans.gold import build_gold, refresh_gold_dates
from farebox.plans.landing import land_files, require_files
from farebox.plans.silver import build_silver, refresh_silver_dates
from farebox.sources.deliveries import Deliveries
from farebox.sources.warehouse import Warehouse


def refresh_all_layers(
    deliveries: Mapping[FeedSpec, Deliveries],
    warehouse: Warehouse,
    first="2023-01",
    last="2023-05",
    feeds: Iterable[FeedSpec] | None = None,
    clock: Column | None = None,
    max_concurrent: int = DEFAULT_CONCURRENCY,
    land: bool = True,
    incremental: bool = False,
) -> None:
    """Landing, bronze, silver and gold for the range; bronze changes only in-range batches.

    Every file is checked before the first write. Landing precedes bronze for
    each batch; independent batches run side by side. With ``land=False`` the
    landing copy is skipped and bronze is loaded straight from the deliveries,
    which saves writing every delivered byte once more; this suits separate
    files, since a delivery table is then scanned for each month. By default silver and
    gold are rebuilt in full; with ``incremental=True`` only the dates the
    reloaded batches had before or have now are rewritten, which keeps a
    monthly run proportional to the month instead of the whole history.
    """
    chosen = {f: deliveries[f] for f in (feeds or deliveries)}
    require_files(chosen, first, last)
    months = month_range(first, last)
    batches = [(f, f.batch_key(m.year, m.month)) for f in chosen for m in months]
    if land:
        land_files(chosen, warehouse, first, last, max_concurrent=max_concurrent, check=False)
    every_feed = list({f.name: f for f in [*FEEDS.values(), *deliveries]}.values())
    with warehouse.changes() as draft:
        old = dates_of(draft, batches) if incremental else set()
        load_batches(chosen, draft, months, clock, land, max_concurrent)
        if incremental:
            catch_up(draft, every_feed, old | dates_of(draft, batches), clock)
        else:
            rebuild_layers(draft, every_feed, clock)


def rebuild_layers(warehouse: Warehouse, feeds: Iterable[FeedSpec], clock: Column | None = None) -> None:
    """Build silver and gold anew from bronze while readers keep the tables they have.

    Readers are switched once both tables are complete. A rebuild that fails
    changes nothing for them, and the next one starts over.
    """
    with warehouse.changes() as draft:
        build_silver(draft, feeds, clock)
        build_gold(draft)


def catch_up(warehouse: Warehouse, feeds: Iterable[FeedSpec], dates: set, clock: Column | None = None) -> list:
    """Bring silver and gold up to date for ``dates``, both at once for readers; returns the dates in order."""
    touched = _by_date(dates)
    with warehouse.changes() as draft:
        refresh_silver_dates(draft, feeds, touched, clock)
        refresh_gold_dates(draft, touched)
    return touched


def _by_date(dates: set) -> list:
    """Dates in order, the missing one last."""
    return sorted(dates, key=lambda d: (d is None, d))


def dates_of(warehouse: Warehouse, batches: list[tuple[FeedSpec, str]]) -> set:
    """Pickup dates the given batches hold in bronze, in one query per feed."""
    dates: set = set()
    by_feed: dict[FeedSpec, list[str]] = {}
    for feed, key in batches:
        by_feed.setdefault(feed, []).append(key)
    for feed, keys in by_feed.items():
        bronze = warehouse.read_bronze(feed).where(F.col(BATCH_KEY).isin(keys))
        dates |= {r[0] for r in bronze.select(feed.pickup_date).distinct().collect()}
    return dates


def reload_batch(
    warehouse: Warehouse,
    feed: FeedSpec,
    key: str,
    raw: DataFrame,
    update_layers: bool = False,
    feeds: Iterable[FeedSpec] | None = None,
    clock: Column | None = None,
    landing: bool = True,
) -> list:
    """Replace batch ``key`` from a corrected delivery; returns the dates it touched.

    The delivery's columns are checked before anything is written. With
    ``landing`` the landing copy is replaced first. With ``update_layers``
    silver and gold are refreshed for the touched dates only; a silver date
    holds every fleet, so those dates are rebuilt from the bronze of all
    ``feeds`` (default: every known feed; an absent bronze table is empty).
    """
    check_conformable(raw.schema, feed)
    if landing:
        raw.write.mode("overwrite").parquet(warehouse.landing_path(key))
        raw = warehouse.read_landing(key)
    with warehouse.changes() as draft:
        old = dates_of(draft, [(feed, key)])
        replace_batch(draft, feed, key, raw, clock)
        touched = old | dates_of(draft, [(feed, key)])
        if update_layers:
            layer_feeds = list(feeds) if feeds is not None else list(FEEDS.values())
            catch_up(draft, layer_feeds, touched, clock)
    return _by_date(touched)
