"""Landing: one unchanged copy of each delivered file.

A landing table keeps the file's own column names, order and types and every
row, invalid ones included. Landing a file again replaces data and schema
together. Before anything is written, every file of the run must exist.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from farebox.feeds import FeedSpec
from farebox.functions.months import Month, batch_key_from_file, month_range
from farebox.plans.concurrent import DEFAULT_CONCURRENCY, run_all
from farebox.sources.deliveries import SOURCE_FILE, Deliveries, MissingDelivery
from farebox.sources.warehouse import LANDING_TABLE, Warehouse


def missing_files(deliveries: Mapping[FeedSpec, Deliveries], first, last) -> list[tuple[str, str]]:
    """(feed, 'YYYY-MM') pairs in the range that have no delivered file."""
    months = month_range(first, last)
    out = []
    for feed, source in deliveries.items():
        names = {feed.file_name(m.year, m.month): m for m in months}
        for name in source.missing(list(names)):
            out.append((feed.name, str(names[name])))
    return out


def require_files(deliveries: Mapping[FeedSpec, Deliveries], first, last) -> None:
    """Raise :class:`MissingDelivery` naming every absent (feed, month)."""
    missing = missing_files(deliveries, first, last)
    if missing:
        listed = ", ".join(f"{f} {m}" for f, m in missing)
        raise MissingDelivery(f"no delivered file for: {listed}")


def land_file(source: Deliveries, warehouse: Warehouse, feed: FeedSpec, month: Month, check: bool = True) -> str:
    """Copy one file to landing table ``{feed}_{YYYY}_{MM}``; returns the table name."""
    table = feed.batch_key(month.year, month.month)
    source.read(feed.file_name(month.year, month.month), check=check).write.mode("overwrite").parquet(
        warehouse.landing_path(table)
    )
    return table


def _land_slices(source: Deliveries, warehouse: Warehouse, feed: FeedSpec, months: list[Month]) -> list[str]:
    """Copy many files of one delivery table in one scan, each to its own landing table."""
    for rows in source.scan([feed.file_name(m.year, m.month) for m in months]):
        (
            rows.withColumn(LANDING_TABLE, batch_key_from_file(SOURCE_FILE))
            .drop(SOURCE_FILE)
            .hint("rebalance", LANDING_TABLE)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(LANDING_TABLE)
            .parquet(warehouse.landing_root)
        )
    return [feed.batch_key(m.year, m.month) for m in months]


def landing_tasks(source: Deliveries, warehouse: Warehouse, feed: FeedSpec, months: list[Month]) -> list[Callable[[], list[str]]]:
    """Independent tasks that land these months' files and return the tables' names."""
    if source.one_table and months:
        return [lambda: _land_slices(source, warehouse, feed, months)]
    return [lambda m=m: [land_file(source, warehouse, feed, m, check=False)] for m in months]


def land_files(
    deliveries: Mapping[FeedSpec, Deliveries],
    warehouse: Warehouse,
    first,
    last,
    feeds: Iterable[FeedSpec] | None = None,
    max_concurrent: int = DEFAULT_CONCURRENCY,
    check: bool = True,
) -> list[str]:
    """Land every file of ``feeds`` in the inclusive month range; fail first if any is missing.

    A delivery table is read once, however many of its files are landed;
    separate files are copied one by one, side by side.
    """
    chosen = {f: deliveries[f] for f in (feeds or deliveries)}
    if check:
        require_files(chosen, first, last)
    months = month_range(first, last)
    tasks = [task for feed, source in chosen.items() for task in landing_tasks(source, warehouse, feed, months)]
    return [table for tables in run_all(tasks, max_concurrent) for table in tables]
