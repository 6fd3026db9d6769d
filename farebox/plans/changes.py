"""Loading only the delivered files that are new or have changed.

The warehouse remembers, for each batch, the stamp of the file it was loaded
from and a fingerprint of the file's columns and rows. A file with the known
stamp is passed over unread. Any other is read once to compare fingerprints, so
a file delivered again with the same content counts as unchanged.

A batch's fingerprint is withdrawn before its load begins and entered after
gold is up to date. A run that stops part way is therefore completed by the next.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import BATCH_KEY, FEEDS, FeedSpec
from farebox.functions.months import Month, batch_key, parse_month
from farebox.operators.conform import check_conformable
from farebox.plans.bronze import load_from_landing
from farebox.plans.concurrent import DEFAULT_CONCURRENCY, run_all
from farebox.plans.landing import landing_tasks
from farebox.plans.refresh import catch_up, dates_of
from farebox.sources.deliveries import SOURCE_FILE, Deliveries
from farebox.sources.warehouse import Warehouse

NEW, CHANGED, UNCHANGED = "new", "changed", "unchanged"
LOADED = (
    T.StructType().add(BATCH_KEY, T.StringType()).add("turn", T.IntegerType()).add("stamp", T.StringType()).add("fingerprint", T.StringType())
)


class DeliveredFile(NamedTuple):
    feed: FeedSpec
    month: Month
    action: str
    stamp: str
    fingerprint: str

    @property
    def key(self) -> str:
        return self.feed.batch_key(*self.month)


def fingerprints(files: DataFrame) -> DataFrame:
    """(source_file, fingerprint) for rows with their ``source_file``; the order of rows and columns doesn't matter."""
    columns = sorted(c for c in files.columns if c != SOURCE_FILE)
    layout = ", ".join(f"{c} {files.schema[c].dataType.simpleString()}" for c in columns)
    # Hashes pass over NULLs, so the places of NULLs are hashed too.
    row = F.xxhash64(*columns, *(F.col(c).isNull() for c in columns)).cast("decimal(38,0)")
    parts = F.count("*").cast("string"), F.sum(row).cast("string"), F.lit(layout)
    return files.groupBy(SOURCE_FILE).agg(F.md5(F.concat_ws(" ", *parts).cast("binary")).alias("fingerprint"))


def _loaded(warehouse: Warehouse) -> tuple[int, dict]:
    """The last turn, and per batch the latest stamp and fingerprint and whether it was ever loaded."""
    records = warehouse.read_table("loads", "files", LOADED)
    latest = F.max(F.struct("turn", "stamp", "fingerprint")).alias("latest")
    rows = records.groupBy(BATCH_KEY).agg(latest, F.count("fingerprint").alias("times")).collect()
    turn = max((r["latest"]["turn"] for r in rows), default=0)
    return turn, {r[0]: (r["latest"]["stamp"], r["latest"]["fingerprint"], r["times"] > 0) for r in rows}


def find_changes(deliveries: Mapping[FeedSpec, Deliveries], warehouse: Warehouse, last: str | None = None) -> list[DeliveredFile]:
    """Every delivered file up to month ``last``, and whether it is new, changed or unchanged."""
    _, known = _loaded(warehouse)
    found = []
    for feed, source in deliveries.items():
        start, end = f"{feed.name}_", ".parquet"
        stamps = {n: s for n, s in sorted(source.stamps().items()) if n.startswith(start) and n.endswith(end)}
        months = {n: parse_month(n[len(start) : -len(end)]) for n in stamps}
        names = [n for n, month in months.items() if last is None or month <= parse_month(last)]
        before = {n: known.get(batch_key(n), (None, None, False)) for n in names}
        unread = [n for n in names if before[n][1] is None or before[n][0] != stamps[n]]
        parts = [fingerprints(files) for files in source.scan(unread)] if unread else []
        now = dict(reduce(DataFrame.union, parts).collect()) if parts else {}
        for n in names:
            _, fingerprint, ever = before[n]
            # A file without rows has no fingerprint among the others.
            current = now.get(n, "no rows") if n in unread else fingerprint
            action = UNCHANGED if current == fingerprint else CHANGED if ever else NEW
            found.append(DeliveredFile(feed, months[n], action, stamps[n], current))
    return found


def load_changed_files(
    deliveries: Mapping[FeedSpec, Deliveries],
    warehouse: Warehouse,
    last: str | None = None,
    clock: Column | None = None,
    max_concurrent: int = DEFAULT_CONCURRENCY,
) -> list[DeliveredFile]:
    """Carry new and changed files through all layers; returns every file with what was done.

    All of them are checked against their feed's columns before the first
    write. Silver and gold are rewritten only for the dates that the replaced
    or the new batches touch.
    """
    files = find_changes(deliveries, warehouse, last)
    fresh = [f for f in files if f.action != UNCHANGED]
    for f in fresh:
        check_conformable(deliveries[f.feed].read(f.feed.file_name(*f.month), check=False).schema, f.feed)
    if fresh:
        _record(warehouse, [(f.key, None, None) for f in fresh])
        batches = [(f.feed, f.key) for f in fresh]
        months: dict[FeedSpec, list[Month]] = {}
        for f in fresh:
            months.setdefault(f.feed, []).append(f.month)
        run_all([task for feed, some in months.items() for task in landing_tasks(deliveries[feed], warehouse, feed, some)], max_concurrent)
        every_feed = {f.name: f for f in [*FEEDS.values(), *deliveries]}.values()
        with warehouse.changes() as draft:
            old = dates_of(draft, batches)
            run_all([lambda f=f: load_from_landing(draft, f.feed, f.month, clock) for f in fresh], max_concurrent)
            catch_up(draft, every_feed, old | dates_of(draft, batches), clock)
    _, known = _loaded(warehouse)
    _record(warehouse, [(f.key, f.stamp, f.fingerprint) for f in files if known.get(f.key, ())[:2] != (f.stamp, f.fingerprint)])
    return files


def _record(warehouse: Warehouse, rows: list[tuple[str, str | None, str | None]]) -> None:
    if rows:
        turn = _loaded(warehouse)[0] + 1
        records = warehouse.spark.createDataFrame([(key, turn, *rest) for key, *rest in rows], LOADED)
        records.coalesce(1).write.mode("append").parquet(warehouse.table_path("loads", "files"))
