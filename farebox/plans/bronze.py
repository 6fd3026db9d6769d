"""Bronze: conformed, gated rows of each feed with lineage.

The bronze table of a feed lives at ``bronze/{feed}`` and is partitioned by
batch key, then pickup date. A batch is the set of rows that came in one
file, whatever their own dates. Loading a batch replaces exactly that batch's
old rows - also on dates the new delivery no longer has - and leaves other
batches alone even on shared dates. Readers see the old rows until all new ones
are there.

Conformance runs while the plan is built, so a delivery that lacks a declared
column fails before the old batch is touched.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, FeedSpec
from farebox.functions.months import Month, batch_key_from_file, month_range
from farebox.operators.conform import conform
from farebox.operators.gate import apply_gate
from farebox.operators.lineage import add_lineage
from farebox.sources.deliveries import SOURCE_FILE, Deliveries
from farebox.sources.warehouse import NO_DATE, Warehouse, bronze_layer, date_dir
from farebox.plans.concurrent import DEFAULT_CONCURRENCY, run_all
from farebox.plans.landing import land_files, require_files


def bronze_rows(raw: DataFrame, feed: FeedSpec, batch_key: Column, clock: Column | None = None) -> DataFrame:
    """Conform, gate and tag one delivered file (or several of one layout)."""
    keep = (SOURCE_FILE,) if SOURCE_FILE in raw.columns else ()
    conformed = conform(raw, feed, keep=keep)
    return add_lineage(apply_gate(conformed, feed), feed, batch_key, clock)


def bronze_view(
    source: Deliveries, feed: FeedSpec, first, last, clock: Column | None = None, check: bool = True
) -> DataFrame:
    """Bronze rows of a month range computed on the fly, without writing.

    Files that share a layout are read in one scan and keyed by their
    ``source_file``; files of different layouts are conformed one by one
    before the union, because a multi-file read cannot reconcile types.
    """
    names = [feed.file_name(m.year, m.month) for m in month_range(first, last)]
    if check:
        source.require(names)
    if not names:
        return source.spark.createDataFrame([], feed.bronze_schema)
    parts = [bronze_rows(raw, feed, batch_key_from_file(SOURCE_FILE), clock) for raw in source.scan(names)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_batch(warehouse: Warehouse, feed: FeedSpec, key: str, rows: DataFrame) -> None:
    """Replace batch ``key`` of the feed's bronze table with ``rows`` (bronze layout)."""
    dealt = rows.drop(BATCH_KEY).hint("rebalance", feed.pickup_date)
    warehouse.replace_part(bronze_layer(feed), key, dealt, feed.pickup_date)


def replace_batch(
    warehouse: Warehouse, feed: FeedSpec, key: str, raw: DataFrame, clock: Column | None = None
) -> None:
    """Load one delivered file as batch ``key``: validate, conform, gate, tag, replace."""
    rows = bronze_rows(raw, feed, F.lit(key), clock)
    write_batch(warehouse, feed, key, rows)


def delete_batch(warehouse: Warehouse, feed: FeedSpec, key: str) -> None:
    """Remove every row of batch ``key``, whatever its date. An absent key changes nothing."""
    warehouse.drop_part(bronze_layer(feed), key)


def load_month(
    source: Deliveries,
    warehouse: Warehouse,
    feed: FeedSpec,
    month: Month,
    clock: Column | None = None,
    check: bool = True,
) -> str:
    """Load one month's file straight from its delivery; returns the batch key."""
    key = feed.batch_key(month.year, month.month)
    raw = source.read(feed.file_name(month.year, month.month), check=check)
    replace_batch(warehouse, feed, key, raw, clock)
    return key


def load_from_landing(warehouse: Warehouse, feed: FeedSpec, month: Month, clock: Column | None = None) -> str:
    """Load one month from its landing table; returns the batch key."""
    key = feed.batch_key(month.year, month.month)
    replace_batch(warehouse, feed, key, warehouse.read_landing(key), clock)
    return key


def backfill(
    deliveries: Mapping[FeedSpec, Deliveries],
    warehouse: Warehouse,
    first,
    last,
    feeds: Iterable[FeedSpec] | None = None,
    clock: Column | None = None,
    land: bool = True,
    max_concurrent: int = DEFAULT_CONCURRENCY,
) -> list[str]:
    """Load every feed for each month of an inclusive range; other months stay as they are.

    All files are checked first. With ``land`` each file is copied to landing
    and bronze is loaded from that copy, as a full refresh does. Up to
    ``max_concurrent`` batches load at once, and readers see all of them from
    the same moment on. A range whose first month is after its last loads nothing.
    """
    chosen = {f: deliveries[f] for f in (feeds or deliveries)}
    require_files(chosen, first, last)
    if land:
        land_files(chosen, warehouse, first, last, max_concurrent=max_concurrent, check=False)
    return load_batches(chosen, warehouse, month_range(first, last), clock, land, max_concurrent)


def load_batches(
    deliveries: Mapping[FeedSpec, Deliveries], warehouse: Warehouse, months: list[Month], clock: Column | None, landed: bool, max_concurrent: int
) -> list[str]:
    """Load these months of all feeds into bronze side by side, from their landing tables or straight from the deliveries."""
    with warehouse.changes() as draft:

        def load(feed: FeedSpec, source: Deliveries, month: Month) -> str:
            if landed:
                return load_from_landing(draft, feed, month, clock)
            return load_month(source, draft, feed, month, clock, check=False)

        return run_all([lambda f=f, s=s, m=m: load(f, s, m) for f, s in deliveries.items() for m in months], max_concurrent)


def compact_bronze(warehouse: Warehouse, feed: FeedSpec, target_file_bytes: int = 128 * 1024 * 1024) -> None:
    """Rewrite each batch of the feed's bronze table into fewer, larger files.

    Rows, partitioning and load times are unchanged. Each (batch, date)
    partition gets ``min(files now, ceil(bytes / target))`` files: rows are
    spread over that many buckets by their place in the old files, so a large
    date is still written by several tasks, even if most of it is copies of
    one row, and no partition ends with more files than it had. Batches whose
    partitions have no file to spare are left alone. Readers keep the old files
    until all new ones are complete, so a compaction that stops loses nothing.
    """
    layer = bronze_layer(feed)
    with warehouse.changes() as draft:
        stored = draft.read_layer(layer, file=F.col("_metadata.file_path"), bytes=F.col("_metadata.file_size"))
        files = stored.groupBy(BATCH_KEY, feed.pickup_date, "file").agg(F.first("bytes").alias("bytes"))
        sizes = files.groupBy(BATCH_KEY, feed.pickup_date).agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes")).collect()
        targets: dict[str, dict[str, int]] = {}
        spare = set()
        for batch, date, n_files, size in sizes:
            want = min(n_files, math.ceil(size / target_file_bytes))
            targets.setdefault(batch, {})[date_dir(date)] = want
            if want < n_files:
                spare.add(batch)
        for batch in sorted(spare):
            rows = draft.read_layer(layer, row=F.xxhash64("_metadata.file_path", "_metadata.row_index")).where(F.col(BATCH_KEY) == batch)
            buckets = F.create_map(*[F.lit(x) for pair in targets[batch].items() for x in pair])
            n_files = F.element_at(buckets, F.coalesce(F.col(feed.pickup_date).cast("string"), F.lit(NO_DATE)))
            dealt = rows.repartition(sum(targets[batch].values()), F.col(feed.pickup_date), F.pmod("row", n_files))
            draft.replace_part(layer, batch, dealt.drop(BATCH_KEY, "row"), feed.pickup_date)
