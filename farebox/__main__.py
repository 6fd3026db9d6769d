"""Command line for scheduled runs: ``python -m farebox <command> ...`` or via spark-submit.

Commands work on a folder of delivered files (``{feed}_{YYYY}-{MM}.parquet``)
and a warehouse folder:

``refresh``  land, load bronze, rebuild silver and gold for a month range
``update``   find the files that are new or changed and carry only those through all layers
``reload``   replace one batch from a corrected file, then refresh only the dates it touches
``compact``  rewrite a feed's bronze into fewer, larger files
``alerts``   count reversed trips in each bronze table, log and print the counts
``answer``   print an answer computed from the gold table
``stream``   process newly arrived files once (``availableNow``) into a streamed table
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import functions as F

from farebox.feeds import FEEDS, feed
from farebox.operators.rollup import (
    monthly_average_amount,
    monthly_fare_by_fleet,
    passengers_by_day_hour,
    passengers_by_hour_of_day,
)
from farebox.session import build_session

STREAMS = ("bronze", "silver", "rollup", "alerts", "gate-counts", "monthly-fare")

ANSWERS = {
    "monthly-average-fare": lambda gold, a: monthly_average_amount(gold, a.color, a.first, a.last),
    "passengers-by-day-hour": lambda gold, a: passengers_by_day_hour(gold, a.from_date, a.to_date),
    "passengers-by-hour": lambda gold, a: passengers_by_hour_of_day(gold, a.from_date, a.to_date),
    "monthly-fare-by-fleet": lambda gold, a: monthly_fare_by_fleet(gold),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="farebox", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = p.add_subparsers(dest="command", required=True)

    r = sub.add_parser("refresh", help="land, bronze, silver and gold for a month range")
    r.add_argument("--files", required=True, help="folder of delivered monthly files")
    r.add_argument("--warehouse", required=True)
    r.add_argument("--first", default="2023-01")
    r.add_argument("--last", default="2023-05")
    r.add_argument("--feeds", nargs="+", default=sorted(FEEDS), help="feed names or colours")
    r.add_argument("--no-landing", action="store_true", help="load bronze straight from the files")
    r.add_argument("--incremental", action="store_true", help="rewrite only the silver and gold dates the batches touch")

    r.add_argument("--register", action="store_true", help="enter the layers in the session's catalog")

    u = sub.add_parser("update", help="load only files that are new or changed")
    u.add_argument("--files", required=True, help="folder of delivered monthly files")
    u.add_argument("--warehouse", required=True)

    b = sub.add_parser("reload", help="replace one batch from a corrected file")
    b.add_argument("--file", required=True, help="the corrected delivery (a Parquet file or folder)")
    b.add_argument("--warehouse", required=True)
    b.add_argument("--feed", required=True)
    b.add_argument("--month", required=True, help="YYYY-MM of the batch to replace")

    c = sub.add_parser("compact", help="rewrite a feed's bronze into fewer files")
    c.add_argument("--warehouse", required=True)
    c.add_argument("--feed", required=True)

    q = sub.add_parser("alerts", help="count reversed trips in stored bronze and log the counts")
    q.add_argument("--warehouse", required=True)
    q.add_argument("--feeds", nargs="+", default=sorted(FEEDS), help="feed names or colours")

    a = sub.add_parser("answer", help="print an answer from the gold table")
    a.add_argument("name", choices=sorted(ANSWERS))
    a.add_argument("--warehouse", required=True)
    a.add_argument("--color", default="yellow")
    a.add_argument("--first", default="2023-01")
    a.add_argument("--last", default="2023-05")
    a.add_argument("--from-date", type=dt.date.fromisoformat, default=dt.date(2023, 5, 1))
    a.add_argument("--to-date", type=dt.date.fromisoformat, default=dt.date(2023, 5, 31))

    s = sub.add_parser("stream", help="process newly arrived files once into a streamed table")
    s.add_argument("target", choices=sorted(STREAMS))
    s.add_argument("--inbox", action="append", required=True, metavar="FEED=FOLDER", help="repeat per feed")
    s.add_argument("--output", required=True, help="table the stream appends to or keeps current; for bronze, the warehouse")
    s.add_argument("--checkpoint", required=True, help="shared folder keeping the stream's progress")
    return p


def _run_stream(spark, args) -> None:
    from farebox.sources.warehouse import Warehouse
    from farebox.streaming import ingest

    inboxes = {}
    for item in args.inbox:
        name, _, folder = item.partition("=")
        inboxes[feed(name)] = folder
    if args.target in ("bronze", "monthly-fare"):
        (spec, inbox), *rest = inboxes.items()
        if rest:
            raise SystemExit(f"{args.target} streams take one feed; start one per feed")
        if args.target == "bronze":
            ingest.ingest_bronze(Warehouse(spark, args.output), inbox, spec, args.checkpoint)
        else:
            ingest.maintain_monthly_average_fare(spark, inbox, spec, args.output, args.checkpoint)
    elif args.target == "silver":
        ingest.ingest_silver(spark, inboxes, args.output, args.checkpoint)
    elif args.target == "rollup":
        ingest.maintain_hourly_rollup(spark, inboxes, args.output, args.checkpoint)
    elif args.target == "alerts":
        ingest.maintain_reversed_alerts(spark, inboxes, args.output, args.checkpoint)
    else:
        ingest.maintain_gate_counts(spark, inboxes, args.output, args.checkpoint)


def main(argv: list[str] | None = None) -> int:
    from farebox.functions.months import parse_month
    from farebox.plans.alerts import log_reversed_trips, read_alerts
    from farebox.plans.bronze import compact_bronze
    from farebox.plans.changes import load_changed_files
    from farebox.plans.refresh import refresh_all_layers, reload_batch
    from farebox.sources.deliveries import FileDirectory
    from farebox.sources.warehouse import Warehouse

    args = parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"farebox-{args.command}")
    if args.command == "stream":
        _run_stream(spark, args)
        return 0
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "refresh":
        files = FileDirectory(spark, args.files)
        chosen = [feed(f) for f in args.feeds]
        refresh_all_layers(
            {f: files for f in chosen},
            warehouse,
            args.first,
            args.last,
            land=not args.no_landing,
            incremental=args.incremental,
        )
        if args.register:
            warehouse.register_tables(chosen)
    elif args.command == "update":
        files = FileDirectory(spark, args.files)
        for f in load_changed_files({f: files for f in FEEDS.values()}, warehouse):
            print(f.key, f.action, sep="\t")
    elif args.command == "reload":
        spec, m = feed(args.feed), parse_month(args.month)
        corrected = spark.read.parquet(args.file)
        touched = reload_batch(
            warehouse, spec, spec.batch_key(m.year, m.month), corrected, update_layers=True, feeds=FEEDS.values()
        )
        print(f"replaced {spec.batch_key(m.year, m.month)}; refreshed {len(touched)} date(s)")
    elif args.command == "compact":
        compact_bronze(warehouse, feed(args.feed))
    elif args.command == "alerts":
        run = log_reversed_trips(warehouse, map(feed, args.feeds))
        for row in read_alerts(warehouse).where(F.col("run") == run).orderBy("bronze_table").collect():
            print(row["bronze_table"], row["reversed_trips"], sep="\t")
    else:
        answer = ANSWERS[args.name](warehouse.read_gold(), args)
        print(*answer.columns, sep="\t")
        for row in answer.toLocalIterator():
            print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
