"""Jobs that load, reload, delete and compact bronze batches."""

from __future__ import annotations

import threading
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import BATCH_KEY, GREEN, YELLOW, FeedSpec
from farebox.functions.exact import exact_sum
from farebox.functions.months import month_range
from farebox.jobs import DEFAULT_FIRST, DEFAULT_LAST, resend_delivery, sql, trip_deliveries
from farebox.operators.rollup import sum_by
from farebox.plans.alerts import log_reversed_trips, read_alerts
from farebox.plans.bronze import backfill, compact_bronze, delete_batch
from farebox.plans.refresh import reload_batch
from farebox.sources.warehouse import Warehouse


def batch_date_totals(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rows and exact amount per (batch, pickup date) of a bronze table."""
    return sum_by(bronze, [BATCH_KEY, feed.pickup_date], ["total_amount"])


def loaded_bronze(spark: SparkSession, deliveries_dir: str, feeds=(GREEN, YELLOW), first=DEFAULT_FIRST, last=DEFAULT_LAST) -> Warehouse:
    """A fresh warehouse with bronze of ``feeds`` loaded for the range."""
    warehouse = Warehouse.scratch(spark, "bronze")
    deliveries = trip_deliveries(spark, deliveries_dir)
    backfill(deliveries, warehouse, first, last, feeds=feeds)
    return warehouse


def load_bronze_batches(spark: SparkSession, deliveries_dir: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """Load every batch of both feeds into bronze twice, the second time feeds in the other order.

    Returns yellow bronze read back; reloading replaces each batch exactly, so
    the rows equal one load.
    """
    warehouse = Warehouse.scratch(spark, "bronze")
    deliveries = trip_deliveries(spark, deliveries_dir)
    backfill(deliveries, warehouse, first, last)
    backfill({YELLOW: deliveries[YELLOW], GREEN: deliveries[GREEN]}, warehouse, first, last)
    return warehouse.read_bronze(YELLOW)


def green_bronze_rows(spark: SparkSession, deliveries_dir: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """The green bronze table as the load writes it."""
    return loaded_bronze(spark, deliveries_dir, feeds=(GREEN,), first=first, last=last).read_bronze(GREEN)


def backfill_month_range(spark: SparkSession, deliveries_dir: str, first: str = "2023-04", last: str = "2023-06") -> DataFrame:
    """Bronze loaded for January to May, then backfilled for ``first`` to ``last``.

    Returns rows per batch of both bronze tables afterwards: months inside the
    backfill are replaced, not doubled; months outside it are untouched.
    """
    warehouse = loaded_bronze(spark, deliveries_dir)
    backfill(trip_deliveries(spark, deliveries_dir), warehouse, first, last)
    parts = [
        warehouse.read_bronze(f).groupBy(BATCH_KEY).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(f.name).alias("bronze_table"), BATCH_KEY, "rows")
        for f in (GREEN, YELLOW)
    ]
    return parts[0].unionByName(parts[1])


def delete_batch_report(spark: SparkSession, deliveries_dir: str, key: str = "yellow_tripdata_2023_02") -> DataFrame:
    """Yellow bronze after removing one batch by key, as rows and amount per (batch, date)."""
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=(YELLOW,))
    delete_batch(warehouse, YELLOW, key)
    return batch_date_totals(warehouse.read_bronze(YELLOW), YELLOW)


def reload_corrected_batch(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Yellow bronze after March 2023 is reloaded from its older-layout re-delivery."""
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=(YELLOW,))
    resend = resend_delivery(spark, deliveries_dir).read(YELLOW.file_name(2023, 3))
    reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 3), resend)
    return batch_date_totals(warehouse.read_bronze(YELLOW), YELLOW)


def compact_bronze_files(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Yellow bronze compacted into fewer files per partition; same rows per (batch, date)."""
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=(YELLOW,))
    compact_bronze(warehouse, YELLOW)
    return batch_date_totals(warehouse.read_bronze(YELLOW), YELLOW)


def add_bronze_column(spark: SparkSession, deliveries_dir: str, column: str = "cbd_congestion_fee") -> DataFrame:
    """Rows and fees per yellow batch after bronze gains a fee that only March's re-delivery carries.

    Batches stored before keep their files; they read as NULL in the new column.
    """
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=(YELLOW,))
    wider = YELLOW.with_optional(column, T.DoubleType())
    resend = resend_delivery(spark, deliveries_dir).read(YELLOW.file_name(2023, 3))
    reload_batch(warehouse, wider, YELLOW.batch_key(2023, 3), resend)
    backfill({wider: trip_deliveries(spark, deliveries_dir)[YELLOW]}, warehouse, "2023-06", "2023-06")
    return warehouse.read_bronze(wider).groupBy(BATCH_KEY).agg(
        F.count("*").alias("rows"), F.count(column).alias("fee_rows"), exact_sum(column).alias("fee_total")
    )


def log_bronze_alerts(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """The alert log after a run for each month loaded and one after March's yellow batch is replaced."""
    warehouse = Warehouse.scratch(spark, "alerts")
    deliveries = trip_deliveries(spark, deliveries_dir)
    for month in month_range(DEFAULT_FIRST, DEFAULT_LAST):
        backfill(deliveries, warehouse, month, month)
        log_reversed_trips(warehouse, (GREEN, YELLOW))
    resend = resend_delivery(spark, deliveries_dir).read(YELLOW.file_name(2023, 3))
    reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 3), resend)
    log_reversed_trips(warehouse, (GREEN, YELLOW))
    return read_alerts(warehouse)


def _batch_date_totals(source: str, date_col: str = "tpep_pickup_date") -> str:
    return (
        f"SELECT transient_table_name, {date_col}, count(*) AS rows, "
        f"{sql.from_units('sum(' + sql.units('total_amount') + ')')} AS total_amount FROM ({source}) GROUP BY ALL"
    )


# Reference statements (DuckDB over the delivery tables) for the jobs above.
BATCH_ROWS_AFTER_BACKFILL_SQL = f"""SELECT 'green_tripdata' AS bronze_table, transient_table_name, count(*) AS rows
FROM ({sql.bronze(GREEN, '2023-01', '2023-06')}) GROUP BY ALL
UNION ALL
SELECT 'yellow_tripdata' AS bronze_table, transient_table_name, count(*) AS rows
FROM ({sql.bronze(YELLOW, '2023-01', '2023-06')}) GROUP BY ALL"""

YELLOW_BATCH_TOTALS_SQL = _batch_date_totals(sql.bronze(YELLOW))

YELLOW_BATCH_TOTALS_WITHOUT_FEBRUARY_SQL = _batch_date_totals(
    sql.bronze(YELLOW) + " AND source_file <> 'yellow_tripdata_2023-02.parquet'"
)

YELLOW_BATCH_TOTALS_WITH_CORRECTED_MARCH_SQL = _batch_date_totals(sql.corrected_yellow_bronze())


def atomic_batch_replace(spark: SparkSession, deliveries_dir: str, reads: int = 40) -> DataFrame:
    """Replace yellow March 2023 with its re-delivery while a reader keeps counting it.

    A reader thread counts the March batch before, during and after the
    replacement. Returns one row per distinct count seen: how often it was seen
    and whether it is the whole old batch, the whole new one, or neither (which
    would mean a reader saw a gap or both).
    """
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=(YELLOW,))
    key = YELLOW.batch_key(2023, 3)

    def march() -> int:
        return warehouse.read_bronze(YELLOW).where(F.col(BATCH_KEY) == key).count()

    old_rows = march()
    seen: list[int] = []
    stop = threading.Event()

    def reader() -> None:
        while not stop.is_set() or len(seen) < reads:
            seen.append(march())

    thread = threading.Thread(target=reader)
    thread.start()
    try:
        reload_batch(warehouse, YELLOW, key, resend_delivery(spark, deliveries_dir).read(YELLOW.file_name(2023, 3)))
        new_rows = march()
    finally:
        stop.set()
        thread.join()

    def label(n: int) -> str:
        return "old" if n == old_rows else "new" if n == new_rows else "neither"

    counts = Counter([*seen, new_rows])
    return spark.createDataFrame(
        [(n, c, label(n)) for n, c in sorted(counts.items())], "march_rows long, observations long, batch_state string"
    )


def bronze_delivery_reconciliation(
    spark: SparkSession, deliveries_dir: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST
) -> DataFrame:
    """After loading bronze, compare each batch with its delivered file.

    One row per batch of both feeds: rows delivered, rows the gate rejects,
    and rows stored in bronze; a correct load stores exactly the delivered
    rows minus the rejected ones.
    """
    from farebox.operators.quality import delivery_bronze_reconciliation

    warehouse = loaded_bronze(spark, deliveries_dir, first=first, last=last)
    deliveries = trip_deliveries(spark, deliveries_dir)
    names = {f: [f.file_name(m.year, m.month) for m in month_range(first, last)] for f in (GREEN, YELLOW)}
    delivered = {f: deliveries[f].table().where(F.col("source_file").isin(names[f])) for f in (GREEN, YELLOW)}
    return delivery_bronze_reconciliation(delivered, {f: warehouse.read_bronze(f) for f in (GREEN, YELLOW)})


BRONZE_DELIVERY_RECONCILIATION_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS bronze_table, {sql.batch_key()} AS transient_table_name, count(*) AS rows_delivered, "
    f"CAST(count_if(NOT coalesce({sql.GATE}, false)) AS BIGINT) AS rows_rejected, "
    f"CAST(count_if(coalesce({sql.GATE}, false)) AS BIGINT) AS rows_in_bronze "
    f"FROM {sql.TABLES[f]} WHERE source_file IN {sql.file_list(f)} GROUP BY ALL"
    for f in (GREEN, YELLOW)
)

YELLOW_FEES_BY_BATCH_SQL = f"""SELECT transient_table_name, count(*) AS rows, count(fee) AS fee_rows,
       {sql.from_units('sum(' + sql.units('fee') + ')')} AS fee_total FROM (
  SELECT {sql.batch_key()} AS transient_table_name, CAST(NULL AS DOUBLE) AS fee FROM yellow_trips
  WHERE source_file IN {sql.file_list(YELLOW, last='2023-06', skip=('2023-03',))} AND {sql.GATE}
  UNION ALL SELECT 'yellow_tripdata_2023_03', cbd_congestion_fee FROM yellow_resend WHERE {sql.GATE})
GROUP BY ALL"""


def _reversed_after(run: int) -> str:
    """Reversed trips of both bronze tables after the loads of months 1 to ``run``, the sixth run being the correction."""
    last = f"2023-{min(run, 5):02d}"
    sources = {GREEN: sql.bronze(GREEN, last=last), YELLOW: sql.corrected_yellow_bronze() if run > 5 else sql.bronze(YELLOW, last=last)}
    return " UNION ALL ".join(
        f"SELECT {run} AS run, '{f.name}' AS bronze_table, count_if({f.pickup} > {f.dropoff})::BIGINT AS reversed_trips FROM ({source})"
        for f, source in sources.items()
    )


# Without the time of each run.
REVERSED_TRIP_LOG_SQL = " UNION ALL ".join(map(_reversed_after, range(1, 7)))
