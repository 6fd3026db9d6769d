"""Data-quality jobs over deliveries and bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.feeds import GREEN, YELLOW
from farebox.jobs import DEFAULT_FIRST, DEFAULT_LAST, bronze_views, resend_delivery, sql, trip_deliveries
from farebox.operators import quality as q
from farebox.operators.conform import conform


def _bronze(spark: SparkSession, deliveries_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST):
    return bronze_views(spark, deliveries_dir, first, last)


def reversed_trip_alerts(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Reversed trips per bronze table: exactly one row per feed."""
    b = _bronze(spark, deliveries_dir)
    return q.reversed_trip_count(b[GREEN], GREEN).unionByName(q.reversed_trip_count(b[YELLOW], YELLOW))


def reversed_trips(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Every reversed bronze trip of both fleets, for follow-up."""
    b = _bronze(spark, deliveries_dir)
    return q.reversed_trips(b[GREEN], GREEN).unionByName(q.reversed_trips(b[YELLOW], YELLOW))


def reversed_trips_by_batch(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Reversed and equal-time trips per bronze batch."""
    b = _bronze(spark, deliveries_dir)
    return q.reversed_trips_by_batch(b[GREEN], GREEN).unionByName(q.reversed_trips_by_batch(b[YELLOW], YELLOW))


def daily_reversed_trip_counts(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Reversed trips per bronze table and pickup date, for dates that have any."""
    b = _bronze(spark, deliveries_dir)
    return q.daily_reversed_trip_counts(b[GREEN], GREEN).unionByName(q.daily_reversed_trip_counts(b[YELLOW], YELLOW))


def batch_lineage_summary(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Rows and pickup-date span per bronze batch."""
    b = _bronze(spark, deliveries_dir)
    return q.batch_lineage_summary(b[GREEN], GREEN).unionByName(q.batch_lineage_summary(b[YELLOW], YELLOW))


def out_of_month_rows_by_batch(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Rows per delivered file picked up before, after or outside its month."""
    d = trip_deliveries(spark, deliveries_dir)
    return q.out_of_month_rows(d[YELLOW].table(), YELLOW).unionByName(q.out_of_month_rows(d[GREEN].table(), GREEN))


def late_arrivals_by_batch(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Rows per delivered file that pass the gate and were picked up more than a day before its month."""
    d = trip_deliveries(spark, deliveries_dir)
    late = [q.late_arrivals(d[f].table(), f) for f in (YELLOW, GREEN)]
    return late[0].unionByName(late[1])


def compare_redelivery(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Trips per pickup date that stay, go and come when March 2023 is replaced by its re-delivery."""
    old = trip_deliveries(spark, deliveries_dir)[YELLOW].read(YELLOW.file_name(2023, 3))
    new = resend_delivery(spark, deliveries_dir).table()
    return q.compare_deliveries(conform(old, YELLOW), conform(new, YELLOW), YELLOW)


def exact_duplicate_rows(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Rows, distinct rows and repeated rows per delivery of all three delivery tables."""
    d = trip_deliveries(spark, deliveries_dir)
    return (
        q.exact_duplicate_rows(d[YELLOW].table(), "yellow_trips")
        .unionByName(q.exact_duplicate_rows(d[GREEN].table(), "green_trips"))
        .unionByName(q.exact_duplicate_rows(resend_delivery(spark, deliveries_dir).table(), "yellow_resend"))
    )


def _per_feed(template: str) -> str:
    return " UNION ALL ".join(
        template.format(
            name=f.name, color=f.color, pickup=f.pickup, dropoff=f.dropoff, date=f.pickup_date, bronze=sql.bronze(f)
        )
        for f in (GREEN, YELLOW)
    )


_MONTH = r"'_(\d{4})-(\d{2})\.parquet$'"
_FILE_START = (
    f"make_timestamp(CAST(regexp_extract(source_file, {_MONTH}, 1) AS BIGINT), "
    f"CAST(regexp_extract(source_file, {_MONTH}, 2) AS BIGINT), 1, 0, 0, 0)"
)

# Reference statements (DuckDB over the delivery tables) for the jobs above.
REVERSED_TRIP_ALERTS_SQL = _per_feed(
    "SELECT '{name}' AS bronze_table, CAST(count_if({pickup} > {dropoff}) AS BIGINT) AS reversed_trips FROM ({bronze})"
)

REVERSED_TRIPS_SQL = _per_feed(
    "SELECT '{color}' AS color, transient_table_name, VendorID AS vendor_id, {pickup} AS pickup_datetime, "
    "{dropoff} AS dropoff_datetime, CAST((epoch_us({pickup}) - epoch_us({dropoff})) // 60000000 AS BIGINT) "
    "AS minutes_reversed, total_amount FROM ({bronze}) WHERE {pickup} > {dropoff}"
)

REVERSED_TRIPS_BY_BATCH_SQL = _per_feed(
    "SELECT transient_table_name, CAST(count_if({pickup} > {dropoff}) AS BIGINT) AS reversed_trips, "
    "CAST(count_if({pickup} = {dropoff}) AS BIGINT) AS equal_times FROM ({bronze}) GROUP BY ALL"
)

DAILY_REVERSED_TRIP_COUNTS_SQL = _per_feed(
    "SELECT '{name}' AS bronze_table, {date} AS pickup_date, count(*) AS reversed_trips "
    "FROM ({bronze}) WHERE {pickup} > {dropoff} GROUP BY ALL"
)

BATCH_LINEAGE_SUMMARY_SQL = _per_feed(
    "SELECT transient_table_name, count(*) AS rows, min({date}) AS first_pickup_date, max({date}) AS last_pickup_date, "
    "count(DISTINCT {date}) AS pickup_dates, CAST(count_if({date} IS NULL) AS BIGINT) AS null_pickup_rows "
    "FROM ({bronze}) GROUP BY ALL"
)

OUT_OF_MONTH_ROWS_BY_BATCH_SQL = " UNION ALL ".join(
    f"SELECT {sql.batch_key()} AS transient_table_name, count(*) AS rows, "
    f"CAST(count_if({f.pickup} < {_FILE_START}) AS BIGINT) AS before_month, "
    f"CAST(count_if({f.pickup} >= {_FILE_START} + INTERVAL 1 MONTH) AS BIGINT) AS after_month, "
    f"CAST(count_if({f.pickup} IS NULL) AS BIGINT) AS null_pickup FROM {sql.TABLES[f]} GROUP BY ALL"
    for f in (YELLOW, GREEN)
)

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, source_file, CAST(sum(c) AS BIGINT) AS rows, count(*) AS distinct_rows, "
    f"CAST(count_if(c > 1) AS BIGINT) AS repeated_groups "
    f"FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL) GROUP BY source_file"
    for t in ("yellow_trips", "green_trips", "yellow_resend")
)

LATE_ARRIVALS_BY_BATCH_SQL = " UNION ALL ".join(
    f"SELECT {sql.batch_key()} AS transient_table_name, CAST(count_if(late) AS BIGINT) AS late_rows, "
    f"min(CASE WHEN late THEN CAST({f.pickup} AS DATE) END) AS earliest_pickup_date FROM "
    f"(SELECT *, {f.pickup} < {_FILE_START} - INTERVAL 1 DAY AND {sql.GATE} AS late FROM {sql.TABLES[f]}) GROUP BY ALL"
    for f in (YELLOW, GREEN)
)

_COMPARED = ", ".join(YELLOW.column_names)
COMPARE_REDELIVERY_SQL = f"""
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, CAST(sum(least(o, n)) AS BIGINT) AS kept_rows,
       CAST(sum(o - least(o, n)) AS BIGINT) AS removed_rows, CAST(sum(n - least(o, n)) AS BIGINT) AS added_rows
FROM (SELECT {_COMPARED}, sum(o) AS o, sum(n) AS n FROM (
        SELECT {_COMPARED}, 1 AS o, 0 AS n FROM yellow_trips WHERE source_file = '{YELLOW.file_name(2023, 3)}'
        UNION ALL SELECT {_COMPARED}, 0 AS o, 1 AS n FROM yellow_resend) GROUP BY {_COMPARED})
GROUP BY 1"""
