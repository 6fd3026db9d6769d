"""Building blocks of the reference SQL that the jobs are tested against.

The reference statements run on DuckDB over the delivery tables registered
as views ``yellow_trips``, ``green_trips`` and ``yellow_resend``. They state
each job's result independently of the Spark code: the gate as a plain
conjunction, sums in whole millionths, and ratios rounded half away from zero by
integer division.
"""

from __future__ import annotations

from farebox.feeds import GREEN, GUARDED_COLUMNS, YELLOW, FeedSpec
from farebox.functions.months import month_range

GATE = " AND ".join(f"{c} >= 0" for c in GUARDED_COLUMNS)

TABLES = {YELLOW: "yellow_trips", GREEN: "green_trips"}


def file_list(feed: FeedSpec, first: str = "2023-01", last: str = "2023-05", skip: tuple = ()) -> str:
    """SQL list of the file names of a month range, leaving out ``skip`` months."""
    names = [feed.file_name(m.year, m.month) for m in month_range(first, last) if str(m) not in skip]
    return "(" + ", ".join(f"'{n}'" for n in names) + ")"


def batch_key(col: str = "source_file") -> str:
    return f"replace(replace({col}, '.parquet', ''), '-', '_')"


def units(col: str) -> str:
    """A decimal-valued double as whole millionths."""
    return f"CAST(round({col} * 1000000) AS HUGEINT)"


def from_units(expr: str) -> str:
    return f"CAST({expr} AS DOUBLE) / 1000000"


def ratio(units_sum: str, count: str) -> str:
    """units_sum / count to two decimals, rounded half away from zero, as DOUBLE."""
    return (
        f"CAST(sign({units_sum}) * ((2 * abs({units_sum}) + 10000 * ({count})) // (20000 * ({count}))) AS DOUBLE) / 100"
    )


def bronze(feed: FeedSpec, first: str = "2023-01", last: str = "2023-05", table: str | None = None) -> str:
    """Gated rows of a feed's files in the range, with pickup date and batch key."""
    return (
        f"SELECT *, CAST({feed.pickup} AS DATE) AS {feed.pickup_date}, {batch_key()} AS transient_table_name "
        f"FROM {table or TABLES[feed]} WHERE source_file IN {file_list(feed, first, last)} AND {GATE}"
    )


def canonical(feed: FeedSpec, source: str) -> str:
    """Canonical trip columns of a bronze relation ``source``."""
    return (
        f"SELECT VendorID AS vendor_id, passenger_count, total_amount, {feed.pickup_date} AS pickup_date, "
        f"{feed.pickup} AS pickup_datetime, {feed.dropoff} AS dropoff_datetime, '{feed.color}' AS color, "
        f"transient_table_name FROM {source}"
    )


def layers(first: str = "2023-01", last: str = "2023-05", yellow_bronze: str | None = None) -> str:
    """WITH-list: green_bronze, yellow_bronze, silver and gold_units (sums in millionths)."""
    yb = yellow_bronze or bronze(YELLOW, first, last)
    return f"""
green_bronze AS ({bronze(GREEN, first, last)}),
yellow_bronze AS ({yb}),
silver AS ({canonical(GREEN, 'green_bronze')} UNION ALL {canonical(YELLOW, 'yellow_bronze')}),
gold_units AS (
  SELECT pickup_date, CAST(hour(pickup_datetime) AS INT) AS pickup_hour, color,
         count(*) AS quantity,
         sum({units('total_amount')}) AS amount_units,
         sum({units('passenger_count')}) AS passenger_units
  FROM silver GROUP BY ALL
)"""


def corrected_yellow_bronze(last: str = "2023-05") -> str:
    """Yellow bronze with March 2023 replaced by the gated rows of the re-delivery."""
    cols = ", ".join(YELLOW.column_names)
    return (
        f"SELECT {cols}, CAST(tpep_pickup_datetime AS DATE) AS tpep_pickup_date, transient_table_name FROM ("
        f"SELECT {cols}, {batch_key()} AS transient_table_name FROM yellow_trips "
        f"WHERE source_file IN {file_list(YELLOW, last=last, skip=('2023-03',))} AND {GATE} "
        f"UNION ALL SELECT {cols}, 'yellow_tripdata_2023_03' AS transient_table_name FROM yellow_resend WHERE {GATE})"
    )


GOLD_COLUMNS = (
    "pickup_date, pickup_hour, color, quantity, "
    f"{from_units('amount_units')} AS total_amount, {from_units('passenger_units')} AS passenger_count"
)
