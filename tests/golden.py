"""Hand-made trips with known fates, written as one real file per feed and month.

Every row below is invented for the tests. Unless a row says otherwise,
VendorID is 1, the other guarded columns are 0.0 and the rest are NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from farebox.feeds import GREEN, GUARDED_COLUMNS, YELLOW, FeedSpec

T = dt.datetime

# (row, feed, file month, pickup, dropoff, passengers, total, overrides)
GOLDEN = [
    ("y1", YELLOW, (2023, 1), T(2023, 1, 15, 8, 10), T(2023, 1, 15, 8, 30), 1.0, 10.00, {}),
    ("y2", YELLOW, (2023, 1), T(2023, 1, 15, 8, 50), T(2023, 1, 15, 9, 5), 2.0, 20.00, {}),
    ("y3", YELLOW, (2023, 1), T(2023, 1, 16, 9, 0), T(2023, 1, 16, 9, 20), 1.0, 60.00, {"congestion_surcharge": -2.5}),
    ("y4", YELLOW, (2023, 1), T(2022, 12, 31, 23, 59, 59), T(2023, 1, 1, 0, 10), 1.0, 99.00, {}),
    ("y5", YELLOW, (2023, 1), T(2023, 1, 15, 8, 20), T(2023, 1, 15, 8, 40), 1.0, -5.00, {}),
    ("y6", YELLOW, (2023, 1), T(2023, 1, 15, 8, 25), T(2023, 1, 15, 8, 45), None, 40.00, {}),
    ("y7", YELLOW, (2023, 3), T(2023, 3, 12, 2, 30), T(2023, 3, 12, 2, 45), 1.0, 0.00, {}),
    ("y8", YELLOW, (2023, 5), T(2023, 5, 1, 0, 0), T(2023, 5, 1, 0, 0), 0.0, 10.00, {}),
    ("y9", YELLOW, (2023, 5), T(2023, 5, 31, 23, 59, 59), T(2023, 5, 31, 23, 50), 3.0, 10.25, {}),
    ("y10", YELLOW, (2023, 5), T(2023, 6, 1, 0, 0), T(2023, 6, 1, 0, 15), 4.0, 50.00, {}),
    ("y11", YELLOW, (2023, 5), None, T(2023, 5, 10, 10, 0), 1.0, 7.00, {}),
    ("y12", YELLOW, (2023, 5), T(2023, 5, 2, 0, 30), T(2023, 5, 2, 0, 20), 1.0, 12.00, {"tip_amount": -1.0}),
    ("g1", GREEN, (2023, 5), T(2023, 5, 1, 0, 15), T(2023, 5, 1, 0, 35), 1.0, 8.00, {}),
    ("g2", GREEN, (2023, 5), T(2023, 5, 1, 0, 15), T(2023, 5, 1, 0, 35), 1.0, 8.00, {}),
    ("g3", GREEN, (2023, 5), T(2023, 5, 2, 0, 5), T(2023, 5, 2, 0, 1), 5.0, 15.00, {}),
    ("g4", GREEN, (2023, 4), T(2023, 5, 1, 23, 0), None, 2.0, 9.00, {}),
]

D = dt.date

EXPECTED_GOLD = [
    (None, None, "yellow", 1, 7.00, 1.0),
    (D(2022, 12, 31), 23, "yellow", 1, 99.00, 1.0),
    (D(2023, 1, 15), 8, "yellow", 2, 30.00, 3.0),
    (D(2023, 1, 16), 9, "yellow", 1, 60.00, 1.0),
    (D(2023, 3, 12), 2, "yellow", 1, 0.00, 1.0),
    (D(2023, 5, 1), 0, "green", 2, 16.00, 2.0),
    (D(2023, 5, 1), 0, "yellow", 1, 10.00, 0.0),
    (D(2023, 5, 1), 23, "green", 1, 9.00, 2.0),
    (D(2023, 5, 2), 0, "green", 1, 15.00, 5.0),
    (D(2023, 5, 31), 23, "yellow", 1, 10.25, 3.0),
    (D(2023, 6, 1), 0, "yellow", 1, 50.00, 4.0),
]


def trip(feed: FeedSpec, pickup, dropoff, passengers, total, overrides=None) -> dict:
    row = {name: None for name in feed.column_names}
    row["VendorID"] = 1
    for c in GUARDED_COLUMNS:
        row[c] = 0.0
    row[feed.pickup], row[feed.dropoff] = pickup, dropoff
    row["passenger_count"], row["total_amount"] = passengers, total
    row.update(overrides or {})
    return row


def rows_of(feed: FeedSpec, month, exclude=()) -> list[dict]:
    return [
        trip(f, p, d, n, t, o)
        for name, f, m, p, d, n, t, o in GOLDEN
        if f is feed and m == month and name not in exclude
    ]


def write_file(spark: SparkSession, folder: str, feed: FeedSpec, month, rows: list[dict], schema=None) -> str:
    """Write one delivered file (possibly empty) as ``{folder}/{feed}_{YYYY}-{MM}.parquet``."""
    schema = schema or feed.schema
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    path = f"{folder}/{feed.file_name(*month)}"
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def write_golden(spark: SparkSession, folder: str, months=tuple((2023, m) for m in range(1, 6))) -> None:
    for month in months:
        for feed in (GREEN, YELLOW):
            write_file(spark, folder, feed, month, rows_of(feed, month))
