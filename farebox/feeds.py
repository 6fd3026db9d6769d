"""Feed specifications.

A feed is a family of monthly trip files that share one declared layout. The
spec says which columns a file must carry, the types bronze stores them as,
which columns the quality gate guards, and how each layer names things. Every
job in the library takes a spec instead of hard-coding a fleet, so a new feed
is a new spec, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import types as T

# Columns the non-negative gate guards: a row is kept only if all are present
# and none is below zero.
GUARDED_COLUMNS: tuple[str, ...] = (
    "total_amount",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
)

BATCH_KEY = "transient_table_name"
INGESTION_TIME = "ingestion_datetime"

_LONG = T.LongType()
_INT = T.IntegerType()
_DOUBLE = T.DoubleType()
_STRING = T.StringType()
_NTZ = T.TimestampNTZType()

# Declared columns of the green feed, in file order, with their bronze types.
GREEN_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("VendorID", _LONG),
    ("lpep_pickup_datetime", _NTZ),
    ("lpep_dropoff_datetime", _NTZ),
    ("store_and_fwd_flag", _STRING),
    ("RatecodeID", _DOUBLE),
    ("PULocationID", _LONG),
    ("DOLocationID", _LONG),
    ("passenger_count", _DOUBLE),
    ("trip_distance", _DOUBLE),
    ("fare_amount", _DOUBLE),
    ("extra", _DOUBLE),
    ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE),
    ("tolls_amount", _DOUBLE),
    ("ehail_fee", _INT),
    ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE),
    ("payment_type", _DOUBLE),
    ("trip_type", _DOUBLE),
    ("congestion_surcharge", _DOUBLE),
)

# Declared columns of the yellow feed, in file order, with their bronze types.
YELLOW_COLUMNS: tuple[tuple[str, T.DataType], ...] = (
    ("VendorID", _LONG),
    ("tpep_pickup_datetime", _NTZ),
    ("tpep_dropoff_datetime", _NTZ),
    ("passenger_count", _DOUBLE),
    ("trip_distance", _DOUBLE),
    ("RatecodeID", _DOUBLE),
    ("store_and_fwd_flag", _STRING),
    ("PULocationID", _LONG),
    ("DOLocationID", _LONG),
    ("payment_type", _LONG),
    ("fare_amount", _DOUBLE),
    ("extra", _DOUBLE),
    ("mta_tax", _DOUBLE),
    ("tip_amount", _DOUBLE),
    ("tolls_amount", _DOUBLE),
    ("improvement_surcharge", _DOUBLE),
    ("total_amount", _DOUBLE),
    ("congestion_surcharge", _DOUBLE),
    ("airport_fee", _DOUBLE),
)


@dataclass(frozen=True)
class FeedSpec:
    """One feed: its declared file layout and the names each layer uses for it."""

    name: str
    color: str
    columns: tuple[tuple[str, T.DataType], ...]
    pickup: str
    dropoff: str
    pickup_date: str
    vendor: str = "VendorID"
    guarded: tuple[str, ...] = GUARDED_COLUMNS
    optional: tuple[str, ...] = ()  # declared columns that a file may lack

    def with_optional(self, column: str, data_type: T.DataType) -> FeedSpec:
        """This feed with one more column, which is NULL for files and stored batches without it."""
        return replace(self, columns=(*self.columns, (column, data_type)), optional=(*self.optional, column))

    @property
    def schema(self) -> T.StructType:
        """Declared file columns with their bronze types, all nullable."""
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def guarded_in_file_order(self) -> list[str]:
        """Guarded columns in the order the declared layout lists them."""
        return [n for n in self.column_names if n in self.guarded]

    @property
    def bronze_schema(self) -> T.StructType:
        """Bronze row layout: declared columns, pickup date, batch key, load time."""
        return T.StructType(
            list(self.schema.fields)
            + [
                T.StructField(self.pickup_date, T.DateType(), True),
                T.StructField(BATCH_KEY, _STRING, True),
                T.StructField(INGESTION_TIME, T.TimestampType(), True),
            ]
        )

    @property
    def bronze_columns(self) -> list[str]:
        return [f.name for f in self.bronze_schema.fields]

    def file_name(self, year: int, month: int) -> str:
        """Delivered file name for one month: ``{feed}_{YYYY}-{MM}.parquet``."""
        return f"{self.name}_{year:04d}-{month:02d}.parquet"

    def batch_key(self, year: int, month: int) -> str:
        """Batch key for one month: the file name without extension, '-' as '_'."""
        return f"{self.name}_{year:04d}_{month:02d}"


GREEN = FeedSpec(
    name="green_tripdata",
    color="green",
    columns=GREEN_COLUMNS,
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    pickup_date="lpep_pickup_date",
)

YELLOW = FeedSpec(
    name="yellow_tripdata",
    color="yellow",
    columns=YELLOW_COLUMNS,
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    pickup_date="tpep_pickup_date",
)

FEEDS: dict[str, FeedSpec] = {GREEN.name: GREEN, YELLOW.name: YELLOW}


def feed(name_or_color: str) -> FeedSpec:
    """Look a feed up by name (``yellow_tripdata``) or fleet colour (``yellow``)."""
    for spec in FEEDS.values():
        if name_or_color in (spec.name, spec.color):
            return spec
    raise KeyError(f"unknown feed {name_or_color!r}; known: {sorted(FEEDS)}")
