"""Jobs around delivered files: scan, land, validate, conform, check for gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import GREEN, YELLOW, feed as feed_named
from farebox.functions.exact import exact_sum
from farebox.functions.months import parse_month
from farebox.jobs import DEFAULT_FIRST, DEFAULT_LAST, resend_delivery, sql, trip_deliveries
from farebox.operators.conform import conform, schema_differences
from farebox.plans.landing import land_files, missing_files
from farebox.sources.deliveries import SOURCE_FILE
from farebox.sources.warehouse import Warehouse


def scan_monthly_file(spark: SparkSession, deliveries_dir: str, feed: str = "yellow_tripdata", month: str = "2023-02") -> DataFrame:
    """One feed's file for one month, with the file's own columns and types.

    A month without a file is an error, not an empty result.
    """
    spec = feed_named(feed)
    m = parse_month(month)
    return trip_deliveries(spark, deliveries_dir)[spec].read(spec.file_name(m.year, m.month))


def land_monthly_files(spark: SparkSession, deliveries_dir: str, first: str = DEFAULT_FIRST, last: str = DEFAULT_LAST) -> DataFrame:
    """Land every file of both feeds in the range (twice, to show reruns are clean).

    Returns one row per landing table read back: its row count and the sum of
    ``total_amount``.
    """
    warehouse = Warehouse.scratch(spark, "landing")
    deliveries = trip_deliveries(spark, deliveries_dir)
    land_files(deliveries, warehouse, first, last)
    tables = land_files(deliveries, warehouse, first, last)
    parts = [
        warehouse.read_landing(t).agg(
            F.count(F.lit(1)).alias("row_count"),
            exact_sum("total_amount").alias("total_amount_sum"),
        ).select(F.lit(t).alias("landing_table"), "row_count", "total_amount_sum")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_landing_copy(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Land yellow March 2023 as delivered, then from its re-delivery; return the table read back."""
    warehouse = Warehouse.scratch(spark, "landing")
    deliveries = trip_deliveries(spark, deliveries_dir)
    table = YELLOW.batch_key(2023, 3)
    deliveries[YELLOW].read(YELLOW.file_name(2023, 3)).write.mode("overwrite").parquet(warehouse.landing_path(table))
    resend = resend_delivery(spark, deliveries_dir).read(YELLOW.file_name(2023, 3))
    resend.write.mode("overwrite").parquet(warehouse.landing_path(table))
    return warehouse.read_landing(table)


_DIFF_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType()),
        T.StructField("issue", T.StringType()),
        T.StructField("found_type", T.StringType()),
        T.StructField("declared_type", T.StringType()),
    ]
)


def validate_file_schema(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Every difference between each delivered file's columns and its feed's declared schema.

    A delivery table's files share the table's layout, so the differences are
    computed once from the schema and attached to each of its files.
    """
    deliveries = trip_deliveries(spark, deliveries_dir)
    sources = [
        (YELLOW, "yellow_trips", deliveries[YELLOW]),
        (GREEN, "green_trips", deliveries[GREEN]),
        (YELLOW, "yellow_resend", resend_delivery(spark, deliveries_dir)),
    ]
    out = None
    for spec, table_name, source in sources:
        diffs = schema_differences(source.table().schema, spec.schema)
        literal = F.array(
            *[
                F.struct(
                    F.lit(d.column_name).alias("column_name"),
                    F.lit(d.issue).alias("issue"),
                    F.lit(d.found_type).cast("string").alias("found_type"),
                    F.lit(d.declared_type).cast("string").alias("declared_type"),
                )
                for d in diffs
            ]
        ) if diffs else F.array().cast(T.ArrayType(_DIFF_SCHEMA))
        part = source.file_names().select(
            F.lit(table_name).alias("table_name"), SOURCE_FILE, F.inline(literal)
        )
        out = part if out is None else out.unionByName(part)
    return out


def conform_feed_schema(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """The older-layout yellow re-delivery in the declared yellow layout."""
    resend = resend_delivery(spark, deliveries_dir).table()
    return conform(resend, YELLOW)


def missing_month_files(spark: SparkSession, deliveries_dir: str, first: str = "2022-11", last: str = "2023-07") -> DataFrame:
    """(feed, month) pairs in the range without a delivered file."""
    pairs = missing_files(trip_deliveries(spark, deliveries_dir), first, last)
    return spark.createDataFrame(pairs, "feed string, month string")


_RESEND_COLUMNS = ", ".join(f"CAST({n} AS {sql_type}) AS {n}" for n, sql_type in (
    ("VendorID", "BIGINT"), ("tpep_pickup_datetime", "TIMESTAMP"), ("tpep_dropoff_datetime", "TIMESTAMP"),
    ("passenger_count", "DOUBLE"), ("trip_distance", "DOUBLE"), ("RatecodeID", "DOUBLE"),
    ("store_and_fwd_flag", "VARCHAR"), ("PULocationID", "BIGINT"), ("DOLocationID", "BIGINT"),
    ("payment_type", "BIGINT"), ("fare_amount", "DOUBLE"), ("extra", "DOUBLE"), ("mta_tax", "DOUBLE"),
    ("tip_amount", "DOUBLE"), ("tolls_amount", "DOUBLE"), ("improvement_surcharge", "DOUBLE"),
    ("total_amount", "DOUBLE"), ("congestion_surcharge", "DOUBLE"), ("airport_fee", "DOUBLE"),
))


def _missing(feed_name: str, table: str) -> str:
    return (
        f"SELECT '{feed_name}' AS feed, strftime(m, '%Y-%m') AS month "
        f"FROM generate_series(TIMESTAMP '2022-11-01', TIMESTAMP '2023-07-01', INTERVAL 1 MONTH) AS t(m) "
        f"WHERE '{feed_name}_' || strftime(m, '%Y-%m') || '.parquet' NOT IN (SELECT source_file FROM {table})"
    )


# Reference statements (DuckDB over the delivery tables) for the jobs above.
YELLOW_FEBRUARY_FILE_SQL = (
    "SELECT * EXCLUDE (source_file) FROM yellow_trips WHERE source_file = 'yellow_tripdata_2023-02.parquet'"
)

RESEND_AS_DELIVERED_SQL = "SELECT * EXCLUDE (source_file) FROM yellow_resend"

RESEND_CONFORMED_SQL = f"SELECT {_RESEND_COLUMNS} FROM yellow_resend"

MISSING_MONTH_FILES_SQL = f"{_missing('yellow_tripdata', 'yellow_trips')} UNION ALL {_missing('green_tripdata', 'green_trips')}"

LANDING_TABLE_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT {sql.batch_key()} AS landing_table, count(*) AS row_count, "
    f"{sql.from_units('sum(' + sql.units('total_amount') + ')')} AS total_amount_sum "
    f"FROM {t} WHERE source_file IN {sql.file_list(f)} GROUP BY ALL"
    for f, t in ((YELLOW, "yellow_trips"), (GREEN, "green_trips"))
)
