"""Jobs reporting on the non-negative gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, GREEN, YELLOW
from farebox.functions.months import batch_key_from_file
from farebox.jobs import sql, trip_deliveries
from farebox.operators.gate import apply_gate, gate_counts, gate_failures_by_column, gate_rejects
from farebox.sources.warehouse import Warehouse


def non_negative_gate(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Yellow rows of every file that pass the gate, all columns unchanged."""
    return apply_gate(trip_deliveries(spark, deliveries_dir)[YELLOW].table(), YELLOW)


def quarantine_gate_rejects(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Write the failing rows of both feeds to a quarantine table and read them back."""
    deliveries = trip_deliveries(spark, deliveries_dir)
    rejects = gate_rejects(deliveries[YELLOW].table(), YELLOW).unionByName(
        gate_rejects(deliveries[GREEN].table(), GREEN)
    )
    warehouse = Warehouse.scratch(spark, "quarantine")
    path = warehouse.table_path("quarantine", "gate_rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def gate_counts_by_batch(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Per delivered file: rows read, kept, dropped for a negative, dropped for a NULL only."""
    deliveries = trip_deliveries(spark, deliveries_dir)
    parts = [
        gate_counts(deliveries[f].table(), f, batch_key_from_file("source_file").alias(BATCH_KEY))
        for f in (YELLOW, GREEN)
    ]
    return parts[0].unionByName(parts[1])


def gate_failures_report(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Per feed and guarded column: rows with a negative and rows with a NULL there."""
    deliveries = trip_deliveries(spark, deliveries_dir)
    return gate_failures_by_column(deliveries[YELLOW].table(), YELLOW).unionByName(
        gate_failures_by_column(deliveries[GREEN].table(), GREEN)
    ).select("feed", "column_name", F.col("negative_rows"), F.col("null_rows"))


def _rejects(feed) -> str:
    guarded = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in feed.guarded_in_file_order)
    negative = " OR ".join(f"{c} < 0" for c in feed.guarded)
    return (
        f"SELECT source_file, CAST(VendorID AS BIGINT) AS VendorID, {feed.pickup} AS pickup_datetime, "
        f"{feed.dropoff} AS dropoff_datetime, {guarded}, "
        f"CASE WHEN coalesce({negative}, false) THEN 'negative' ELSE 'null' END AS reason "
        f"FROM {sql.TABLES[feed]} WHERE NOT coalesce({sql.GATE}, false)"
    )


def _counts(feed) -> str:
    negative = "(" + " OR ".join(f"coalesce({c} < 0, false)" for c in feed.guarded) + ")"
    return (
        f"SELECT {sql.batch_key()} AS transient_table_name, count(*) AS rows_read, "
        f"CAST(count_if(coalesce({sql.GATE}, false)) AS BIGINT) AS rows_kept, "
        f"CAST(count_if({negative}) AS BIGINT) AS rows_negative, "
        f"CAST(count_if(NOT {negative} AND NOT coalesce({sql.GATE}, false)) AS BIGINT) AS rows_null_only "
        f"FROM {sql.TABLES[feed]} GROUP BY ALL"
    )


def _failures(feed) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed.name}' AS feed, '{c}' AS column_name, CAST(count_if({c} < 0) AS BIGINT) AS negative_rows, "
        f"CAST(count_if({c} IS NULL) AS BIGINT) AS null_rows FROM {sql.TABLES[feed]}"
        for c in feed.guarded
    )


# Reference statements (DuckDB over the delivery tables) for the jobs above.
YELLOW_ROWS_PASSING_GATE_SQL = f"SELECT * FROM yellow_trips WHERE {sql.GATE}"

GATE_REJECTS_SQL = f"{_rejects(YELLOW)} UNION ALL {_rejects(GREEN)}"

GATE_COUNTS_BY_BATCH_SQL = f"{_counts(YELLOW)} UNION ALL {_counts(GREEN)}"

GATE_FAILURES_BY_COLUMN_SQL = f"{_failures(YELLOW)} UNION ALL {_failures(GREEN)}"
