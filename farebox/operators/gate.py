"""The non-negative quality gate and its reports.

The gate keeps a row only when all guarded columns of its feed are present
and not below zero. Rejected rows never reach bronze; these operators also
report and quarantine them, so a data team can see what was dropped and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.feeds import FeedSpec
from farebox.functions.gate import has_negative, has_null, passes_gate, rejection_reason


def apply_gate(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rows passing the gate, all columns unchanged."""
    return df.where(passes_gate(feed.guarded))


def gate_outcome(feed: FeedSpec) -> Column:
    """'kept', 'negative' (some guarded value below zero) or 'null_only'."""
    return (
        F.when(has_negative(feed.guarded), F.lit("negative"))
        .when(has_null(feed.guarded), F.lit("null_only"))
        .otherwise(F.lit("kept"))
    )


def gate_rejects(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """Failing rows with file, vendor, trip times, guarded values and reason."""
    guarded = [F.col(c).cast("double").alias(c) for c in feed.guarded_in_file_order]
    return df.where(~passes_gate(feed.guarded)).select(
        "source_file",
        F.col(feed.vendor).cast("long").alias("VendorID"),
        F.col(feed.pickup).alias("pickup_datetime"),
        F.col(feed.dropoff).alias("dropoff_datetime"),
        *guarded,
        rejection_reason(feed.guarded).alias("reason"),
    )


def gate_counts(df: DataFrame, feed: FeedSpec, key: Column | str) -> DataFrame:
    """Per ``key``: rows read, kept, dropped for a negative, dropped for a NULL only."""
    outcome = gate_outcome(feed)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(outcome == "kept").alias("rows_kept"),
        F.count_if(outcome == "negative").alias("rows_negative"),
        F.count_if(outcome == "null_only").alias("rows_null_only"),
    )


def gate_failures_by_column(df: DataFrame, feed: FeedSpec) -> DataFrame:
    """One row per guarded column: rows where it is negative and where it is NULL.

    A single aggregation pass computes all counts; the wide result is then
    unpivoted, so the input is scanned once whatever the number of columns.
    """
    aggs = []
    for c in feed.guarded:
        aggs.append(F.count_if(F.col(c) < 0).alias(f"neg__{c}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"null__{c}"))
    wide = df.agg(*aggs)
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"neg__{c}").alias("negative_rows"), F.col(f"null__{c}").alias("null_rows"))
            for c in feed.guarded
        ]
    )
    return wide.select(F.inline(pairs)).select(
        F.lit(feed.name).alias("feed"), "column_name", "negative_rows", "null_rows"
    )
