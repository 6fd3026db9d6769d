"""Data-quality reports over delivered files and the layers.

Reports only count and list; none of them changes what the layers keep.
Reversed trips (pickup later than dropoff), rows dated outside their file's
month and exact repeats all stay in bronze, silver and gold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, FeedSpec
from farebox.functions.exact import exact_sum
from farebox.functions.gate import passes_gate
from farebox.functions.months import batch_key_from_file, file_month_start


def _reversed(feed: FeedSpec):
    return F.col(feed.pickup) > F.col(feed.dropoff)


def reversed_trip_count(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Exactly one row: the feed's table name and its number of reversed trips (0 if none)."""
    return bronze.agg(F.count_if(_reversed(feed)).alias("reversed_trips")).select(
        F.lit(feed.name).alias("bronze_table"), "reversed_trips"
    )


def reversed_trips(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Each reversed bronze trip, with how many whole minutes it runs backwards."""
    return bronze.where(_reversed(feed)).select(
        F.lit(feed.color).alias("color"),
        F.col(BATCH_KEY),
        F.col(feed.vendor).alias("vendor_id"),
        F.col(feed.pickup).alias("pickup_datetime"),
        F.col(feed.dropoff).alias("dropoff_datetime"),
        F.timestamp_diff("MINUTE", F.col(feed.dropoff), F.col(feed.pickup)).cast("long").alias("minutes_reversed"),
        F.col("total_amount"),
    )


def reversed_trips_by_batch(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Per batch: reversed trips and trips whose pickup equals their dropoff."""
    return bronze.groupBy(BATCH_KEY).agg(
        F.count_if(_reversed(feed)).alias("reversed_trips"),
        F.count_if(F.col(feed.pickup) == F.col(feed.dropoff)).alias("equal_times"),
    )


def daily_reversed_trip_counts(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Reversed trips per pickup date, for dates that have any."""
    return (
        bronze.where(_reversed(feed))
        .groupBy(F.col(feed.pickup_date).alias("pickup_date"))
        .agg(F.count(F.lit(1)).alias("reversed_trips"))
        .select(F.lit(feed.name).alias("bronze_table"), "pickup_date", "reversed_trips")
    )


def out_of_month_rows(raw: DataFrame, feed: FeedSpec) -> DataFrame:
    """Per delivered file: rows, and rows picked up before, after or outside any time.

    ``raw`` carries a ``source_file`` column; the file's month comes from its
    name, and times are compared as wall-clock values without time zone.
    """
    start = file_month_start("source_file")
    end = start + F.make_ym_interval(F.lit(0), F.lit(1))
    pickup = F.col(feed.pickup)
    return raw.groupBy(batch_key_from_file("source_file").alias(BATCH_KEY)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pickup < start).alias("before_month"),
        F.count_if(pickup >= end).alias("after_month"),
        F.count_if(pickup.isNull()).alias("null_pickup"),
    )


def late_arrivals(raw: DataFrame, feed: FeedSpec) -> DataFrame:
    """Per delivered file: rows passing the gate that were picked up more than a day before its month, and the earliest such date."""
    early = F.col(feed.pickup) < file_month_start("source_file") - F.expr("INTERVAL 1 DAY")
    late = early & passes_gate(feed.guarded)
    return raw.groupBy(batch_key_from_file("source_file").alias(BATCH_KEY)).agg(
        F.count_if(late).alias("late_rows"),
        F.min(F.when(late, F.col(feed.pickup).cast("date"))).alias("earliest_pickup_date"),
    )


def compare_deliveries(old: DataFrame, new: DataFrame, feed: FeedSpec) -> DataFrame:
    """Rows kept, removed and added per pickup date when ``new`` replaces ``old``.

    Both have the feed's declared columns, on which rows are compared. Copies
    of a row are counted before the shuffle, so no row is hot.
    """
    sides = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(
        new.withColumns({"_old": F.lit(0), "_new": F.lit(1)})
    )
    rows = sides.groupBy(*feed.column_names).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    kept = F.least("_old", "_new")
    return rows.groupBy(F.col(feed.pickup).cast("date").alias("pickup_date")).agg(
        F.sum(kept).alias("kept_rows"),
        F.sum(F.col("_old") - kept).alias("removed_rows"),
        F.sum(F.col("_new") - kept).alias("added_rows"),
    )


def exact_duplicate_rows(raw: DataFrame, table_name: str) -> DataFrame:
    """Per delivery (table, file): rows, distinct rows and rows occurring more than once.

    Rows are grouped on every column (NULL matches NULL). Partial aggregation
    collapses copies inside each task before the shuffle, so even a row copied
    millions of times moves only one partial count per task.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).alias("repeated_groups"),
    ).select(F.lit(table_name).alias("table_name"), "source_file", "rows", "distinct_rows", "repeated_groups")


def batch_lineage_summary(bronze: DataFrame, feed: FeedSpec) -> DataFrame:
    """Per batch: rows, first and last pickup date, distinct dates, rows without a date."""
    d = F.col(feed.pickup_date)
    return bronze.groupBy(BATCH_KEY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(d).alias("first_pickup_date"),
        F.max(d).alias("last_pickup_date"),
        F.count_distinct(d).alias("pickup_dates"),
        F.count_if(d.isNull()).alias("null_pickup_rows"),
    )


def rows_per_date(df: DataFrame, date_col: str, color: str | None = None) -> DataFrame:
    """Row count per (color, date); ``color`` tags a single-feed input."""
    keyed = df if color is None else df.withColumn("color", F.lit(color))
    return keyed.groupBy("color", F.col(date_col).alias("pickup_date")).agg(F.count(F.lit(1)).alias("rows"))


def silver_bronze_reconciliation(bronze_by_feed: dict[FeedSpec, DataFrame], silver: DataFrame) -> DataFrame:
    """Bronze rows and silver rows per (color, pickup date) present in either.

    Both sides are tagged and unioned, then counted in one grouped
    aggregation: no join, and NULL dates form one group like any other key.
    """
    sides = [
        df.select(
            F.lit(feed.color).alias("color"),
            F.col(feed.pickup_date).alias("pickup_date"),
            F.lit(1).alias("_b"),
            F.lit(0).alias("_s"),
        )
        for feed, df in bronze_by_feed.items()
    ]
    sides.append(silver.select("color", "pickup_date", F.lit(0).alias("_b"), F.lit(1).alias("_s")))
    tagged = sides[0]
    for side in sides[1:]:
        tagged = tagged.unionByName(side)
    return tagged.groupBy("color", "pickup_date").agg(
        F.sum("_b").cast("long").alias("bronze_rows"),
        F.sum("_s").cast("long").alias("silver_rows"),
    )


def gold_silver_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Silver rows and amount beside the rollup's quantity and amount, per (color, date)."""
    zero = F.lit(0).cast("long")
    s = silver.select(
        "color",
        "pickup_date",
        F.lit(1).cast("long").alias("_rows"),
        F.col("total_amount").alias("_s"),
        zero.alias("_qty"),
        F.lit(0.0).alias("_g"),
    )
    g = gold.select(
        "color",
        "pickup_date",
        zero.alias("_rows"),
        F.lit(0.0).alias("_s"),
        F.col("quantity").cast("long").alias("_qty"),
        F.col("total_amount").alias("_g"),
    )
    return (
        s.unionByName(g)
        .groupBy("color", "pickup_date")
        .agg(
            F.sum("_rows").alias("silver_rows"),
            F.sum("_qty").alias("gold_quantity"),
            exact_sum("_s").alias("silver_total_amount"),
            exact_sum("_g").alias("gold_total_amount"),
        )
        .where(F.col("silver_rows") > 0)
    )


def delivery_bronze_reconciliation(
    deliveries_by_feed: dict[FeedSpec, DataFrame], bronze_by_feed: dict[FeedSpec, DataFrame]
) -> DataFrame:
    """Per batch: rows delivered, rows the gate rejects, and rows stored in bronze.

    ``deliveries_by_feed`` holds each feed's delivered rows with their
    ``source_file`` (conformed to the declared columns). With a correct load
    ``rows_in_bronze = rows_delivered - rows_rejected`` for every batch. Both
    sides are tagged and aggregated once, without a join.
    """
    from farebox.functions.gate import passes_gate

    sides = []
    for feed, raw in deliveries_by_feed.items():
        sides.append(
            raw.select(
                F.lit(feed.name).alias("bronze_table"),
                batch_key_from_file("source_file").alias(BATCH_KEY),
                F.lit(1).alias("_delivered"),
                F.when(passes_gate(feed.guarded), 0).otherwise(1).alias("_rejected"),
                F.lit(0).alias("_stored"),
            )
        )
    for feed, bronze in bronze_by_feed.items():
        sides.append(
            bronze.select(
                F.lit(feed.name).alias("bronze_table"),
                F.col(BATCH_KEY),
                F.lit(0).alias("_delivered"),
                F.lit(0).alias("_rejected"),
                F.lit(1).alias("_stored"),
            )
        )
    tagged = sides[0]
    for side in sides[1:]:
        tagged = tagged.unionByName(side)
    return tagged.groupBy("bronze_table", BATCH_KEY).agg(
        F.sum("_delivered").cast("long").alias("rows_delivered"),
        F.sum("_rejected").cast("long").alias("rows_rejected"),
        F.sum("_stored").cast("long").alias("rows_in_bronze"),
    )
