"""Continuous ingest of arriving trip files with Structured Streaming.

Files arrive in an inbox folder, one per feed and month, named
``{feed}_{YYYY}-{MM}.parquet`` (a single Parquet file or a folder of part
files). Months may differ in column order, spelling and types, and a stream
has one fixed layout. So a first stream follows the names of arriving files,
reads each with its own layout under the rules of the batch load, and either
replaces the file's bronze batch or copies its rows, conformed, to
``{inbox}/_conformed``, which the other streams read. A file that lacks a
declared column stops the run with an error naming the column; the run goes on
from there once the file is mended.

Every stream keeps its progress in a checkpoint folder, so a stopped job
resumes where it left off: file sinks commit each micro-batch exactly once,
and aggregate state survives restarts. Runs use ``availableNow``: process
what has arrived, then stop, which is how a scheduled job drives a stream.
Jobs that share an inbox run one after another.
No watermark is set: a trip arriving months late still counts, and the state
this keeps is one row per key (hour, month or file), which grows with the
calendar, not with the number of trips.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import BATCH_KEY, FeedSpec
from farebox.functions.exact import exact_average
from farebox.functions.months import batch_key, batch_key_from_file, parse_month
from farebox.operators.conform import check_conformable, conform
from farebox.operators.gate import apply_gate, gate_outcome
from farebox.operators.lineage import add_lineage
from farebox.operators.rollup import hourly_rollup
from farebox.operators.unify import canonical_trips, stamp
from farebox.plans.bronze import replace_batch
from farebox.sources.deliveries import SOURCE_FILE
from farebox.sources.warehouse import Warehouse

_DELIVERY = re.compile(r"(.*/([^/]+_\d{4}-\d{2}\.parquet))(/[^/]*)?")
_FILE = "path string, modificationTime timestamp, length long, content binary"

MAX_FILES_PER_TRIGGER = 1000


def _on_arrival(spark: SparkSession, inbox: str, checkpoint: str, handle: Callable[[int, dict], None]) -> None:
    """Call ``handle`` with the new files of each micro-batch: {delivery's path: paths of its new parts}.

    Only names are read here. A micro-batch that failed is handled again with
    the same names, so ``handle`` must replace what an earlier try wrote.
    """
    names = (
        spark.readStream.format("binaryFile")
        .schema(_FILE)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
        .option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER)
        .load(inbox)
        .select("path")
    )

    def group(batch: DataFrame, batch_id: int) -> None:
        arrived: dict[str, list[str]] = {}
        for (path,) in batch.collect():
            match = _DELIVERY.fullmatch(path)
            if not match:
                raise ValueError(f"not named like a monthly delivery: {path}")
            arrived.setdefault(match[1], []).append(path)
        if arrived:
            handle(batch_id, arrived)

    _run(names.writeStream.foreachBatch(group), checkpoint)


def arriving_files(spark: SparkSession, inbox: str, feed: FeedSpec) -> DataFrame:
    """Rows of files as they arrive, in the declared layout, with the ``source_file`` that carried each."""
    schema = T.StructType([*feed.schema.fields, T.StructField(SOURCE_FILE, T.StringType())])
    rows = f"{inbox}/_conformed/rows"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{rows}/none")

    def copy(batch_id: int, arrived: dict[str, list[str]]) -> None:
        parts = [
            conform(spark.read.parquet(*paths), feed).withColumn(SOURCE_FILE, F.lit(delivery.rsplit("/", 1)[1]))
            for delivery, paths in arrived.items()
        ]
        reduce(DataFrame.unionByName, parts).write.mode("overwrite").parquet(f"{rows}/{batch_id}")

    _on_arrival(spark, inbox, f"{inbox}/_conformed/progress", copy)
    stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return stream.option("maxFilesPerTrigger", MAX_FILES_PER_TRIGGER).parquet(rows)


def bronze_stream(spark: SparkSession, inbox: str, feed: FeedSpec) -> DataFrame:
    """Conformed, gated rows of arriving files in bronze layout; load time is the arrival batch's."""
    return add_lineage(apply_gate(arriving_files(spark, inbox, feed), feed), feed, batch_key_from_file(SOURCE_FILE))


def _run(writer, checkpoint: str, target: str | None = None) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    handle = query.start(target) if target else query.start()
    handle.awaitTermination()


def ingest_bronze(warehouse: Warehouse, inbox: str, feed: FeedSpec, checkpoint: str) -> None:
    """Load every newly arrived file into the warehouse's bronze table as a batch of its own.

    Each file replaces its batch, as a batch load does, so streamed and batch
    loads share one table and a repeated micro-batch adds nothing. A file that
    gains parts later is loaded again as a whole.
    """
    spark = warehouse.spark

    def load(_batch_id: int, arrived: dict[str, list[str]]) -> None:
        files = {delivery: spark.read.parquet(delivery) for delivery in arrived}
        for rows in files.values():
            check_conformable(rows.schema, feed)
        for delivery, rows in files.items():
            replace_batch(warehouse, feed, batch_key(delivery.rsplit("/", 1)[1]), rows)

    _on_arrival(spark, inbox, checkpoint, load)


def _canonical_union(spark: SparkSession, inboxes: Mapping[FeedSpec, str]) -> DataFrame:
    parts = [canonical_trips(bronze_stream(spark, inbox, f), f) for f, inbox in inboxes.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_silver(spark: SparkSession, inboxes: Mapping[FeedSpec, str], silver_path: str, checkpoint: str) -> None:
    """Append canonical trips of all feeds' arriving files to a silver table partitioned by pickup date."""
    trips = _canonical_union(spark, inboxes)
    writer = stamp(trips).writeStream.format("parquet").partitionBy("pickup_date").outputMode("append")
    _run(writer, checkpoint, silver_path)


def _overwrite_each_batch(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, _batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(path)

    return write


def _maintain(aggregated: DataFrame, path: str, checkpoint: str, finish=None) -> None:
    """Keep ``path`` equal to the full current result of a streaming aggregate.

    Complete output is small (one row per key); each micro-batch rewrites the
    table, so a replayed batch after a failure writes the same result again.
    """
    writer = aggregated.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(path, finish))
    _run(writer, checkpoint)


def maintain_hourly_rollup(spark: SparkSession, inboxes: Mapping[FeedSpec, str], gold_path: str, checkpoint: str) -> None:
    """Keep the hourly rollup of all arriving gated trips current."""
    trips = _canonical_union(spark, inboxes)
    _maintain(hourly_rollup(trips), gold_path, checkpoint)


def maintain_reversed_alerts(spark: SparkSession, inboxes: Mapping[FeedSpec, str], out_path: str, checkpoint: str) -> None:
    """Keep the count of reversed gated trips per bronze table current."""
    parts = [
        bronze_stream(spark, inbox, f).select(
            F.lit(f.name).alias("bronze_table"), (F.col(f.pickup) > F.col(f.dropoff)).alias("_reversed")
        )
        for f, inbox in inboxes.items()
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy("bronze_table").agg(F.count_if(F.col("_reversed")).alias("reversed_trips"))
    _maintain(agg, out_path, checkpoint)


def maintain_gate_counts(spark: SparkSession, inboxes: Mapping[FeedSpec, str], out_path: str, checkpoint: str) -> None:
    """Keep per-file counts of rows read, kept and dropped by the gate current."""
    parts = []
    for f, inbox in inboxes.items():
        raw = arriving_files(spark, inbox, f)
        parts.append(raw.select(batch_key_from_file(SOURCE_FILE).alias(BATCH_KEY), gate_outcome(f).alias("_outcome")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    agg = rows.groupBy(BATCH_KEY).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("_outcome") == "kept").alias("rows_kept"),
        F.count_if(F.col("_outcome") == "negative").alias("rows_negative"),
        F.count_if(F.col("_outcome") == "null_only").alias("rows_null_only"),
    )
    _maintain(agg, out_path, checkpoint)


def maintain_monthly_average_fare(
    spark: SparkSession, inbox: str, feed: FeedSpec, out_path: str, checkpoint: str, first="2023-01", last="2023-05"
) -> None:
    """Keep the monthly average amount per trip of one feed current for a month range.

    Exact running sums and counts are the state; the rounded ratio is taken
    from them when the result is written.
    """
    start, end = parse_month(first), parse_month(last)
    date = F.col(feed.pickup_date)
    rows = bronze_stream(spark, inbox, feed).where(
        (date >= F.lit(start.first_day)) & (date < F.lit(end.next().first_day))
    )
    agg = rows.groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
        exact_average("total_amount", F.count(F.lit(1))).alias("average_total_amount")
    )
    _maintain(agg, out_path, checkpoint)


def with_zero_counts(counts: DataFrame, feeds, key: str = "bronze_table", value: str = "reversed_trips") -> DataFrame:
    """One row per feed even when its stream has produced nothing yet."""
    spark = counts.sparkSession
    zeros = spark.createDataFrame([(f.name, 0) for f in feeds], f"{key} string, {value} bigint")
    return counts.select(key, F.col(value).cast("long")).unionByName(zeros).groupBy(key).agg(
        F.sum(value).cast("long").alias(value)
    )

