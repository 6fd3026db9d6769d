"""Compaction keeps every row and never leaves a partition with more files."""

from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, YELLOW
from farebox.plans.bronze import backfill, compact_bronze
from farebox.sources.deliveries import DeliveryTable
from farebox.sources.warehouse import Warehouse, bronze_layer
from tests.reference import normalise


def files_per_partition(warehouse):
    files = warehouse.read_layer(bronze_layer(YELLOW), file=F.col("_metadata.file_path"))
    counts = files.groupBy(BATCH_KEY, YELLOW.pickup_date).agg(F.count_distinct("file"))
    return {(batch, date): n for batch, date, n in counts.collect()}


def test_compaction_merges_fragmented_partitions(spark, sf001, tmp_path):
    deliveries = DeliveryTable(spark, f"{sf001}/yellow_trips.parquet")
    warehouse = Warehouse(spark, f"{tmp_path}/wh")
    backfill({YELLOW: deliveries}, warehouse, "2023-01", "2023-02")
    key = YELLOW.batch_key(2023, 1)
    fragmented = warehouse.read_bronze(YELLOW).where(F.col(BATCH_KEY) == key).drop(BATCH_KEY).repartition(6)
    warehouse.replace_part(bronze_layer(YELLOW), key, fragmented, YELLOW.pickup_date)
    rows_before = normalise(warehouse.read_bronze(YELLOW).collect())
    files_before = files_per_partition(warehouse)
    assert max(files_before.values()) > 1
    compact_bronze(warehouse, YELLOW)
    files_after = files_per_partition(warehouse)
    assert normalise(warehouse.read_bronze(YELLOW).collect()) == rows_before
    assert set(files_after) == set(files_before)
    assert all(files_after[p] <= files_before[p] for p in files_after)
    assert max(files_after.values()) == 1
