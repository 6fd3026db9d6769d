"""Batch replace, delete and schema drift on real files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import BATCH_KEY, GREEN, GUARDED_COLUMNS, YELLOW
from farebox.operators.conform import SchemaMismatch
from farebox.plans.bronze import backfill, delete_batch
from farebox.plans.landing import land_files
from farebox.plans.refresh import reload_batch
from farebox.sources.deliveries import FileDirectory, MissingDelivery
from farebox.sources.warehouse import Warehouse
from tests.golden import rows_of, trip, write_file, write_golden


@pytest.fixture()
def loaded(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files")
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    backfill({GREEN: files, YELLOW: files}, warehouse, "2023-01", "2023-05")
    return spark, tmp_path, files, warehouse


def per_batch(warehouse, feed):
    return {r[0]: r[1] for r in warehouse.read_bronze(feed).groupBy(BATCH_KEY).count().collect()}


def test_reload_january_without_y4_removes_its_date(loaded):
    spark, tmp, files, warehouse = loaded
    write_file(spark, f"{tmp}/fix", YELLOW, (2023, 1), rows_of(YELLOW, (2023, 1), exclude=("y4",)))
    fixed = FileDirectory(spark, f"{tmp}/fix").read(YELLOW.file_name(2023, 1))
    reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 1), fixed)
    dates = {r[0] for r in warehouse.read_bronze(YELLOW).select(YELLOW.pickup_date).distinct().collect()}
    assert dt.date(2022, 12, 31) not in dates
    assert per_batch(warehouse, YELLOW)[YELLOW.batch_key(2023, 1)] == 3


def test_reload_green_may_keeps_april_row_on_shared_date(loaded):
    spark, tmp, files, warehouse = loaded
    reload_batch(warehouse, GREEN, GREEN.batch_key(2023, 5), files.read(GREEN.file_name(2023, 5)))
    shared = warehouse.read_bronze(GREEN).where(F.col(GREEN.pickup_date) == dt.date(2023, 5, 1))
    keys = sorted(r[0] for r in shared.select(BATCH_KEY).collect())
    assert keys == ["green_tripdata_2023_04", "green_tripdata_2023_05", "green_tripdata_2023_05"]


def test_reload_with_only_failing_rows_empties_batch(loaded):
    spark, tmp, files, warehouse = loaded
    # A made-up corrected delivery whose only row fails the gate.
    bad = [trip(YELLOW, dt.datetime(2023, 5, 3), dt.datetime(2023, 5, 3, 0, 5), -1.0, 5.0)]
    write_file(spark, f"{tmp}/fix", YELLOW, (2023, 5), bad)
    before = per_batch(warehouse, YELLOW)
    reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 5), FileDirectory(spark, f"{tmp}/fix").read(YELLOW.file_name(2023, 5)))
    after = per_batch(warehouse, YELLOW)
    assert YELLOW.batch_key(2023, 5) not in after
    assert after == {k: v for k, v in before.items() if k != YELLOW.batch_key(2023, 5)}


def test_each_guarded_column_negative_then_null_is_dropped(spark, tmp_path):
    # Made-up rows: each guarded column in turn is negative, then NULL.
    rows = []
    for c in GUARDED_COLUMNS:
        for bad in (-0.01, None):
            r = trip(YELLOW, dt.datetime(2023, 2, 1, 1), dt.datetime(2023, 2, 1, 2), 1.0, 5.0)
            r[c] = bad
            rows.append(r)
    rows.append(trip(YELLOW, dt.datetime(2023, 2, 1, 1), dt.datetime(2023, 2, 1, 2), 1.0, 5.0, {"extra": -0.0}))
    write_file(spark, f"{tmp_path}/files", YELLOW, (2023, 2), rows)
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    backfill({YELLOW: files}, warehouse, "2023-02", "2023-02")
    assert len(rows) == 19
    assert warehouse.read_bronze(YELLOW).count() == 1


def test_narrower_types_load_with_declared_types(spark, tmp_path):
    drifted = T.StructType(
        [T.StructField(f.name, T.IntegerType() if f.name == "VendorID" else T.LongType() if f.name == "passenger_count" else f.dataType) for f in YELLOW.schema.fields]
    )
    rows = [dict(r, passenger_count=int(r["passenger_count"])) for r in rows_of(YELLOW, (2023, 1)) if r["passenger_count"] is not None]
    write_file(spark, f"{tmp_path}/files", YELLOW, (2023, 1), rows, schema=drifted)
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    backfill({YELLOW: files}, warehouse, "2023-01", "2023-01")
    bronze = warehouse.read_bronze(YELLOW)
    assert bronze.schema["VendorID"].dataType == T.LongType()
    assert bronze.schema["passenger_count"].dataType == T.DoubleType()
    assert bronze.count() == 4


def test_case_reordered_and_extra_columns(spark, tmp_path):
    fields = list(reversed(YELLOW.schema.fields))
    fields = [T.StructField("Airport_fee" if f.name == "airport_fee" else f.name, f.dataType) for f in fields]
    fields.append(T.StructField("cbd_congestion_fee", T.DoubleType()))
    layout = T.StructType(fields)
    rows = [dict(r, Airport_fee=1.25, cbd_congestion_fee=0.75) for r in rows_of(YELLOW, (2023, 1))]
    write_file(spark, f"{tmp_path}/files", YELLOW, (2023, 1), rows, schema=layout)
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    backfill({YELLOW: files}, warehouse, "2023-01", "2023-01")
    bronze = warehouse.read_bronze(YELLOW)
    assert bronze.columns == YELLOW.bronze_columns
    assert {r["airport_fee"] for r in bronze.collect()} == {1.25}


def test_missing_column_fails_before_old_batch_is_removed(loaded):
    spark, tmp, files, warehouse = loaded
    before = per_batch(warehouse, YELLOW)
    broken = files.read(YELLOW.file_name(2023, 1)).drop("tip_amount")
    with pytest.raises(SchemaMismatch, match="tip_amount"):
        reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 1), broken)
    assert per_batch(warehouse, YELLOW) == before


def test_text_to_number_is_refused(loaded):
    spark, tmp, files, warehouse = loaded
    broken = files.read(YELLOW.file_name(2023, 1)).withColumn("fare_amount", F.col("fare_amount").cast("string"))
    with pytest.raises(SchemaMismatch, match="fare_amount"):
        reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 1), broken)


def test_missing_month_file_is_an_error_before_any_write(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files", months=[(2023, 1), (2023, 2)])
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    with pytest.raises(MissingDelivery, match="2023-03"):
        land_files({YELLOW: files}, warehouse, "2023-01", "2023-03")
    assert not warehouse.exists(warehouse.landing_path(YELLOW.batch_key(2023, 1)))


def test_delete_batch_spares_other_batches_and_absent_key(loaded):
    spark, tmp, files, warehouse = loaded
    before = per_batch(warehouse, GREEN)
    delete_batch(warehouse, GREEN, GREEN.batch_key(2023, 5))
    delete_batch(warehouse, GREEN, "green_tripdata_1999_01")
    after = per_batch(warehouse, GREEN)
    assert after == {k: v for k, v in before.items() if k != GREEN.batch_key(2023, 5)}


def test_reversed_range_loads_nothing(loaded):
    spark, tmp, files, warehouse = loaded
    before = per_batch(warehouse, YELLOW)
    assert backfill({YELLOW: files}, warehouse, "2023-05", "2023-01") == []
    assert per_batch(warehouse, YELLOW) == before
