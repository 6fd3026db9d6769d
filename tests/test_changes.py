"""Runs that load only what changed, whole rebuilds, added columns and the alert log, on hand-made trips."""

import threading

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import BATCH_KEY, GREEN, YELLOW
from farebox.operators.conform import SchemaMismatch
from farebox.plans import changes
from farebox.plans.alerts import log_reversed_trips, read_alerts
from farebox.plans.refresh import rebuild_layers, refresh_all_layers, reload_batch
from farebox.sources.deliveries import FileDirectory
from farebox.sources.warehouse import Warehouse
from tests.golden import rows_of, write_file
from tests.reference import normalise

BOTH = (GREEN, YELLOW)


def write_months(spark, folder, *months):
    for month in months:
        for feed in BOTH:
            write_file(spark, folder, feed, month, rows_of(feed, month))
    return {feed: FileDirectory(spark, folder) for feed in BOTH}


def layers_of(warehouse):
    return normalise(warehouse.read_gold().collect()), normalise(warehouse.read_silver().drop("__timestamp").collect())


def actions(files):
    return {f.key: f.action for f in files if f.action != changes.UNCHANGED}


def test_only_new_and_changed_files_are_loaded(spark, tmp_path, monkeypatch):
    folder, wh = f"{tmp_path}/files", Warehouse(spark, f"{tmp_path}/wh")
    files = write_months(spark, folder, (2023, 1), (2023, 4))
    assert set(actions(changes.load_changed_files(files, wh)).values()) == {"new"}

    def load_times():
        april = wh.read_bronze(GREEN).where(F.col(BATCH_KEY) == "green_tripdata_2023_04")
        return sorted(r[0] for r in april.select("ingestion_datetime").collect())

    loaded = load_times()
    assert actions(changes.load_changed_files(files, wh)) == {}

    # The same trips in another order are no change; May is new, and January loses a trip.
    write_file(spark, folder, GREEN, (2023, 4), rows_of(GREEN, (2023, 4))[::-1])
    write_file(spark, folder, YELLOW, (2023, 1), rows_of(YELLOW, (2023, 1), exclude=("y4",)))
    write_months(spark, folder, (2023, 5))
    expected = {"green_tripdata_2023_05": "new", "yellow_tripdata_2023_05": "new", "yellow_tripdata_2023_01": "changed"}

    def stop(*_):
        raise RuntimeError("stopped")

    for step in ("load_from_landing", "catch_up"):
        with monkeypatch.context() as m:
            m.setattr(changes, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                changes.load_changed_files(files, wh)
    assert actions(changes.load_changed_files(files, wh)) == expected
    assert actions(changes.load_changed_files(files, wh)) == {}
    assert load_times() == loaded
    found = layers_of(wh)
    rebuild_layers(wh, BOTH)
    assert layers_of(wh) == found


def test_fingerprints_tell_where_a_null_is(spark):
    one = spark.createDataFrame([("f", 1, None)], "source_file string, a int, b int")
    other = spark.createDataFrame([("f", None, 1)], "source_file string, a int, b int")
    assert changes.fingerprints(one).first() != changes.fingerprints(other).first()
    assert changes.fingerprints(one).first() == changes.fingerprints(one.select("b", "source_file", "a")).first()


def test_readers_keep_whole_tables_during_a_rebuild(spark, tmp_path):
    files = write_months(spark, f"{tmp_path}/files", (2023, 1), (2023, 5))
    wh = Warehouse(spark, f"{tmp_path}/wh")
    refresh_all_layers(files, wh, "2023-01", "2023-01")
    wh.register_tables(BOTH)
    old = wh.read_silver().count()
    reload_batch(wh, YELLOW, YELLOW.batch_key(2023, 5), files[YELLOW].read(YELLOW.file_name(2023, 5)))
    before = layers_of(wh)
    stops = F.when(F.col("pickup_date") >= "2023-05-01", F.raise_error(F.lit("stopped"))).otherwise(F.current_timestamp())
    with pytest.raises(Exception, match="stopped"):
        rebuild_layers(wh, BOTH, clock=stops)
    assert layers_of(wh) == before

    seen, done = [], threading.Event()

    def read():
        while not done.is_set():
            seen.append((spark.table("silver.trips").count(), wh.read_silver().count()))

    reader = threading.Thread(target=read)
    reader.start()
    try:
        rebuild_layers(wh, BOTH)
    finally:
        done.set()
        reader.join()
    new = wh.read_silver().count()
    assert new > old and {n for pair in seen for n in pair} <= {old, new}
    assert spark.table("silver.trips").count() == new
    assert spark.table("gold.trips_by_hour").agg(F.sum("quantity")).first()[0] == new


def test_an_added_column_leaves_stored_batches_alone(spark, tmp_path):
    files = write_months(spark, f"{tmp_path}/files", (2023, 1), (2023, 5))
    wh = Warehouse(spark, f"{tmp_path}/wh")
    refresh_all_layers(files, wh, "2023-01", "2023-01")
    stored = sorted(wh.read_bronze(YELLOW).collect(), key=str)
    wider = YELLOW.with_optional("toll_class", T.DoubleType())
    may = files[YELLOW].read(YELLOW.file_name(2023, 5))
    with pytest.raises(SchemaMismatch, match="tip_amount"):
        reload_batch(wh, wider, YELLOW.batch_key(2023, 5), may.drop("tip_amount"))
    refresh_all_layers({wider: files[YELLOW]}, wh, "2023-05", "2023-05")
    once = wh.read_silver().count()
    reload_batch(wh, wider, YELLOW.batch_key(2023, 5), may.withColumn("Toll_Class", F.lit(2)), update_layers=True)
    assert wh.read_silver().count() == once == wh.read_bronze(GREEN).count() + wh.read_bronze(YELLOW).count()
    january = wh.read_bronze(wider).where(F.col(BATCH_KEY) == YELLOW.batch_key(2023, 1))
    assert january.where("toll_class is not null").isEmpty()
    assert sorted(january.drop("toll_class").collect(), key=str) == stored
    assert {r[0] for r in wh.read_bronze(wider).where(F.col(BATCH_KEY) == YELLOW.batch_key(2023, 5)).select("toll_class").collect()} == {2.0}


def test_each_alert_run_adds_to_the_log(spark, tmp_path):
    files = write_months(spark, f"{tmp_path}/files", (2023, 1), (2023, 5))
    wh = Warehouse(spark, f"{tmp_path}/wh")
    refresh_all_layers(files, wh, "2023-01", "2023-01")
    assert log_reversed_trips(wh, BOTH) == 1
    first = read_alerts(wh).collect()
    refresh_all_layers(files, wh, "2023-05", "2023-05")
    assert log_reversed_trips(wh, BOTH) == 2
    log = read_alerts(wh).orderBy("run", "bronze_table").collect()
    assert [r["reversed_trips"] for r in log] == [0, 0, 1, 1]
    assert set(first) <= set(log)
