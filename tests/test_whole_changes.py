"""Changes of stored tables show to readers at once, and one that breaks off loses nothing."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, GREEN, YELLOW
from farebox.plans import refresh
from farebox.plans.bronze import compact_bronze, delete_batch
from farebox.plans.silver import append_feed, build_silver
from farebox.sources.deliveries import FileDirectory
from farebox.sources.warehouse import Warehouse, bronze_layer
from tests.golden import rows_of, write_file, write_golden
from tests.reference import normalise

BOTH = (GREEN, YELLOW)
JANUARY = YELLOW.batch_key(2023, 1)


@pytest.fixture()
def built(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files")
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/wh")
    refresh.refresh_all_layers({GREEN: files, YELLOW: files}, warehouse, "2023-01", "2023-05")
    write_file(spark, f"{tmp_path}/fix", YELLOW, (2023, 1), rows_of(YELLOW, (2023, 1), exclude=("y4", "y3")))
    return warehouse, files, FileDirectory(spark, f"{tmp_path}/fix").read(YELLOW.file_name(2023, 1))


def everything(warehouse):
    tables = warehouse.read_bronze(YELLOW), warehouse.read_bronze(GREEN), warehouse.read_silver(), warehouse.read_gold()
    return [normalise(t.collect()) for t in tables]


def test_readers_see_a_whole_batch_during_reloads(built):
    warehouse, files, fixed = built
    seen, stop = [], threading.Event()

    def january() -> int:
        return warehouse.read_bronze(YELLOW).where(F.col(BATCH_KEY) == JANUARY).count()

    def reader():
        while not stop.is_set():
            seen.append(january())

    thread = threading.Thread(target=reader)
    assert january() == 4
    thread.start()
    refresh.reload_batch(warehouse, YELLOW, JANUARY, fixed)
    stop.set()
    thread.join()
    assert january() == 2 and set(seen) <= {4, 2}
    # Each reload takes the place that the last one left.
    for rows, n in ((files.read(YELLOW.file_name(2023, 1)), 4), (fixed, 2), (fixed.limit(0), 0), (fixed, 2)):
        refresh.reload_batch(Warehouse(warehouse.spark, warehouse.root), YELLOW, JANUARY, rows)
        assert january() == n


@pytest.mark.parametrize("write", range(4))
def test_a_reload_that_stops_at_any_write_changes_nothing(built, monkeypatch, write):
    warehouse, _, fixed = built
    before = everything(warehouse)
    writes = []

    def stopping(name):
        whole = getattr(Warehouse, name)

        def run(self, *args, **kwargs):
            writes.append(name)
            if len(writes) > write:
                raise RuntimeError("stopped")
            whole(self, *args, **kwargs)

        return run

    with monkeypatch.context() as m:
        for name in ("replace_part", "replace_parts"):
            m.setattr(Warehouse, name, stopping(name))
        if write < 3:
            with pytest.raises(RuntimeError, match="stopped"):
                refresh.reload_batch(warehouse, YELLOW, JANUARY, fixed, update_layers=True)
            assert everything(warehouse) == before
        else:
            refresh.reload_batch(warehouse, YELLOW, JANUARY, fixed, update_layers=True)
            assert writes == ["replace_part", "replace_parts", "replace_parts"]
    refresh.reload_batch(warehouse, YELLOW, JANUARY, fixed, update_layers=True)
    updated = normalise(warehouse.read_gold().collect())
    refresh.rebuild_layers(warehouse, BOTH)
    assert updated == normalise(warehouse.read_gold().collect())
    assert warehouse.read_silver().count() == warehouse.read_bronze(YELLOW).count() + warehouse.read_bronze(GREEN).count()


def test_a_compaction_that_stops_keeps_every_row(built, monkeypatch):
    warehouse, _, _ = built
    rows = warehouse.read_bronze(YELLOW).where(F.col(BATCH_KEY) == JANUARY).drop(BATCH_KEY)
    same_date = rows.withColumn(YELLOW.pickup_date, F.lit(dt.date(2023, 1, 15))).repartition(4, F.rand(1))
    warehouse.replace_part(bronze_layer(YELLOW), JANUARY, same_date, YELLOW.pickup_date)
    before = everything(warehouse)
    whole = Warehouse.read_layer

    def breaking(self, layer, **more):
        found = whole(self, layer, **more)
        if "row" not in more:
            return found
        return found.withColumn("VendorID", F.when(F.col("VendorID") >= 0, F.raise_error(F.lit("stopped"))).cast("long"))

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "read_layer", breaking)
        with pytest.raises(Exception, match="stopped"):
            compact_bronze(warehouse, YELLOW)
    assert everything(warehouse) == before
    compact_bronze(warehouse, YELLOW)
    assert everything(warehouse) == before


def test_rows_appended_after_dates_moved_or_emptied_are_found(built):
    warehouse, files, fixed = built
    refresh.reload_batch(warehouse, YELLOW, JANUARY, fixed, update_layers=True)
    n = warehouse.read_silver().count()
    refresh.reload_batch(warehouse, YELLOW, JANUARY, files.read(YELLOW.file_name(2023, 1)))
    append_feed(warehouse, YELLOW)
    assert warehouse.read_silver().count() == n + warehouse.read_bronze(YELLOW).count()


def test_sql_views_follow_changes_of_parts(built):
    warehouse, _, fixed = built
    spark = warehouse.spark
    warehouse.register_tables(BOTH)
    refresh.reload_batch(warehouse, YELLOW, JANUARY, fixed, update_layers=True)
    delete_batch(warehouse, GREEN, GREEN.batch_key(2023, 5))
    assert spark.table("bronze.green_tripdata").count() == warehouse.read_bronze(GREEN).count()
    assert spark.table("bronze.yellow_tripdata").count() == warehouse.read_bronze(YELLOW).count()
    assert spark.table("silver.trips").count() == warehouse.read_silver().count()
    assert normalise(spark.table("gold.trips_by_hour").collect()) == normalise(warehouse.read_gold().collect())
    build_silver(warehouse, BOTH)
    assert spark.table("silver.trips").count() == warehouse.read_silver().count()
