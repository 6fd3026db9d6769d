"""Incremental refresh after a reload rewrites only the dates the batch touches."""

import os

import pytest

from farebox.feeds import GREEN, YELLOW
from farebox.plans.gold import build_gold
from farebox.plans.refresh import refresh_all_layers, reload_batch
from farebox.plans.silver import build_silver
from farebox.sources.deliveries import FileDirectory
from farebox.sources.warehouse import Warehouse
from tests.golden import rows_of, write_file, write_golden
from tests.reference import normalise


def snapshot(folder: str) -> dict[str, dict[str, float]]:
    """Data files and their modification times per partition folder."""
    out = {}
    for part in sorted(os.listdir(folder)):
        path = os.path.join(folder, part)
        if os.path.isdir(path):
            out[part] = {f: os.stat(os.path.join(path, f)).st_mtime_ns for f in os.listdir(path) if f.endswith(".parquet")}
    return out


def test_reload_rewrites_only_touched_dates(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files")
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/wh")
    refresh_all_layers({GREEN: files, YELLOW: files}, warehouse, "2023-01", "2023-05")
    silver_before, gold_before = snapshot(warehouse.silver_path), snapshot(warehouse.gold_path)

    write_file(spark, f"{tmp_path}/fix", YELLOW, (2023, 1), rows_of(YELLOW, (2023, 1), exclude=("y4", "y2")))
    fixed = FileDirectory(spark, f"{tmp_path}/fix").read(YELLOW.file_name(2023, 1))
    touched = reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 1), fixed, update_layers=True, feeds=(GREEN, YELLOW))
    assert [d.isoformat() for d in touched] == ["2022-12-31", "2023-01-15", "2023-01-16"]

    for before, folder in ((silver_before, warehouse.silver_path), (gold_before, warehouse.gold_path)):
        after = snapshot(folder)
        for part, files_before in before.items():
            if not any(d.isoformat() in part for d in touched):
                assert after[part] == files_before, part

    rebuilt = Warehouse(spark, f"{tmp_path}/rebuilt")
    refresh_all_layers({GREEN: files, YELLOW: files}, rebuilt, "2023-01", "2023-05")
    reload_batch(rebuilt, YELLOW, YELLOW.batch_key(2023, 1), fixed)
    build_silver(rebuilt, (GREEN, YELLOW))
    build_gold(rebuilt)
    assert normalise(warehouse.read_gold().collect()) == normalise(rebuilt.read_gold().collect())


def test_reload_without_naming_feeds_keeps_other_fleets(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files")
    files = FileDirectory(spark, f"{tmp_path}/files")
    warehouse = Warehouse(spark, f"{tmp_path}/wh")
    refresh_all_layers({GREEN: files, YELLOW: files}, warehouse, "2023-01", "2023-05")
    before = normalise(warehouse.read_gold().collect())
    may = files.read(YELLOW.file_name(2023, 5))
    reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 5), may, update_layers=True)
    assert normalise(warehouse.read_gold().collect()) == before


def test_incremental_refresh_equals_full_rebuild(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files")
    files = FileDirectory(spark, f"{tmp_path}/files")
    full = Warehouse(spark, f"{tmp_path}/full")
    refresh_all_layers({GREEN: files, YELLOW: files}, full, "2023-01", "2023-05")
    inc = Warehouse(spark, f"{tmp_path}/inc")
    refresh_all_layers({GREEN: files, YELLOW: files}, inc, "2023-01", "2023-03")
    write_file(spark, f"{tmp_path}/files2", YELLOW, (2023, 1), rows_of(YELLOW, (2023, 1), exclude=("y2",)))
    for m in ((2023, 4), (2023, 5)):
        for feed in (GREEN, YELLOW):
            write_file(spark, f"{tmp_path}/files2", feed, m, rows_of(feed, m))
    write_file(spark, f"{tmp_path}/files2", GREEN, (2023, 1), rows_of(GREEN, (2023, 1)))
    later = FileDirectory(spark, f"{tmp_path}/files2")
    refresh_all_layers({GREEN: later, YELLOW: later}, inc, "2023-04", "2023-05", incremental=True)
    refresh_all_layers({YELLOW: later}, inc, "2023-01", "2023-01", incremental=True)
    refresh_all_layers({YELLOW: files}, inc, "2023-01", "2023-01", incremental=True)
    assert normalise(inc.read_gold().collect()) == normalise(full.read_gold().collect())
    assert normalise(inc.read_silver().drop("__timestamp").collect()) == normalise(
        full.read_silver().drop("__timestamp").collect()
    )


@pytest.mark.parametrize("stop_at", ["refresh_silver_dates", "refresh_gold_dates"])
def test_rerun_of_a_stopped_reload_clears_old_trips(spark, tmp_path, monkeypatch, stop_at):
    from farebox.plans import refresh

    files = {f: FileDirectory(spark, f"{tmp_path}/files") for f in (GREEN, YELLOW)}
    for feed in files:
        write_file(spark, f"{tmp_path}/files", feed, (2023, 1), rows_of(feed, (2023, 1)))
    wh = Warehouse(spark, f"{tmp_path}/wh")
    refresh.refresh_all_layers(files, wh, "2023-01", "2023-01")
    write_file(spark, f"{tmp_path}/fix", YELLOW, (2023, 1), rows_of(YELLOW, (2023, 1), exclude=("y3",)))
    corrected = FileDirectory(spark, f"{tmp_path}/fix").read(YELLOW.file_name(2023, 1))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(refresh, stop_at, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.reload_batch(wh, YELLOW, YELLOW.batch_key(2023, 1), corrected, update_layers=True)
    refresh.reload_batch(wh, YELLOW, YELLOW.batch_key(2023, 1), corrected, update_layers=True)
    found = sorted(wh.read_gold().collect(), key=str)
    build_silver(wh, (GREEN, YELLOW))
    build_gold(wh)
    assert found == sorted(wh.read_gold().collect(), key=str)
