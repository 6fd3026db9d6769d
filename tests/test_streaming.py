"""Streaming jobs over hand-made files arriving in two waves with a restart between."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.feeds import GREEN, YELLOW
from farebox.plans.bronze import replace_batch
from farebox.sources.warehouse import Warehouse
from farebox.streaming import ingest
from tests.golden import EXPECTED_GOLD, rows_of, write_file

WAVES = (((2023, 1), (2023, 2), (2023, 3)), ((2023, 4), (2023, 5)))


def key(r):
    return (r[0] is not None, r[0] or dt.date.min, r[1] or 0, r[2])


@pytest.fixture()
def inboxes(tmp_path):
    return {GREEN: f"{tmp_path}/inbox/green", YELLOW: f"{tmp_path}/inbox/yellow"}


def arrive(spark, inboxes, months):
    for feed, inbox in inboxes.items():
        for m in months:
            write_file(spark, inbox, feed, m, rows_of(feed, m))


def test_streamed_rollup_equals_batch_rollup_across_restart(spark, tmp_path, inboxes):
    gold, ckpt = f"{tmp_path}/gold", f"{tmp_path}/ckpt"
    for months in WAVES:
        arrive(spark, inboxes, months)
        ingest.maintain_hourly_rollup(spark, inboxes, gold, ckpt)
    got = sorted((tuple(r) for r in spark.read.parquet(gold).collect()), key=key)
    assert got == sorted(EXPECTED_GOLD, key=key)


def test_streamed_and_batch_loads_share_one_bronze_table(spark, tmp_path, inboxes):
    warehouse, inbox = Warehouse(spark, f"{tmp_path}/wh"), inboxes[YELLOW]
    for months in WAVES:
        arrive(spark, {YELLOW: inbox}, months)
        ingest.ingest_bronze(warehouse, inbox, YELLOW, f"{tmp_path}/ckpt")
        ingest.ingest_bronze(warehouse, inbox, YELLOW, f"{tmp_path}/ckpt")

    def per_batch():
        return dict(warehouse.read_bronze(YELLOW).groupBy("transient_table_name").count().collect())

    loaded = {"yellow_tripdata_2023_01": 4, "yellow_tripdata_2023_03": 1, "yellow_tripdata_2023_05": 4}
    assert per_batch() == loaded
    ingest.ingest_bronze(warehouse, inbox, YELLOW, f"{tmp_path}/new_ckpt")  # every file once more
    assert per_batch() == loaded
    january = spark.read.parquet(f"{inbox}/{YELLOW.file_name(2023, 1)}")
    replace_batch(warehouse, YELLOW, "yellow_tripdata_2023_06", january)
    replace_batch(warehouse, YELLOW, "yellow_tripdata_2023_05", january.limit(0))
    assert per_batch() == {"yellow_tripdata_2023_01": 4, "yellow_tripdata_2023_03": 1, "yellow_tripdata_2023_06": 4}


def test_file_lacking_a_column_stops_the_stream_until_it_is_mended(spark, tmp_path, inboxes):
    inbox, out, ckpt = inboxes[YELLOW], f"{tmp_path}/fare", f"{tmp_path}/ckpt"
    arrive(spark, {YELLOW: inbox}, [(2023, 1)])
    ingest.maintain_monthly_average_fare(spark, inbox, YELLOW, out, ckpt)
    write_file(spark, f"{tmp_path}/made", YELLOW, (2023, 5), rows_of(YELLOW, (2023, 5)))
    may = spark.read.parquet(f"{tmp_path}/made/{YELLOW.file_name(2023, 5)}")
    target = f"{inbox}/{YELLOW.file_name(2023, 5)}"

    may.drop("tip_amount").write.parquet(target)
    with pytest.raises(Exception, match="tip_amount"):
        ingest.maintain_monthly_average_fare(spark, inbox, YELLOW, out, ckpt)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(2023, 1, 30.0)]

    may.write.mode("overwrite").parquet(target)
    ingest.maintain_monthly_average_fare(spark, inbox, YELLOW, out, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(2023, 1, 30.0), (2023, 5, 10.13)]


def test_later_file_may_have_other_types_and_spelling(spark, tmp_path, inboxes):
    inbox, out, ckpt = inboxes[YELLOW], f"{tmp_path}/fare", f"{tmp_path}/ckpt"
    arrive(spark, {YELLOW: inbox}, [(2023, 1)])
    ingest.maintain_monthly_average_fare(spark, inbox, YELLOW, out, ckpt)
    write_file(spark, f"{tmp_path}/made", YELLOW, (2023, 5), rows_of(YELLOW, (2023, 5)))
    may = spark.read.parquet(f"{tmp_path}/made/{YELLOW.file_name(2023, 5)}")
    may = may.withColumn("passenger_count", F.col("passenger_count").cast("long")).withColumnRenamed("airport_fee", "Airport_fee")
    may.select(*reversed(may.columns)).write.parquet(f"{inbox}/{YELLOW.file_name(2023, 5)}")
    ingest.maintain_monthly_average_fare(spark, inbox, YELLOW, out, ckpt)
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == [(2023, 1, 30.0), (2023, 5, 10.13)]


def test_streamed_alerts_and_gate_counts(spark, tmp_path, inboxes):
    for months in WAVES:
        arrive(spark, inboxes, months)
        ingest.maintain_reversed_alerts(spark, inboxes, f"{tmp_path}/alerts", f"{tmp_path}/c1")
        ingest.maintain_gate_counts(spark, inboxes, f"{tmp_path}/gate", f"{tmp_path}/c2")
    alerts = ingest.with_zero_counts(spark.read.parquet(f"{tmp_path}/alerts"), (GREEN, YELLOW))
    assert sorted(tuple(r) for r in alerts.collect()) == [("green_tripdata", 1), ("yellow_tripdata", 1)]
    gate = {r[0]: tuple(r)[1:] for r in spark.read.parquet(f"{tmp_path}/gate").collect()}
    assert gate["yellow_tripdata_2023_01"] == (6, 4, 1, 1)
    assert gate["yellow_tripdata_2023_05"] == (5, 4, 1, 0)


def test_streamed_monthly_average(spark, tmp_path, inboxes):
    out = f"{tmp_path}/fare"
    for months in WAVES:
        arrive(spark, {YELLOW: inboxes[YELLOW]}, months)
        ingest.maintain_monthly_average_fare(spark, inboxes[YELLOW], YELLOW, out, f"{tmp_path}/ckpt")
    got = sorted((tuple(r) for r in spark.read.parquet(out).collect()), reverse=True)
    assert got == [(2023, 5, 10.13), (2023, 3, 0.0), (2023, 1, 30.0)]


def test_streamed_silver_is_partitioned_by_date(spark, tmp_path, inboxes):
    silver = f"{tmp_path}/silver"
    for months in WAVES:
        arrive(spark, inboxes, months)
        ingest.ingest_silver(spark, inboxes, silver, f"{tmp_path}/ckpt")
    df = spark.read.parquet(silver)
    assert df.count() == 13
    assert df.where(F.col("pickup_date").isNull()).count() == 1
    assert any(p.name.startswith("pickup_date=") for p in (tmp_path / "silver").iterdir())


def test_stream_started_on_an_empty_inbox_picks_up_later_files(spark, tmp_path, inboxes):
    import os

    os.makedirs(inboxes[YELLOW])
    warehouse, ckpt = Warehouse(spark, f"{tmp_path}/wh"), f"{tmp_path}/ckpt"
    ingest.ingest_bronze(warehouse, inboxes[YELLOW], YELLOW, ckpt)
    arrive(spark, {YELLOW: inboxes[YELLOW]}, [(2023, 1)])
    ingest.ingest_bronze(warehouse, inboxes[YELLOW], YELLOW, ckpt)
    assert warehouse.read_bronze(YELLOW).count() == 4
