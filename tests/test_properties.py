"""Layer properties: batch order and reloads do not change bronze; counts carry through."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from farebox.feeds import GREEN, YELLOW
from farebox.functions.months import Month
from farebox.operators.rollup import hourly_rollup
from farebox.operators.unify import silver_trips
from farebox.plans.bronze import load_month
from farebox.sources.deliveries import DeliveryTable
from farebox.sources.warehouse import Warehouse
from tests.reference import normalise

MONTHS = [Month(2023, m) for m in range(1, 6)]


@settings(max_examples=3, deadline=None)
@given(order=st.permutations(MONTHS), repeat=st.sampled_from(MONTHS))
def test_batch_order_and_reloads_do_not_change_bronze(spark, sf001, tmp_path_factory, order, repeat):
    source = DeliveryTable(spark, f"{sf001}/yellow_trips.parquet")
    reference = Warehouse(spark, str(tmp_path_factory.mktemp("in_order")))
    shuffled = Warehouse(spark, str(tmp_path_factory.mktemp("shuffled")))
    for m in MONTHS:
        load_month(source, reference, YELLOW, m)
    for m in list(order) + [repeat]:
        load_month(source, shuffled, YELLOW, m)
    drop = "ingestion_datetime"
    assert normalise(shuffled.read_bronze(YELLOW).drop(drop).collect()) == normalise(
        reference.read_bronze(YELLOW).drop(drop).collect()
    )


def test_counts_carry_through_silver_and_gold(spark, sf001, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    sources = {f: DeliveryTable(spark, f"{sf001}/{t}") for f, t in ((GREEN, "green_trips.parquet"), (YELLOW, "yellow_trips.parquet"))}
    for feed, source in sources.items():
        for m in MONTHS:
            load_month(source, warehouse, feed, m)
    bronze_rows = sum(warehouse.read_bronze(f).count() for f in sources)
    silver = silver_trips({f: warehouse.read_bronze(f) for f in sources})
    gold = hourly_rollup(silver)
    assert silver.count() == bronze_rows
    assert gold.agg(F.sum("quantity")).collect()[0][0] == bronze_rows
    bronze_amount = sum(
        warehouse.read_bronze(f).agg(F.sum(F.round(F.col("total_amount") * 100).cast("long"))).collect()[0][0]
        for f in sources
    )
    gold_amount = gold.agg(F.sum(F.round(F.col("total_amount") * 100).cast("long"))).collect()[0][0]
    assert gold_amount == bronze_amount
