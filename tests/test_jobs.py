"""Each job against the DuckDB statement that states its result."""

import pytest

from farebox.jobs import answers, bronze, gate, ingest, layers, quality
from tests.reference import assert_same_rows, duck_rows, normalise

LAZY = [
    (answers.yellow_monthly_average_fare, answers.YELLOW_MONTHLY_AVERAGE_FARE_SQL, ("year", "month")),
    (answers.may_passengers_by_day_hour, answers.MAY_PASSENGERS_BY_DAY_HOUR_SQL, ("day", "pickup_hour")),
    (answers.passengers_by_hour, answers.MAY_PASSENGERS_BY_HOUR_OF_DAY_SQL, None),
    (answers.passengers_by_date_and_hour, answers.PASSENGERS_BY_DATE_HOUR_SQL, ("pickup_date", "pickup_hour")),
    (answers.monthly_average_fare_by_fleet, answers.MONTHLY_AVERAGE_FARE_BY_FLEET_SQL, None),
    (answers.monthly_average_fare_from_trips, answers.YELLOW_MONTHLY_AVERAGE_FROM_TRIPS_SQL, ("year", "month")),
    (answers.daily_trip_totals_by_fleet, answers.DAILY_TRIP_TOTALS_BY_FLEET_SQL, None),
    (answers.trips_by_vendor_month, answers.TRIPS_BY_VENDOR_MONTH_SQL, None),
    (quality.reversed_trip_alerts, quality.REVERSED_TRIP_ALERTS_SQL, None),
    (quality.reversed_trips, quality.REVERSED_TRIPS_SQL, None),
    (quality.reversed_trips_by_batch, quality.REVERSED_TRIPS_BY_BATCH_SQL, None),
    (quality.daily_reversed_trip_counts, quality.DAILY_REVERSED_TRIP_COUNTS_SQL, None),
    (quality.batch_lineage_summary, quality.BATCH_LINEAGE_SUMMARY_SQL, None),
    (quality.out_of_month_rows_by_batch, quality.OUT_OF_MONTH_ROWS_BY_BATCH_SQL, None),
    (answers.route_fares, answers.ROUTE_FARES_SQL, None),
    (answers.trips_under_way, answers.TRIPS_UNDER_WAY_SQL, None),
    (quality.late_arrivals_by_batch, quality.LATE_ARRIVALS_BY_BATCH_SQL, None),
    (quality.compare_redelivery, quality.COMPARE_REDELIVERY_SQL, None),
    (quality.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL, None),
    (gate.non_negative_gate, gate.YELLOW_ROWS_PASSING_GATE_SQL, None),
    (gate.gate_counts_by_batch, gate.GATE_COUNTS_BY_BATCH_SQL, None),
    (gate.gate_failures_report, gate.GATE_FAILURES_BY_COLUMN_SQL, None),
    (ingest.scan_monthly_file, ingest.YELLOW_FEBRUARY_FILE_SQL, None),
    (ingest.conform_feed_schema, ingest.RESEND_CONFORMED_SQL, None),
    (ingest.missing_month_files, ingest.MISSING_MONTH_FILES_SQL, None),
]

WRITING = [
    (gate.quarantine_gate_rejects, gate.GATE_REJECTS_SQL),
    (ingest.replace_landing_copy, ingest.RESEND_AS_DELIVERED_SQL),
    (ingest.land_monthly_files, ingest.LANDING_TABLE_TOTALS_SQL),
    (bronze.delete_batch_report, bronze.YELLOW_BATCH_TOTALS_WITHOUT_FEBRUARY_SQL),
    (bronze.reload_corrected_batch, bronze.YELLOW_BATCH_TOTALS_WITH_CORRECTED_MARCH_SQL),
    (bronze.backfill_month_range, bronze.BATCH_ROWS_AFTER_BACKFILL_SQL),
    (bronze.compact_bronze_files, bronze.YELLOW_BATCH_TOTALS_SQL),
    (layers.build_gold_hourly, layers.GOLD_HOURLY_SQL),
    (layers.canonical_trip_projection, layers.CANONICAL_GREEN_TRIPS_SQL),
    (layers.overwrite_silver_partitions, layers.SILVER_ROWS_BY_COLOR_DATE_SQL),
    (layers.append_to_silver, layers.SILVER_ROWS_BY_COLOR_DATE_SQL),
    (layers.silver_bronze_reconciliation, layers.SILVER_BRONZE_COUNTS_SQL),
    (layers.gold_silver_reconciliation, layers.GOLD_SILVER_TOTALS_SQL),
    (layers.incremental_gold_after_reload, layers.CORRECTED_GOLD_HOURLY_SQL),
    (layers.answers_after_corrected_batch, layers.CORRECTED_YELLOW_MONTHLY_AVERAGE_FARE_SQL),
    (layers.refresh_twice, layers.GOLD_HOURLY_SQL),
    (bronze.bronze_delivery_reconciliation, bronze.BRONZE_DELIVERY_RECONCILIATION_SQL),
    (bronze.add_bronze_column, bronze.YELLOW_FEES_BY_BATCH_SQL),
    (lambda *at: bronze.log_bronze_alerts(*at).drop("checked_at"), bronze.REVERSED_TRIP_LOG_SQL),
    (layers.load_changed_deliveries, layers.LOADED_CHANGES_SQL),
    (layers.hourly_volume_alert, layers.HOURLY_VOLUME_ALERT_SQL),
    (layers.publish_layer_tables, layers.CATALOG_TABLES_SQL),
]


@pytest.mark.parametrize("job,sql,order", LAZY, ids=[j.__name__ for j, _, _ in LAZY])
def test_lazy_job_matches_sql(spark, sf001, job, sql, order):
    assert_same_rows(job(spark, sf001), sql, sf001, ordered_by=order)


@pytest.mark.parametrize("job,sql,order", LAZY, ids=[j.__name__ for j, _, _ in LAZY])
def test_lazy_job_matches_sql_on_odd_rows(spark, odd, job, sql, order):
    assert_same_rows(job(spark, odd), sql, odd, ordered_by=order)


@pytest.mark.parametrize("job,sql", WRITING, ids=[j.__name__ for j, _ in WRITING])
def test_writing_job_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


def test_bronze_loads_match_sql_apart_from_load_time(spark, sf001):
    from farebox.feeds import GREEN, YELLOW
    from farebox.jobs import sql as ref

    for job, feed in ((bronze.load_bronze_batches, YELLOW), (bronze.green_bronze_rows, GREEN)):
        df = job(spark, sf001)
        assert df.columns == feed.bronze_columns
        cols = ", ".join(feed.bronze_columns[:-1])
        assert_same_rows(df.drop("ingestion_datetime"), f"SELECT {cols} FROM ({ref.bronze(feed)})", sf001)
        assert df.where("ingestion_datetime IS NULL").count() == 0


def test_silver_matches_sql_apart_from_processing_time(spark, sf001):
    df = layers.build_silver_trips(spark, sf001)
    assert df.columns[-1] == "__timestamp"
    cols = "vendor_id, passenger_count, total_amount, pickup_date, pickup_datetime, dropoff_datetime, color"
    from farebox.jobs import sql as ref

    assert_same_rows(df.drop("__timestamp"), f"WITH {ref.layers()} SELECT {cols} FROM silver", sf001)


def test_validate_file_schema_lists_every_difference(spark, sf001):
    got = normalise(ingest.validate_file_schema(spark, sf001).drop("source_file").distinct().collect())
    want = normalise(
        [
            ("green_trips", "ehail_fee", "type", "double", "int"),
            ("yellow_resend", "VendorID", "type", "int", "bigint"),
            ("yellow_resend", "passenger_count", "type", "bigint", "double"),
            ("yellow_resend", "payment_type", "type", "int", "bigint"),
            ("yellow_resend", "airport_fee", "case", "double", "double"),
            ("yellow_resend", "cbd_congestion_fee", "extra", "double", None),
        ]
    )
    assert got == want
    files = {r[0] for r in ingest.validate_file_schema(spark, sf001).select("source_file").collect()}
    _, green_files = duck_rows("SELECT DISTINCT source_file FROM green_trips", sf001)
    assert {r[0] for r in green_files} <= files


def test_scanning_a_month_without_a_file_is_an_error(spark, sf001):
    from farebox.sources.deliveries import MissingDelivery

    with pytest.raises(MissingDelivery, match="2023-07"):
        ingest.scan_monthly_file(spark, sf001, month="2023-07")


def test_relanded_table_takes_the_redelivery_layout(spark, sf001):
    landed = ingest.replace_landing_copy(spark, sf001)
    resend = spark.read.parquet(f"{sf001}/yellow_resend.parquet").drop("source_file")
    assert landed.schema == resend.schema
    assert landed.count() == resend.count()
