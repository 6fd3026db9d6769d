"""Schema validation and conformance across drifting monthly layouts."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import YELLOW
from farebox.operators.conform import schema_differences
from farebox.plans.bronze import bronze_view
from farebox.sources.deliveries import FileDirectory
from tests.golden import rows_of, write_file


def test_months_with_different_types_read_together(spark, tmp_path):
    as_long = T.StructType(
        [T.StructField(f.name, T.LongType() if f.name == "passenger_count" else f.dataType) for f in YELLOW.schema.fields]
    )
    january = [dict(r, passenger_count=int(r["passenger_count"])) for r in rows_of(YELLOW, (2023, 1)) if r["passenger_count"] is not None]
    write_file(spark, str(tmp_path), YELLOW, (2023, 1), january, schema=as_long)
    write_file(spark, str(tmp_path), YELLOW, (2023, 3), rows_of(YELLOW, (2023, 3)))
    write_file(spark, str(tmp_path), YELLOW, (2023, 2), [])
    bronze = bronze_view(FileDirectory(spark, str(tmp_path)), YELLOW, "2023-01", "2023-03")
    assert bronze.schema["passenger_count"].dataType == T.DoubleType()
    per_batch = {r[0]: r[1] for r in bronze.groupBy("transient_table_name").agg(F.sum("passenger_count")).collect()}
    assert per_batch == {"yellow_tripdata_2023_01": 5.0, "yellow_tripdata_2023_03": 1.0}


def test_a_column_differing_in_case_and_type_gives_two_rows():
    found = T.StructType(
        [T.StructField("Airport_Fee" if f.name == "airport_fee" else f.name, T.FloatType() if f.name == "airport_fee" else f.dataType) for f in YELLOW.schema.fields]
        + [T.StructField("source_file", T.StringType())]
    )
    diffs = {(d.column_name, d.issue, d.found_type, d.declared_type) for d in schema_differences(found, YELLOW.schema)}
    assert diffs == {("airport_fee", "case", "float", "double"), ("airport_fee", "type", "float", "double")}


def test_missing_and_extra_columns_are_reported():
    fields = [f for f in YELLOW.schema.fields if f.name != "tip_amount"] + [T.StructField("cbd_congestion_fee", T.DoubleType())]
    diffs = {(d.column_name, d.issue) for d in schema_differences(T.StructType(fields), YELLOW.schema)}
    assert diffs == {("tip_amount", "missing"), ("cbd_congestion_fee", "extra")}
