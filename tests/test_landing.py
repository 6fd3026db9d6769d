"""Landing files that are slices of one delivery table."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.feeds import YELLOW
from farebox.plans.landing import land_files
from farebox.sources.deliveries import DeliveryTable, FileDirectory
from farebox.sources.warehouse import Warehouse
from tests.golden import write_golden


class CountedTable(DeliveryTable):
    """A delivery table that counts how often its rows are asked for."""

    reads = 0

    def read(self, *args, **options):
        self.reads += 1
        return super().read(*args, **options)

    def scan(self, *args):
        self.reads += 1
        return super().scan(*args)


def test_any_number_of_months_takes_one_read(spark, tmp_path):
    write_golden(spark, f"{tmp_path}/files")
    files = FileDirectory(spark, f"{tmp_path}/files")
    originals = [files.read(YELLOW.file_name(2023, m)) for m in (1, 3, 5)]  # the others are empty
    names = [YELLOW.file_name(2023, m) for m in (1, 2, 3)]
    slices = [rows.withColumn("source_file", F.lit(name)) for name, rows in zip(names, originals)]
    reduce(DataFrame.unionByName, slices).write.parquet(f"{tmp_path}/table")

    table, warehouse = CountedTable(spark, f"{tmp_path}/table"), Warehouse(spark, f"{tmp_path}/wh")
    landed = land_files({YELLOW: table}, warehouse, "2023-01", "2023-03")
    assert table.reads == 1
    assert landed == [YELLOW.batch_key(2023, m) for m in (1, 2, 3)]
    for original, key in zip(originals, landed):
        copy = warehouse.read_landing(key)
        assert copy.columns == original.columns
        assert copy.exceptAll(original).isEmpty() and original.exceptAll(copy).isEmpty()

    warehouse.read_landing(landed[1]).limit(0).write.mode("overwrite").parquet(warehouse.landing_path(landed[0]))
    land_files({YELLOW: table}, warehouse, "2023-03", "2023-03")
    assert warehouse.read_landing(landed[0]).isEmpty()  # other months stay as they were
