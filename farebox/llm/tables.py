"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.sources.warehouse import work_root

# White space between words: space and the ASCII controls from tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    This cuts the lineage: whatever executor is lost later, the rows are read
    again instead of being computed again.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/farebox-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class PassingTables:
    """Tables in the shared work folder that are removed when the ``with`` block ends.

    Large steps in between need not stay on disk until the whole job is done.
    Nothing that is read after the block may depend on them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> PassingTables:
        return self

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`saved`, in a denser form."""
        path = f"{work_root(self._spark)}/farebox-{name}-{uuid.uuid4().hex[:12]}"
        self._made.append(path)
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *_: object) -> None:
        for made in self._made:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(made)
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        self._made.clear()


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def same(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition: equal keys, where NULL equals NULL."""
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition
