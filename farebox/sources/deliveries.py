"""Delivered monthly trip files.

A delivery is one file per feed and month, ``{feed}_{YYYY}-{MM}.parquet``,
read with its own schema: months may differ in column order, spelling and
types until the bronze load conforms them. Two stores are supported:

* :class:`FileDirectory` - files under a root directory (local, HDFS, S3 ...).
* :class:`DeliveryTable` - one Parquet table in which column ``source_file``
  names the file each row came in. Reading one file is a pushed-down filter on
  that column, and reading many files of the same layout is one scan.

Both raise :class:`MissingDelivery` for a month that has no file, so a run can
stop before it changes any table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SOURCE_FILE = "source_file"


class MissingDelivery(FileNotFoundError):
    """A requested monthly file was never delivered."""


class Deliveries:
    """Read access to delivered files by name."""

    one_table = False  # whether all files are slices of one table, best read in one scan

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def read(self, file_name: str, check: bool = True) -> DataFrame:
        """One file's rows with the file's own columns, order and types.

        A missing file raises :class:`MissingDelivery`; ``check=False`` lets a
        store skip a separate presence check the caller has already made.
        """
        raise NotImplementedError

    def exists(self, file_name: str) -> bool:
        raise NotImplementedError

    def file_names(self) -> DataFrame:
        """Distinct names of all delivered files, as column ``source_file``."""
        raise NotImplementedError

    def scan(self, file_names: Sequence[str]) -> list[DataFrame]:
        """Rows of several files with a ``source_file`` column.

        Returns one DataFrame per group of files that share a layout; the
        caller conforms each group to the declared schema before any union,
        because a column can be ``long`` in one month and ``double`` in another.
        """
        return [self.read(n).withColumn(SOURCE_FILE, F.lit(n)) for n in file_names]

    def stamps(self) -> dict[str, str]:
        """For each delivered file a text that changes whenever the file is written again."""
        raise NotImplementedError

    def missing(self, file_names: Sequence[str]) -> list[str]:
        """The names among ``file_names`` that have no delivered file."""
        return [n for n in file_names if not self.exists(n)]

    def require(self, file_names: Sequence[str]) -> None:
        """Raise :class:`MissingDelivery` listing every name without a file."""
        missing = self.missing(file_names)
        if missing:
            raise MissingDelivery(f"no delivered file for: {', '.join(missing)}")


def _stamp() -> Column:
    """Aggregate: number, size and latest change of stored files, as one text."""
    return F.concat_ws(" ", F.count("*").cast("string"), F.sum("length").cast("string"), F.max("modificationTime").cast("string"))


class FileDirectory(Deliveries):
    """Delivered files stored as ``{root}/{file_name}``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark)
        self.root = root.rstrip("/")

    def _path(self, file_name: str) -> str:
        return f"{self.root}/{file_name}"

    def read(self, file_name: str, check: bool = True) -> DataFrame:
        try:
            return self.spark.read.parquet(self._path(file_name))
        except AnalysisException as exc:
            raise MissingDelivery(f"no delivered file {file_name} under {self.root}") from exc

    def exists(self, file_name: str) -> bool:
        try:
            self.spark.read.parquet(self._path(file_name))
        except AnalysisException:
            return False
        return True

    def _listing(self) -> DataFrame:
        listing = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.root)
        name = F.regexp_extract("path", r"([^/]+_\d{4}-\d{2}\.parquet)(/|$)", 1)
        return listing.select(name.alias(SOURCE_FILE), "length", "modificationTime").where(F.col(SOURCE_FILE) != "")

    def file_names(self) -> DataFrame:
        return self._listing().select(SOURCE_FILE).distinct()

    def stamps(self) -> dict[str, str]:
        return dict(self._listing().groupBy(SOURCE_FILE).agg(_stamp()).collect())


class DeliveryTable(Deliveries):
    """Delivered files stored as slices of one table keyed by ``source_file``."""

    one_table = True

    def __init__(self, spark: SparkSession, path: str, source_column: str = SOURCE_FILE):
        super().__init__(spark)
        self.path = path
        self.source_column = source_column
        self._table: DataFrame | None = None

    def table(self) -> DataFrame:
        """The whole delivery table; resolved once per object."""
        if self._table is None:
            self._table = self.spark.read.parquet(self.path)
        return self._table

    def read(self, file_name: str, check: bool = True) -> DataFrame:
        """One file's rows; ``check=False`` skips the presence check when the caller has done it."""
        if check and not self.exists(file_name):
            raise MissingDelivery(f"no delivered file {file_name} in {self.path}")
        return self._slice([file_name]).drop(self.source_column)

    def _slice(self, file_names: Sequence[str]) -> DataFrame:
        return self.table().where(F.col(self.source_column).isin(list(file_names)))

    def exists(self, file_name: str) -> bool:
        return not self._slice([file_name]).select(self.source_column).isEmpty()

    def file_names(self) -> DataFrame:
        return self.table().select(F.col(self.source_column).alias(SOURCE_FILE)).distinct()

    def stamps(self) -> dict[str, str]:
        """All files share the stamp of the whole table."""
        stored = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(self.path)
        stamp = f"{self.path} {stored.agg(_stamp()).first()[0]}"
        return {r[0]: stamp for r in self.file_names().collect()}

    def missing(self, file_names: Sequence[str]) -> list[str]:
        """One pushed-down aggregate finds which of ``file_names`` are present."""
        if not file_names:
            return []
        present = {
            r[0]
            for r in self._slice(file_names).select(self.source_column).distinct().collect()
        }
        return [n for n in file_names if n not in present]

    def scan(self, file_names: Sequence[str]) -> list[DataFrame]:
        """All requested files in one filtered scan; they share the table's layout."""
        df = self._slice(file_names)
        if self.source_column != SOURCE_FILE:
            df = df.withColumnRenamed(self.source_column, SOURCE_FILE)
        return [df]


class Redelivered(Deliveries):
    """Deliveries in which corrected files take the place of those with the same names."""

    def __init__(self, first: Deliveries, corrected: Deliveries):
        super().__init__(first.spark)
        self.first, self.corrected = first, corrected
        self.one_table = first.one_table
        self._replaced = {r[0] for r in corrected.file_names().collect()}

    def _holder(self, file_name: str) -> Deliveries:
        return self.corrected if file_name in self._replaced else self.first

    def read(self, file_name: str, check: bool = True) -> DataFrame:
        return self._holder(file_name).read(file_name, check)

    def exists(self, file_name: str) -> bool:
        return self._holder(file_name).exists(file_name)

    def file_names(self) -> DataFrame:
        return self.first.file_names().union(self.corrected.file_names()).distinct()

    def stamps(self) -> dict[str, str]:
        return self.first.stamps() | self.corrected.stamps()

    def scan(self, file_names: Sequence[str]) -> list[DataFrame]:
        parts = []
        for holder in (self.first, self.corrected):
            names = [n for n in file_names if self._holder(n) is holder]
            parts += holder.scan(names) if names else []
        return parts
