"""Layered tables kept as Parquet directories under one root.

``{root}/landing/landing_table={batch}``  one unchanged copy per delivered file
``{root}/bronze/{feed}``        conformed, gated rows, partitioned by batch key, then pickup date
``{root}/silver/trips``         both feeds in canonical form, partitioned by pickup date
``{root}/gold/trips_by_hour``   hourly rollup
``{root}/gold/amounts_by_hour`` summaries of the amounts per hour, where they are wanted

Bronze, silver and gold change without a gap. New rows are written to a place
under the root where no reader looks, ``{root}/place=1`` for instance, and one
small record in ``{root}/published`` then says where each table lies and which of
its parts (bronze batches, pickup dates) lie elsewhere. A change that breaks off
leaves no record, so readers keep what they have and the next try starts over.
Freed places are written again by later changes: a query has until the next but
one change of a part to finish, and the copies don't pile up.

Bronze puts the batch key first in its partition path, so that a batch is one
folder whatever the dates of its rows. All I/O goes through Spark readers and
writers, so the root may be on any Hadoop-compatible file system.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import BATCH_KEY, FeedSpec

LANDING_TABLE = "landing_table"
PUBLISHED = "version long, name string, part string, place int"
NO_DATE = "__HIVE_DEFAULT_PARTITION__"

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType(), True),
        T.StructField("passenger_count", T.DoubleType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("pickup_date", T.DateType(), True),
        T.StructField("pickup_datetime", T.TimestampNTZType(), True),
        T.StructField("dropoff_datetime", T.TimestampNTZType(), True),
        T.StructField("color", T.StringType(), True),
        T.StructField("__timestamp", T.TimestampType(), True),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("pickup_date", T.DateType(), True),
        T.StructField("pickup_hour", T.IntegerType(), True),
        T.StructField("color", T.StringType(), True),
        T.StructField("quantity", T.LongType(), True),
        T.StructField("total_amount", T.DoubleType(), True),
        T.StructField("passenger_count", T.DoubleType(), True),
    ]
)


def date_dir(d) -> str:
    """Partition directory value of a date; NULL has Spark's default name."""
    return NO_DATE if d is None else d.isoformat()


class Layer(NamedTuple):
    """A stored table that changes as a whole or by parts, the values of one partition column."""

    name: str
    schema: T.StructType
    part: str

    @property
    def value(self) -> Column:
        return F.coalesce(F.col(self.part).cast("string"), F.lit(NO_DATE))

    def is_part(self, parts: Iterable[str]) -> Column:
        return self.value.isin(list(parts))


SILVER = Layer("silver/trips", SILVER_SCHEMA, "pickup_date")
GOLD = Layer("gold/trips_by_hour", GOLD_SCHEMA, "pickup_date")
# Kept beside gold where it has been built once.
AMOUNTS = Layer(
    "gold/amounts_by_hour", T.StructType([*GOLD_SCHEMA.fields[:4], T.StructField("amounts", T.BinaryType(), True)]), "pickup_date"
)


def bronze_layer(feed: FeedSpec) -> Layer:
    return Layer(f"bronze/{feed.name}", feed.bronze_schema, BATCH_KEY)


class Whereabouts(NamedTuple):
    """The place of a table, and of the parts that lie elsewhere; None for parts without rows."""

    home: int
    moved: dict[str, int | None]

    def after(self, part: str | None, place: int | None) -> Whereabouts:
        if part is None:
            return Whereabouts(place, {})
        moved = {p: at for p, at in self.moved.items() if p != part}
        return Whereabouts(self.home, moved if place == self.home else moved | {part: place})

    def live(self, part: str | None) -> set:
        """Places that hold rows of a part, or of the table."""
        return {self.home, *self.moved.values()} if part is None else {self.moved.get(part, self.home)}


def work_root(spark: SparkSession) -> str:
    """Shared folder for a job's own tables.

    Uses the session's ``spark.checkpoint.dir``. Only when that is unset on a
    local master (tests, a laptop) is a fresh local directory taken and set as
    the checkpoint directory; on a cluster an unset value is an error, because
    a machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job tables")
    local = tempfile.mkdtemp(prefix="farebox-")
    spark.sparkContext.setCheckpointDir(local)
    return local


class Warehouse:
    """Paths, readers and writers of the four layers."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, Whereabouts] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        # Inside a change: what was published when it began, and what it has changed since.
        self._base = base
        self._changed: list[tuple[Layer, str | None, int | None]] = []

    @classmethod
    def scratch(cls, spark: SparkSession, name: str = "run") -> Warehouse:
        """A new, empty warehouse under the session's shared work folder."""
        return cls(spark, f"{work_root(spark)}/farebox-{name}-{uuid.uuid4().hex[:12]}")

    # paths
    @property
    def landing_root(self) -> str:
        return f"{self.root}/landing"

    def landing_path(self, table: str) -> str:
        return f"{self.landing_root}/{LANDING_TABLE}={table}"

    def _path(self, layer: Layer, place: int) -> str:
        return f"{self.root}/place={place}/{layer.name}" if place else f"{self.root}/{layer.name}"

    @property
    def silver_path(self) -> str:
        return self._path(SILVER, self._whereabouts(SILVER).home)

    @property
    def gold_path(self) -> str:
        return self._path(GOLD, self._whereabouts(GOLD).home)

    # where readers find the rows of each table, and changes of that
    def _published(self) -> dict[str, Whereabouts]:
        if self._base is not None:
            return self._base
        try:
            records = self.spark.read.schema(PUBLISHED).parquet(f"{self.root}/published")
        except AnalysisException:
            return {}
        latest = records.groupBy("name", "part").agg(F.max(F.struct("version", "place")).alias("latest")).select("name", "part", "latest.*")
        found: dict[str, Whereabouts] = {}
        whole: dict[str, int] = {}
        for row in sorted(latest.collect(), key=lambda r: (r["part"] is not None, r["version"])):
            if row["part"] is None:
                whole[row["name"]] = row["version"]
            if row["version"] >= whole.get(row["name"], 0):
                found[row["name"]] = found.get(row["name"], Whereabouts(0, {})).after(row["part"], row["place"])
        return found

    def _whereabouts(self, layer: Layer) -> Whereabouts:
        found = self._published().get(layer.name, Whereabouts(0, {}))
        return reduce(lambda w, c: w.after(*c[1:]), [c for c in self._changed if c[0].name == layer.name], found)

    def holds(self, layer: Layer) -> bool:
        """Whether a table has been written."""
        return layer.name in self._published() or any(c[0] == layer for c in self._changed)

    @contextmanager
    def changes(self) -> Iterator[Warehouse]:
        """A view of this warehouse whose changes readers see all at once at its end, or never if it fails."""
        if self._base is not None:  # part of a larger change
            yield self
            return
        draft = Warehouse(self.spark, self.root, self._published())
        yield draft
        if not draft._changed:
            return
        version = time.time_ns()
        rows = {(layer.name, part): (version + i, layer.name, part, place) for i, (layer, part, place) in enumerate(draft._changed)}
        record = self.spark.createDataFrame(list(rows.values()), PUBLISHED)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/published")
        for layer in {c[0].name: c[0] for c in draft._changed}.values():
            if self._is_registered(layer.name.replace("/", ".")):
                self._create_layer_view(layer)

    def _free(self, layer: Layer, part: str | None = None) -> int:
        """The first place where neither readers nor this change have rows of the part or table."""
        used = self._published().get(layer.name, Whereabouts(0, {})).live(part) | self._whereabouts(layer).live(part)
        return next(place for place in range(len(used) + 1) if place not in used)

    def replace_table(self, layer: Layer, rows: DataFrame) -> None:
        """Replace all rows of a table, partitioned by its parts."""
        with self.changes() as draft:
            place = draft._free(layer)
            rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(layer.part).parquet(self._path(layer, place))
            draft._changed.append((layer, None, place))

    def replace_parts(self, layer: Layer, rows: DataFrame, parts: Iterable[str], gone: Iterable[str] = ()) -> None:
        """Replace ``parts``, all of which occur in ``rows``, and drop the rows of those that are ``gone``."""
        with self.changes() as draft:
            places: dict[int, list[str]] = {}
            for part in parts:
                places.setdefault(draft._free(layer, part), []).append(part)
            for place, some in places.items():
                chosen = rows.where(layer.is_part(some)) if len(places) > 1 else rows
                writer = chosen.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(layer.part)
                writer.parquet(self._path(layer, place))
            draft._changed += [(layer, part, place) for place, some in places.items() for part in some]
            draft._changed += [(layer, part, None) for part in gone]

    def replace_part(self, layer: Layer, part: str, rows: DataFrame, partition_by: str) -> None:
        """Replace one part by ``rows``, which lack the part's column and may be none."""
        with self.changes() as draft:
            place = draft._free(layer, part)
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(partition_by)
            writer.parquet(f"{self._path(layer, place)}/{layer.part}={part}")
            draft._changed.append((layer, part, place))

    def drop_part(self, layer: Layer, part: str) -> None:
        with self.changes() as draft:
            draft._changed.append((layer, part, None))

    def append(self, layer: Layer, rows: DataFrame) -> None:
        """Add ``rows`` to a table where it lies; readers may see some of them before the end."""
        emptied = [p for p, at in self._whereabouts(layer).moved.items() if at is None]
        for place, here in self._conditions(layer):
            rows.where(here).write.mode("append").partitionBy(layer.part).parquet(self._path(layer, place))
        back = rows.where(layer.is_part(emptied))
        self.replace_parts(layer, back, [r[0] for r in back.select(layer.value).distinct().collect()] if emptied else [])

    def _conditions(self, layer: Layer) -> list[tuple[int, Column]]:
        """Each place with rows of a table, and which of the rows there count."""
        home, moved = self._whereabouts(layer)
        found = [(home, ~layer.is_part(moved) if moved else F.lit(True))]
        for place in sorted({at for at in moved.values() if at is not None}):
            found.append((place, layer.is_part(p for p, at in moved.items() if at == place)))
        return found

    def table_path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # existence and reads
    def exists(self, path: str) -> bool:
        """True when ``path`` exists; an empty table directory counts.

        This lists the files under ``path``, so it is used only on one batch
        or one date folder, never on a whole table.
        """
        try:
            self.spark.read.format("binaryFile").load(path)
        except AnalysisException:
            return False
        return True

    def read_landing(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.landing_path(table))

    def read_bronze(self, feed: FeedSpec) -> DataFrame:
        """Bronze rows in declared order; an absent table reads as empty."""
        return self.read_layer(bronze_layer(feed))

    def read_silver(self) -> DataFrame:
        return self.read_layer(SILVER)

    def read_gold(self) -> DataFrame:
        return self.read_layer(GOLD)

    def read_layer(self, layer: Layer, **more: Column) -> DataFrame:
        """Current rows of a stored table, with ``more`` columns about the files they lie in."""
        columns = [*layer.schema.fieldNames(), *(column.alias(name) for name, column in more.items())]
        found = [(self._rows(self._path(layer, place), layer.schema), here) for place, here in self._conditions(layer)]
        parts = [rows.where(here).select(*columns) for rows, here in found if rows is not None]
        if not parts:
            return self.spark.createDataFrame([], layer.schema).select("*", *(F.lit(None).alias(name) for name in more))
        return reduce(DataFrame.unionByName, parts)

    def read_table(self, layer: str, name: str, schema: T.StructType | None = None) -> DataFrame:
        path = self.table_path(layer, name)
        if schema is None:
            return self.spark.read.parquet(path)
        rows = self._rows(path, schema)
        return self.spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())

    def _rows(self, path: str, schema: T.StructType) -> DataFrame | None:
        """Rows of a partitioned table with a known schema; None if the path is absent."""
        try:
            return self.spark.read.schema(schema).option("basePath", path).parquet(path)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            return None

    def landed_tables(self) -> list[str]:
        """Names of all landing tables, found by listing their files."""
        try:
            files = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(self.landing_root)
        except AnalysisException:
            return []
        return sorted(r[0] for r in files.select(LANDING_TABLE).distinct().collect()) if LANDING_TABLE in files.columns else []

    def _is_registered(self, name: str) -> bool:
        """Whether the catalog has a view of this warehouse's table ``name``."""
        if not self.spark.catalog.tableExists(name):
            return False
        owner = self.spark.sql(f"SHOW TBLPROPERTIES {name} ('warehouse')").first()
        return owner is not None and owner["value"] == self.root

    def _create_view(self, name: str, schema: T.StructType, sources: list[tuple[str, str]]) -> None:
        """A catalog view of the rows at (path, condition) sources; paths without files have none."""
        selected = []
        for path, condition in sources:
            try:
                self.spark.read.parquet(path)
            except AnalysisException:  # no data files yet
                continue
            columns = ", ".join(f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema)
            selected.append(f"SELECT {columns} FROM parquet.`{path}` WHERE {condition}")
        if not selected:
            selected.append("SELECT " + ", ".join(f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema) + " WHERE false")
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('warehouse' = '{self.root}') AS {' UNION ALL '.join(selected)}")

    def _create_layer_view(self, layer: Layer) -> None:
        home, moved = self._whereabouts(layer)

        def among(parts: Iterable[str]) -> str:
            return f"coalesce(CAST(`{layer.part}` AS STRING), '{NO_DATE}') IN ({', '.join(map(repr, parts))})"

        sources = [(self._path(layer, home), f"NOT {among(moved)}" if moved else "true")]
        for place in sorted({at for at in moved.values() if at is not None}):
            sources.append((self._path(layer, place), among(p for p, at in moved.items() if at == place)))
        self._create_view(layer.name.replace("/", "."), layer.schema, sources)

    def register_tables(self, feeds: Iterable[FeedSpec]) -> list[str]:
        """Enter the written layers in the session's catalog, so that SQL finds them by name.

        ``landing.{batch}`` for each landed file, ``bronze.{feed}`` for each
        feed, ``silver.trips`` and ``gold.trips_by_hour`` are catalog views over
        the layers' files: with a shared metastore every later session has them
        too. Changes of a layer bring its view up to date. Returns the names.
        """
        layers = [*map(bronze_layer, feeds), SILVER, GOLD, *([AMOUNTS] if self.holds(AMOUNTS) else [])]
        landed = self.landed_tables()
        for database in ("landing", *dict.fromkeys(layer.name.split("/")[0] for layer in layers)):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/catalog/{database}'")
        for table in landed:
            self._create_view(f"landing.{table}", self.read_landing(table).schema, [(self.landing_path(table), "true")])
        for layer in layers:
            self._create_layer_view(layer)
        return [f"landing.{t}" for t in landed] + [layer.name.replace("/", ".") for layer in layers]
