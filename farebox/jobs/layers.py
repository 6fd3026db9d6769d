"""Jobs that build, rebuild and reconcile silver and gold, and the full refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.feeds import BATCH_KEY, GREEN, YELLOW
from farebox.feeds import feed as feed_named
from farebox.functions.months import month_range
from farebox.jobs import DEFAULT_FIRST, DEFAULT_LAST, resend_delivery, sql, trip_deliveries
from farebox.jobs.bronze import loaded_bronze
from farebox.operators.demand import hourly_volumes
from farebox.operators.quality import gold_silver_reconciliation as reconcile_gold
from farebox.operators.quality import rows_per_date
from farebox.operators.quality import silver_bronze_reconciliation as reconcile_silver
from farebox.operators.rollup import amount_percentiles, month_bounds, monthly_average_amount
from farebox.operators.unify import canonical_trips, union_feeds
from farebox.plans.bronze import delete_batch
from farebox.plans.changes import load_changed_files
from farebox.plans.gold import build_gold
from farebox.plans.refresh import rebuild_layers, refresh_all_layers, reload_batch
from farebox.plans.silver import append_feed, build_silver
from farebox.sources.deliveries import Redelivered
from farebox.sources.warehouse import AMOUNTS, Warehouse

BOTH = (GREEN, YELLOW)


def built_layers(spark: SparkSession, deliveries_dir: str, first=DEFAULT_FIRST, last=DEFAULT_LAST, gold: bool = True) -> Warehouse:
    """A fresh warehouse with bronze, silver and (optionally) gold built for the range."""
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=BOTH, first=first, last=last)
    build_silver(warehouse, BOTH)
    if gold:
        build_gold(warehouse)
    return warehouse


def canonical_trip_projection(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Green bronze rows in canonical trip form."""
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=(GREEN,))
    return canonical_trips(warehouse.read_bronze(GREEN), GREEN)


def build_silver_trips(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Silver built from both bronze tables, read back."""
    return built_layers(spark, deliveries_dir, gold=False).read_silver()


def build_gold_hourly(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Gold built from silver, read back."""
    return built_layers(spark, deliveries_dir).read_gold()


def overwrite_silver_partitions(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Silver built with June included, then rebuilt after the June batches leave bronze."""
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=BOTH, first="2023-01", last="2023-06")
    build_silver(warehouse, BOTH)
    for feed in BOTH:
        delete_batch(warehouse, feed, feed.batch_key(2023, 6))
    build_silver(warehouse, BOTH)
    return rows_per_date(warehouse.read_silver(), "pickup_date")


def append_to_silver(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Silver written as green by overwrite, then yellow appended by column name."""
    warehouse = loaded_bronze(spark, deliveries_dir, feeds=BOTH)
    append_feed(warehouse, GREEN, overwrite=True)
    append_feed(warehouse, YELLOW)
    return rows_per_date(warehouse.read_silver(), "pickup_date")


def refresh_twice(
    spark: SparkSession,
    deliveries_dir: str,
    first: str = DEFAULT_FIRST,
    last: str = DEFAULT_LAST,
    feeds: tuple[str, ...] = ("green_tripdata", "yellow_tripdata"),
) -> DataFrame:
    """Run the full refresh twice in a row and return gold read back.

    ``feeds`` names the feeds whose files are landed and loaded; silver and
    gold are rebuilt from every bronze table present.
    """
    warehouse = Warehouse.scratch(spark, "refresh")
    deliveries = trip_deliveries(spark, deliveries_dir)
    chosen = [feed_named(f) for f in feeds]
    refresh_all_layers(deliveries, warehouse, first, last, feeds=chosen)
    refresh_all_layers(deliveries, warehouse, first, last, feeds=chosen)
    return warehouse.read_gold()


def _reload_march(spark: SparkSession, deliveries_dir: str, incremental: bool) -> Warehouse:
    warehouse = built_layers(spark, deliveries_dir)
    resend = resend_delivery(spark, deliveries_dir).read(YELLOW.file_name(2023, 3))
    reload_batch(warehouse, YELLOW, YELLOW.batch_key(2023, 3), resend, update_layers=incremental, feeds=BOTH)
    if not incremental:
        rebuild_layers(warehouse, BOTH)
    return warehouse


def incremental_gold_after_reload(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Gold after the March yellow batch is replaced and only touched dates are rewritten."""
    return _reload_march(spark, deliveries_dir, incremental=True).read_gold()


def answers_after_corrected_batch(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Yellow monthly average amount after March is replaced and the layers rebuilt."""
    return monthly_average_amount(_reload_march(spark, deliveries_dir, incremental=False).read_gold())


def silver_bronze_reconciliation(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Bronze and silver row counts per (color, pickup date)."""
    warehouse = built_layers(spark, deliveries_dir, gold=False)
    return reconcile_silver({f: warehouse.read_bronze(f) for f in BOTH}, warehouse.read_silver())


def gold_silver_reconciliation(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Silver rows and amount beside gold quantity and amount per (color, pickup date)."""
    warehouse = built_layers(spark, deliveries_dir)
    return reconcile_gold(warehouse.read_silver(), warehouse.read_gold())


def load_changed_deliveries(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Routine run after June arrives and March's yellow file is replaced: only these are loaded.

    Returns every delivered file's batch with what the run did and its bronze rows.
    """
    warehouse = Warehouse.scratch(spark, "changes")
    deliveries = trip_deliveries(spark, deliveries_dir)
    load_changed_files(deliveries, warehouse, last=DEFAULT_LAST)
    corrected = Redelivered(deliveries[YELLOW], resend_delivery(spark, deliveries_dir))
    files = load_changed_files({**deliveries, YELLOW: corrected}, warehouse)
    done = spark.createDataFrame([(f.key, f.action) for f in files], f"{BATCH_KEY} string, action string")
    keys = [warehouse.read_bronze(f).select(BATCH_KEY) for f in BOTH]
    rows = keys[0].union(keys[1]).groupBy(BATCH_KEY).agg(F.count("*").alias("rows"))
    return done.join(rows, BATCH_KEY, "left").select(BATCH_KEY, "action", F.coalesce("rows", F.lit(0)).alias("rows"))


def publish_layer_tables(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Every table that the catalog lists for the four layers after a refresh, with its columns and rows."""
    warehouse = Warehouse.scratch(spark, "catalog")
    refresh_all_layers(trip_deliveries(spark, deliveries_dir), warehouse, DEFAULT_FIRST, DEFAULT_LAST)
    warehouse.register_tables(BOTH)
    counts = []
    for layer in ("landing", "bronze", "silver", "gold"):
        for name in sorted(t.name for t in spark.catalog.listTables(layer) if not t.isTemporary):
            table = spark.table(f"{layer}.{name}")
            about = F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.lit(len(table.columns)).alias("column_count")
            counts.append(table.agg(F.count("*").alias("row_count")).select(*about, "row_count"))
    return union_feeds(counts)


def hourly_volume_alert(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Trips of every fleet and hour from January to May 2023 from stored gold, with alerts for unusual ones."""
    gold = built_layers(spark, deliveries_dir).read_gold()
    return hourly_volumes(gold, [f.color for f in BOTH], dt.date(2023, 1, 1), dt.date(2023, 5, 31))


def amount_percentiles_by_period(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Median and 95th percentile of the amount for each month from January to May 2023 and for all five."""
    warehouse = built_layers(spark, deliveries_dir, gold=False)
    build_gold(warehouse, amounts=True)
    months = [month_bounds(m) for m in month_range(DEFAULT_FIRST, DEFAULT_LAST)]
    periods = [*months, (months[0][0], months[-1][1])]
    return amount_percentiles(warehouse.read_layer(AMOUNTS), periods, median_total_amount=0.5, p95_total_amount=0.95)


_LAYERS = sql.layers()
_CORRECTED = sql.layers(yellow_bronze=sql.corrected_yellow_bronze())

# Reference statements (DuckDB over the delivery tables) for the jobs above.
GOLD_HOURLY_SQL = f"WITH {_LAYERS}\nSELECT {sql.GOLD_COLUMNS} FROM gold_units"

CANONICAL_GREEN_TRIPS_SQL = f"""WITH {_LAYERS}
SELECT vendor_id, passenger_count, total_amount, pickup_date, pickup_datetime, dropoff_datetime, color
FROM silver WHERE color = 'green'"""

SILVER_ROWS_BY_COLOR_DATE_SQL = f"""WITH {_LAYERS}
SELECT color, pickup_date, count(*) AS rows FROM silver GROUP BY ALL"""

SILVER_BRONZE_COUNTS_SQL = f"""WITH {_LAYERS}
SELECT color, pickup_date, count(*) AS bronze_rows, count(*) AS silver_rows FROM silver GROUP BY ALL"""

GOLD_SILVER_TOTALS_SQL = f"""WITH {_LAYERS}
SELECT color, pickup_date, CAST(sum(quantity) AS BIGINT) AS silver_rows, CAST(sum(quantity) AS BIGINT) AS gold_quantity,
       {sql.from_units('sum(amount_units)')} AS silver_total_amount,
       {sql.from_units('sum(amount_units)')} AS gold_total_amount
FROM gold_units GROUP BY ALL"""

CORRECTED_GOLD_HOURLY_SQL = f"WITH {_CORRECTED}\nSELECT {sql.GOLD_COLUMNS} FROM gold_units"

CORRECTED_YELLOW_MONTHLY_AVERAGE_FARE_SQL = f"""WITH {_CORRECTED}
SELECT CAST(year(pickup_date) AS INT) AS year, CAST(month(pickup_date) AS INT) AS month,
       {sql.ratio('sum(amount_units)', 'sum(quantity)')} AS average_total_amount
FROM gold_units
WHERE color = 'yellow' AND pickup_date BETWEEN DATE '2023-01-01' AND DATE '2023-05-31'
GROUP BY ALL ORDER BY year DESC, month DESC"""

_BATCHES = " UNION ALL ".join(f"SELECT {sql.batch_key()} AS transient_table_name FROM {t}" for t in ("yellow_trips", "green_trips"))

LOADED_CHANGES_SQL = f"""WITH bronze AS (
  SELECT transient_table_name FROM ({sql.bronze(GREEN, '2023-01', '2023-06')})
  UNION ALL SELECT transient_table_name FROM ({sql.corrected_yellow_bronze('2023-06')}))
SELECT transient_table_name,
       CASE WHEN transient_table_name LIKE '%2023_06' THEN 'new'
            WHEN transient_table_name = 'yellow_tripdata_2023_03' THEN 'changed' ELSE 'unchanged' END AS action,
       (SELECT count(*) FROM bronze WHERE bronze.transient_table_name = files.transient_table_name) AS rows
FROM (SELECT DISTINCT transient_table_name FROM ({_BATCHES})) files"""

_LANDED = " UNION ALL ".join(
    f"SELECT 'landing' AS layer, {sql.batch_key()} AS table_name, {len(f.columns)} AS column_count, count(*) AS row_count "
    f"FROM {sql.TABLES[f]} WHERE source_file IN {sql.file_list(f)} GROUP BY ALL"
    for f in BOTH
)

CATALOG_TABLES_SQL = f"""WITH {_LAYERS}
{_LANDED}
UNION ALL SELECT 'bronze', 'green_tripdata', {len(GREEN.bronze_columns)}, count(*) FROM green_bronze
UNION ALL SELECT 'bronze', 'yellow_tripdata', {len(YELLOW.bronze_columns)}, count(*) FROM yellow_bronze
UNION ALL SELECT 'silver', 'trips', 8, count(*) FROM silver
UNION ALL SELECT 'gold', 'trips_by_hour', 6, count(*) FROM gold_units"""


def _totals(layer: str, moment: str, layers: str) -> str:
    """Trips and amount of silver or gold, which are equal."""
    total = sql.from_units("sum(amount_units)")
    return f"SELECT '{layer}' AS layer, '{moment}' AS moment, CAST(sum(quantity) AS BIGINT) AS trips, {total} AS total_amount FROM (WITH {layers} SELECT * FROM gold_units)"


LAYER_TOTALS_AROUND_REBUILD_SQL = " UNION ALL ".join(
    _totals(layer, moment, _CORRECTED if moment == "after" else _LAYERS)
    for layer in ("silver", "gold")
    for moment in ("before", "failed", "after")
)


HOURLY_VOLUME_ALERT_SQL = f"""WITH {_LAYERS},
hours AS (
  SELECT color, CAST(d AS DATE) AS pickup_date, CAST(h AS INT) AS pickup_hour FROM (VALUES ('green'), ('yellow')) c(color),
         generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2023-05-31', INTERVAL 1 DAY) days(d), range(24) hours(h)),
counted AS (SELECT hours.*, coalesce(quantity, 0) AS trips FROM hours LEFT JOIN gold_units USING (color, pickup_date, pickup_hour)),
usual AS (SELECT *, median(trips) OVER (PARTITION BY color, dayofweek(pickup_date), pickup_hour) AS usual_trips FROM counted),
spread AS (SELECT *, median(abs(trips - usual_trips)) OVER (PARTITION BY color, dayofweek(pickup_date), pickup_hour) AS usual_spread FROM usual)
SELECT color, pickup_date, pickup_hour, trips, usual_trips, usual_spread,
       CASE WHEN trips < usual_trips - 5 * greatest(usual_spread, 1) THEN 'low'
            WHEN trips > usual_trips + 5 * greatest(usual_spread, 1) THEN 'high' END AS alert
FROM spread"""


def _change(change: str, layer: str, moment: str, source: str) -> str:
    total = sql.from_units(f"sum({sql.units('total_amount')})")
    return f"SELECT '{change}' AS change, '{layer}' AS layer, '{moment}' AS moment, count(*) AS trips, {total} AS total_amount FROM {source}"


# A batch is reloaded, silver and gold follow, and bronze is compacted; each change fails once before it succeeds.
TABLES_AROUND_CHANGES_SQL = f"""WITH {_LAYERS}, new_yellow AS ({sql.corrected_yellow_bronze()}),
new_silver AS (SELECT total_amount FROM green_bronze UNION ALL SELECT total_amount FROM new_yellow)
""" + " UNION ALL ".join(
    [
        _change("reload", "bronze", "failed", "yellow_bronze"),
        _change("reload", "bronze", "after", "new_yellow"),
        *(_change("update", layer, "failed", "silver") for layer in ("silver", "gold")),
        *(_change("update", layer, "after", "new_silver") for layer in ("silver", "gold")),
        *(_change("compact", "bronze", moment, "new_yellow") for moment in ("failed", "after")),
    ]
)

# A third fleet, whose only file is the corrected delivery, beside the two others.
THREE_FLEETS_GOLD_SQL = f"""WITH {_LAYERS},
blue AS (SELECT *, CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM yellow_resend WHERE {sql.GATE})
SELECT {sql.GOLD_COLUMNS} FROM gold_units
UNION ALL
SELECT pickup_date, CAST(hour(tpep_pickup_datetime) AS INT), 'blue', count(*),
       {sql.from_units('sum(' + sql.units('total_amount') + ')')}, {sql.from_units('sum(' + sql.units('passenger_count') + ')')}
FROM blue GROUP BY ALL"""
