"""Gold: the hourly rollup of silver.

Gold lives at ``gold/trips_by_hour``, partitioned by pickup date so that
answers filtering on dates read only the partitions they need and an
incremental refresh can replace single dates. A full build overwrites the
whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from farebox.operators.rollup import hourly_amounts, hourly_rollup
from farebox.plans.silver import date_in
from farebox.sources.warehouse import AMOUNTS, GOLD, Warehouse, date_dir


def _rollups(warehouse: Warehouse, amounts: bool = False) -> list:
    summaries = [(AMOUNTS, hourly_amounts)] if amounts or warehouse.holds(AMOUNTS) else []
    return [(GOLD, hourly_rollup), *summaries]


def build_gold(warehouse: Warehouse, amounts: bool = False) -> None:
    """Replace gold with the rollup of the whole silver table.

    With ``amounts``, summaries of the amounts are kept beside it, from which
    quantiles for any period can be read. From then on every change keeps both
    up to date.
    """
    with warehouse.changes() as draft:
        for layer, rollup in _rollups(draft, amounts):
            draft.replace_table(layer, rollup(draft.read_silver()))


def refresh_gold_dates(warehouse: Warehouse, dates: Sequence) -> None:
    """Recompute gold for ``dates`` only, from the silver partitions of those dates."""
    if not dates:
        return
    with warehouse.changes() as draft:
        silver = draft.read_silver().where(date_in(F.col("pickup_date"), dates))
        present = {r[0] for r in silver.select("pickup_date").distinct().collect()}
        gone = [date_dir(d) for d in dates if d not in present]
        for layer, rollup in _rollups(draft):
            draft.replace_parts(layer, rollup(silver), map(date_dir, present), gone)
