"""Month arithmetic and batch keys.

Runs are parameterised by an inclusive range of (year, month) pairs. A batch
key is the delivered file name without ``.parquet`` and with ``-`` as ``_``,
for example ``yellow_tripdata_2023_03``.
"""

from __future__ import annotations

import datetime as dt
import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Month(NamedTuple):
    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"

    @property
    def first_day(self) -> dt.date:
        return dt.date(self.year, self.month, 1)

    def next(self) -> Month:
        return Month(self.year + self.month // 12, self.month % 12 + 1)

    @property
    def start(self) -> dt.datetime:
        """First instant of the month, wall-clock."""
        return dt.datetime(self.year, self.month, 1)


def parse_month(value: str | Month | tuple[int, int] | dt.date) -> Month:
    """Accept ``'2023-05'``, ``(2023, 5)``, a date or a :class:`Month`."""
    if isinstance(value, Month):
        return value
    if isinstance(value, dt.date):
        return Month(value.year, value.month)
    if isinstance(value, tuple):
        return Month(int(value[0]), int(value[1]))
    m = re.fullmatch(r"(\d{4})-(\d{1,2})", value.strip())
    if not m or not 1 <= int(m.group(2)) <= 12:
        raise ValueError(f"month must look like YYYY-MM, got {value!r}")
    return Month(int(m.group(1)), int(m.group(2)))


def month_range(first, last) -> list[Month]:
    """Every month from ``first`` to ``last`` inclusive; empty when first is after last."""
    cur, end = parse_month(first), parse_month(last)
    out = []
    while cur <= end:
        out.append(cur)
        cur = cur.next()
    return out


def batch_key(file_name: str) -> str:
    """Batch key of a delivered file name."""
    name = file_name[: -len(".parquet")] if file_name.endswith(".parquet") else file_name
    return name.replace("-", "_")


def batch_key_from_file(col: Column | str) -> Column:
    """Column form of :func:`batch_key`."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.regexp_replace(c, r"\.parquet$", ""), F.lit("-"), F.lit("_"))


_FILE_MONTH = r"_(\d{4})-(\d{2})\.parquet$"


def file_month_start(col: Column | str) -> Column:
    """First instant (timestamp_ntz) of the month named in a delivered file name."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(
        F.regexp_extract(c, _FILE_MONTH, 1).try_cast("int"),
        F.regexp_extract(c, _FILE_MONTH, 2).try_cast("int"),
        F.lit(1),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
