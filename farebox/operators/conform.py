"""Schema validation and conformance of delivered files.

A delivered file may spell a column in another case, order columns
differently, use a narrower or wider numeric type, or carry columns the feed
does not declare. Conformance selects the declared columns by name,
case-insensitively, casts them to the declared types and puts them in
declared order; undeclared columns are dropped. A missing declared column is
an error, raised while the plan is built, so no table is touched; only columns
that the feed declares optional are filled with NULLs. Casts that an insert into the declared type would refuse,
such as text to number, are refused too.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.feeds import FeedSpec

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
_TIME = (T.TimestampType, T.TimestampNTZType, T.DateType)


class SchemaMismatch(ValueError):
    """A delivered file cannot be conformed to its feed's declared schema."""


class ColumnDifference(NamedTuple):
    column_name: str
    issue: str
    found_type: str | None
    declared_type: str | None


def _castable(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if isinstance(found, _NUMERIC) and isinstance(declared, _NUMERIC):
        return True
    if isinstance(found, _TIME) and isinstance(declared, _TIME):
        return True
    return isinstance(found, T.NullType)


def schema_differences(
    found: T.StructType, declared: T.StructType, ignore: tuple[str, ...] = ("source_file",)
) -> list[ColumnDifference]:
    """Every difference between a file's columns and the declared ones.

    ``missing``: declared but absent; ``extra``: present but undeclared;
    ``case``: the same name spelled in another case; ``type``: the found type
    differs. A name differing in both case and type yields two entries.
    Declared columns are reported under their declared spelling.
    """
    present = [f for f in found.fields if f.name not in ignore]
    by_lower: dict[str, T.StructField] = {}
    for f in present:
        by_lower.setdefault(f.name.lower(), f)
    exact = {f.name: f for f in present}
    declared_lower = {d.name.lower() for d in declared.fields}
    out: list[ColumnDifference] = []
    for d in declared.fields:
        f = exact.get(d.name) or by_lower.get(d.name.lower())
        if f is None:
            out.append(ColumnDifference(d.name, "missing", None, d.dataType.simpleString()))
            continue
        if f.name != d.name:
            out.append(ColumnDifference(d.name, "case", f.dataType.simpleString(), d.dataType.simpleString()))
        if f.dataType != d.dataType:
            out.append(ColumnDifference(d.name, "type", f.dataType.simpleString(), d.dataType.simpleString()))
    for f in present:
        if f.name.lower() not in declared_lower:
            out.append(ColumnDifference(f.name, "extra", f.dataType.simpleString(), None))
    return out


def check_conformable(found: T.StructType, feed: FeedSpec) -> dict[str, str]:
    """Map each declared column to the file's column, or raise :class:`SchemaMismatch`.

    Optional columns that the file lacks are left out.
    """
    present = {f.name: f for f in found.fields}
    by_lower: dict[str, T.StructField] = {}
    for f in found.fields:
        by_lower.setdefault(f.name.lower(), f)
    mapping: dict[str, str] = {}
    missing, refused = [], []
    for d in feed.schema.fields:
        f = present.get(d.name) or by_lower.get(d.name.lower())
        if f is None:
            missing += [d.name] if d.name not in feed.optional else []
        elif not _castable(f.dataType, d.dataType):
            refused.append(f"{f.name} ({f.dataType.simpleString()} to {d.dataType.simpleString()})")
        else:
            mapping[d.name] = f.name
    if missing:
        raise SchemaMismatch(f"{feed.name}: delivered file lacks declared column(s): {', '.join(missing)}")
    if refused:
        raise SchemaMismatch(f"{feed.name}: cannot convert column(s): {', '.join(refused)}")
    return mapping


def conform(df: DataFrame, feed: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Declared columns of ``feed`` by name, cast and in declared order.

    Columns listed in ``keep`` (for example ``source_file``) are carried after
    the declared ones unchanged.
    """
    mapping = check_conformable(df.schema, feed)
    found = {name: F.col(column) for name, column in mapping.items()}
    cols = [found.get(d.name, F.lit(None)).cast(d.dataType).alias(d.name) for d in feed.schema.fields]
    return df.select(*cols, *[F.col(k) for k in keep])
