"""Predicates of the non-negative quality gate.

A row passes when every guarded column is present and not below zero. NULL is
a failure, not an unknown: ``c IS NOT NULL AND c >= 0`` is written per column
so the whole conjunction is a plain filter that Parquet scans can push down.
``-0.0`` and NaN are not below zero in Spark, so both pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def passes_gate(columns: Sequence[str]) -> Column:
    """True when all ``columns`` are non-NULL and >= 0; never NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() & (F.col(c) >= 0) for c in columns])


def has_negative(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is below zero; NULLs count as not negative."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(c) < 0, F.lit(False)) for c in columns])


def has_null(columns: Sequence[str]) -> Column:
    """True when at least one of ``columns`` is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def rejection_reason(columns: Sequence[str]) -> Column:
    """'negative' if any guarded value is below zero, else 'null' if any is missing, else NULL."""
    return (
        F.when(has_negative(columns), F.lit("negative"))
        .when(has_null(columns), F.lit("null"))
        .otherwise(F.lit(None).cast("string"))
    )
