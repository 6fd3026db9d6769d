"""Compare a Spark result with a DuckDB reference statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("yellow_trips", "green_trips", "yellow_resend")


def duck_rows(sql: str, folder: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (2, f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    return (6, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str, ordered_by=None):
    """The DataFrame holds the same rows as the statement, as a multiset.

    Columns are matched by name; numbers compare to 9 significant digits.
    With ``ordered_by`` the Spark rows must also come in that order.
    """
    cols, expected = duck_rows(sql, folder)
    got_rows = df.collect()
    assert df.columns == cols, f"columns differ: {df.columns} vs {cols}"
    got = normalise([tuple(r) for r in got_rows])
    want = normalise(expected)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing e.g. {missing}; unexpected e.g. {extra}"
        )
    if ordered_by:
        seq = [tuple(r[c] for c in ordered_by) for r in got_rows]
        assert seq == sorted(seq, reverse=True), "rows are not in descending key order"
