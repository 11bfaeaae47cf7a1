"""Compare a Spark result with rows computed another way (DuckDB SQL or plain Python)."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def norm_rows(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df):
    return norm_rows([tuple(r) for r in df.collect()])


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, norm_rows(rel.fetchall())


def assert_same(df, con, sql, ordered: bool = False):
    """Same column names and the same rows (as a multiset, or as a list when ``ordered``)."""
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (list(missing.items())[:5], list(extra.items())[:5], len(got), len(expected))
