"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def canon(v):
    """A hashable, type-neutral form of one value (numbers compared by value)."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        if d == d.to_integral_value():
            return ("num", float(int(d)) if abs(d) < 2**53 else int(d))
        return ("num", float(f"{float(d):.9g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(canon(x) for x in v))
    if hasattr(v, "tolist"):
        return canon(v.tolist())
    return ("str", str(v))


def rows_of_spark(df, columns):
    return Counter(tuple(canon(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duckdb(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(canon(r[i]) for i in idx) for r in cur.fetchall())


def diff(got: Counter, exp: Counter, limit: int = 8) -> str:
    extra = list((got - exp).items())[:limit]
    missing = list((exp - got).items())[:limit]
    return f"extra={extra}\nmissing={missing}"
