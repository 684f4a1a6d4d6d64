"""Helpers to compare Spark results with DuckDB results of reference SQL."""

import datetime as dt
import decimal
import math

import duckdb

VIEWS = ("course_listings", "instructor_profiles", "topic_keywords", "course_offers")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_rows(got, want, ordered: bool = False, limit: int = 5):
    """Return a list of mismatch descriptions (empty when the rows agree)."""
    got = [tuple(_norm(v) for v in r) for r in got]
    want = [tuple(_norm(v) for v in r) for r in want]
    if len(got) != len(want):
        return [f"row count {len(got)} != {len(want)}"]
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    problems = []
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(_close(x, y) for x, y in zip(g, w)):
            problems.append(f"{g} != {w}")
            if len(problems) >= limit:
                break
    return problems
