"""Compare a Spark DataFrame with the result of a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

TABLES = (
    "wine_samples",
    "validation_samples",
    "scoring_requests",
    "upload_files",
    "upload_lines",
    "panel_grades",
    "param_grid",
    "lineitem",
    "embeddings",
)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def _round_key(row, digits: int = 6):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((0, round(x, digits)))
        elif isinstance(x, tuple):
            out.append((1, _round_key(x, digits)))
        else:
            out.append((x is None, repr(x)))
    return tuple(out)


def mismatches(spark_df, sql: str, folder: str, rel: float = 1e-9, abs_: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as readable lines (empty when equal)."""
    names, expected = duckdb_rows(sql, folder)
    got_names = spark_df.columns
    problems = []
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        problems.append(f"columns differ: spark {got_names} vs sql {names}")
        return problems
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"row count differs: spark {len(got)} vs sql {len(exp)}")
    got.sort(key=_round_key)
    exp.sort(key=_round_key)
    for g, e in zip(got, exp):
        if not _close(g, e, rel, abs_):
            problems.append(f"spark {g} != sql {e}")
            if len(problems) >= limit:
                break
    return problems


def strip_comments(sql: str) -> str:
    return re.sub(r"--[^\n]*", "", sql)
