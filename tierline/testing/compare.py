"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for name in sorted(os.listdir(folder)):
        table, kind = os.path.splitext(name)
        if kind == ".parquet":
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def diff(spark_rows, spark_cols, oracle_rows, oracle_cols, places: int = 6) -> str | None:
    """None when equal as multisets (columns matched by name), else a short report."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in oracle_cols]:
        if sorted(c.lower() for c in spark_cols) != sorted(c.lower() for c in oracle_cols):
            return f"columns differ: {spark_cols} vs {oracle_cols}"
        idx = [[c.lower() for c in oracle_cols].index(c.lower()) for c in spark_cols]
        oracle_rows = [tuple(r[i] for i in idx) for r in oracle_rows]
    a = normalise([tuple(r) for r in spark_rows], places)
    b = normalise(oracle_rows, places)
    if a == b:
        return None
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return f"spark {sum(a.values())} rows, oracle {sum(b.values())}; only spark: {only_a}; only oracle: {only_b}"
