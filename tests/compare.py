"""Comparing a Spark result with DuckDB SQL over the same extracts."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("po_header", "po_item", "goods_receipt", "invoice_header", "vendor_master", "material_master", "payment", "vendor_terms")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(str(a)) == Decimal(str(b))
    return a == b


def compare(spark_df, duck_rows, columns, rel: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and DuckDB rows (empty if equal)."""
    problems = []
    if list(spark_df.columns) != list(columns):
        problems.append(f"columns {spark_df.columns} != {columns}")
        return problems
    left = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_sort_key)
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_sort_key)
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    for i, (a, b) in enumerate(zip(left, right)):
        if not all(_same(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"row {i}: spark {a} != duckdb {b}")
            if len(problems) > 5:
                break
    return problems


def check_against_sql(spark, fn, sql: str, folder: str, rel: float = 1e-9) -> list[str]:
    """Run ``fn(spark, folder)`` and ``sql`` in DuckDB; return differences."""
    df = fn(spark, folder)
    con = duck_connection(folder)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return compare(df, cur.fetchall(), cols, rel)
