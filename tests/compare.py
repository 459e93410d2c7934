"""Order-insensitive comparison of query results, with tolerance for numbers."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "change_records",
    "heartbeat_records",
    "shop_customers",
    "shop_products",
    "shop_orders",
    "shop_order_items",
    "customer_extract",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'America/New_York'")  # results must not depend on the session zone
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal, float)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _sort_key(row):
    return tuple((v is None, f"{v:.4f}" if isinstance(v, float) else str(v)) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, sql_cols: list[str], sql_rows: list[tuple]) -> None:
    missing = [c for c in sql_cols if c not in spark_df.columns]
    assert not missing, f"columns missing from the job: {missing}"
    got = sorted((tuple(_norm(v) for v in r) for r in spark_df.select(*sql_cols).collect()), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        if not all(_same(a, b) for a, b in zip(g, w)):
            bad = [(c, a, b) for c, a, b in zip(sql_cols, g, w) if not _same(a, b)]
            raise AssertionError(f"first differing row: {bad[:5]}\n job: {g}\n sql: {w}")
