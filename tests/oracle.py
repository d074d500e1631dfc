"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

TABLES = (
    "erp_px_cat_info",
    "crm_prd_info",
    "marketing_salesperson",
    "marketing_discount_info",
    "crm_cust_info",
    "erp_cust_info",
    "crm_sales_details",
    "marketing_salesperson_sales",
    "marketing_sales_discount",
    "events",
)


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df, folder: str, sql: str, columns=None):
    cols, expected = duckdb_rows(folder, sql)
    actual = [tuple(r) for r in df.collect()]
    assert list(df.columns) == cols, (df.columns, cols)
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), (len(a), len(e))
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, mismatches[:5]
