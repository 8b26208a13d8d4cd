"""Compare a Spark result with a DuckDB result over the same raw tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd

RAW_TABLES = ("ods_orders_raw", "ods_customers_raw", "ods_promotions_raw", "ods_deliveries_raw")


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal,)):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, str):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.date()
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return v
    return v


def _rows(records):
    return [tuple(_norm(x) for x in r) for r in records]


def _key(row):
    return tuple((x is not None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """Same columns and the same multiset of rows (floats within ``rel``)."""
    got_cols = spark_df.columns
    exp = con.execute(sql)
    exp_cols = [d[0] for d in exp.description]
    exp_rows = _rows(exp.fetchall())
    assert got_cols == exp_cols, f"columns differ:\n{got_cols}\n{exp_cols}"
    got_rows = _rows(spark_df.collect())
    assert len(got_rows) == len(exp_rows), f"row counts differ: {len(got_rows)} vs {len(exp_rows)}"
    if not ordered:
        got_rows = sorted(got_rows, key=_key)
        exp_rows = sorted(exp_rows, key=_key)
    for i, (g, e) in enumerate(zip(got_rows, exp_rows)):
        bad = [c for c, x, y in zip(got_cols, g, e) if not _close(x, y, rel)]
        assert not bad, f"row {i} differs in {bad}:\n spark {g}\n duck  {e}"
    return len(got_rows)
