"""Row-by-row comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "users", "sellers", "buyers", "products", "purchases", "order_lines", "reviews",
    "seller_applications", "status_changes", "stock_receipts",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, f"{v:.6g}")
    if isinstance(v, (dt.date, dt.datetime)):
        return (1, v.isoformat())
    return (1, str(v))


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(float(a)) and math.isnan(float(b)):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-9) -> None:
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: [_key(v) for v in r])
    right = sorted((tuple(r) for r in duck_rows), key=lambda r: [_key(v) for v in r])
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b), f"width {a} vs {b}"
        assert all(_same(x, y, rel) for x, y in zip(a, b)), f"{a} != {b}"
