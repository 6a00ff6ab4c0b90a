"""Compare Spark results with DuckDB running the reference SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if hasattr(v, "asDict"):
        return {k: norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    return v


def spark_rows(df) -> list[dict]:
    cols = df.columns
    return [{c: norm(r[c]) for c in cols} for r in df.collect()]


def duck_rows(con, sql: str, cols: list[str]) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    out = []
    for r in cur.fetchall():
        d = dict(zip(names, r))
        out.append({c: norm(d[c]) for c in cols})
    return out


def assert_same(got: list[dict], want: list[dict]) -> None:
    key = repr
    g = sorted(got, key=key)
    w = sorted(want, key=key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        assert a == b, f"\nspark:  {a}\nduckdb: {b}"
