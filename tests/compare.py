"""Compare a Spark result with DuckDB reference SQL over the same parquet tables."""

from __future__ import annotations

import datetime
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["activity_log", "activities", "province_boxes", "geo_replies", "traffic_lines",
          "counter_lines", "text_files", "places", "app_users"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_norm_value(x) for x in list(v)])
    if isinstance(v, dict):
        return str(sorted((k, _norm_value(x)) for k, x in v.items()))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (float, np.floating)):
        f = float(v)
        return int(f) if f.is_integer() else round(f, 9)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    return v


def normalize_rows(rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm_value(x) for x in rec) for rec in rows]
    return sorted(out, key=lambda r: tuple((x is None, type(x).__name__, x if x is not None else 0) for x in r))


def _arrow_rows(table) -> list[tuple]:
    cols = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return list(zip(*cols)) if cols else []


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, normalize_rows(_arrow_rows(df.toArrow()))


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    table = con.sql(sql).to_arrow_table()
    return list(table.column_names), normalize_rows(_arrow_rows(table))


def assert_same(df, con, sql: str, max_show: int = 5):
    cols, got = spark_rows(df)
    ecols, want = duck_rows(con, sql)
    assert cols == ecols, f"columns differ: {cols} vs {ecols}"
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:max_show]
        missing = [r for r in want if r not in gs][:max_show]
        raise AssertionError(f"rows differ: spark {len(got)} vs sql {len(want)}; "
                             f"only in spark {extra}; only in sql {missing}")
