"""Comparing Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import json
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "archive_events",
    "archive_lines",
    "event_messages",
    "stored_events",
    "poll_pages",
    "watchlist",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols: bool):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, False)) for k, x in v.items()))
    if json_cols and isinstance(v, str):
        try:
            return json.dumps(json.loads(v), sort_keys=True)
        except ValueError:
            return v
    return v


def rows_of(pdf: pd.DataFrame, json_cols: tuple[str, ...] = ()) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(
            tuple(
                _norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT else x,
                      c in json_cols)
                for c, x in zip(pdf.columns, rec)
            )
        )
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df, json_cols: tuple[str, ...] = ()) -> list[tuple]:
    rows = [tuple(r) for r in df.collect()]
    pdf = pd.DataFrame(rows, columns=df.columns, dtype=object)
    return rows_of(pdf, json_cols)


def assert_same(df, sql: str, data_dir: str, json_cols: tuple[str, ...] = ()) -> None:
    con = duck(data_dir)
    expected_pdf = con.sql(sql).df()
    assert list(df.columns) == list(expected_pdf.columns), (df.columns, list(expected_pdf.columns))
    got = spark_rows(df, json_cols)
    expected = rows_of(expected_pdf, json_cols)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
