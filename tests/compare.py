"""Order-free comparison of query results."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["feed_registry", "api_pages", "landing_files", "raw_documents", "file_ledger",
          "download_ledger", "transform_status", "stored_measurements"]


def duck(folder, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names, coerce_float=False)


def _norm(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame, columns: list[str], json_columns=()) -> Counter:
    out = Counter()
    for rec in df[columns].astype(object).itertuples(index=False):
        vals = []
        for c, v in zip(columns, rec):
            if c in json_columns and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out[tuple(vals)] += 1
    return out


def spark_rows(sdf, json_columns=()) -> Counter:
    pdf = pd.DataFrame.from_records([tuple(r) for r in sdf.collect()], columns=sdf.columns,
                                    coerce_float=False)
    return rows(pdf, list(sdf.columns), json_columns)


def assert_same(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")
