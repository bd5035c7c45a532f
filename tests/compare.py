"""Compare a Spark result with DuckDB SQL run over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("reservoirs", "observations", "observation_updates", "reservoir_regions",
          "admin_units", "gauge_validation", "scenes", "scene_pixels", "grid_layers",
          "monthly_water_classes", "gauge_readings")


def run_sql(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if s.dtype == object and s.map(lambda v: isinstance(v, (dt.date, dt.datetime))).any():
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[ns]").astype("int64").where(s.notna(), None)
            s = s.astype("float64")
        elif pd.api.types.is_bool_dtype(s) or s.dtype == object and s.map(lambda v: isinstance(v, (bool, np.bool_))).any():
            s = s.map(lambda v: None if pd.isna(v) else int(v)).astype("float64")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        else:
            s = s.astype(object).where(s.notna(), None)
        out[c] = s
    return out


def _sort(df: pd.DataFrame) -> pd.DataFrame:
    key = df.copy()
    for c in key.columns:
        if key[c].dtype == object:
            key[c] = key[c].map(lambda v: "\x00null" if v is None else str(v))
        else:
            key[c] = key[c].round(6).fillna(-np.inf)
    order = key.sort_values(list(key.columns), kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9,
                atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows {len(actual)} != {len(expected)}"
    a, e = _sort(_normalize(actual)), _sort(_normalize(expected))
    for c in a.columns:
        if a[c].dtype == object or e[c].dtype == object:
            bad = [(i, x, y) for i, (x, y) in enumerate(zip(a[c], e[c])) if x != y]
            assert not bad, f"column {c}: {bad[:5]}"
        else:
            x, y = a[c].to_numpy(), e[c].to_numpy()
            same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            assert same.all(), f"column {c}: {list(zip(x[~same][:5], y[~same][:5]))}"
