"""Compare a Spark result with DuckDB check SQL over the landing tables."""

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("yellow_trips", "green_trips", "vehicle_emissions", "trip_files", "load_runs")


def duck(landing_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "item"):
        v = v.item()
    return v


def rows_of(df: pd.DataFrame):
    return [tuple(_norm(v) for v in r) for r in df.astype(object).itertuples(index=False)]


def _num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _key(row):
    return tuple((0, "") if v is None else (1, f"{float(v):.6e}") if _num(v) else (1, str(v)) for v in row)


def assert_same_rows(got, want, rel=1e-9, ordered=False):
    assert len(got) == len(want), f"row count {len(got)} vs {len(want)}"
    a, b = (got, want) if ordered else (sorted(got, key=_key), sorted(want, key=_key))
    for x, y in zip(a, b):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if _num(u) and _num(v):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
