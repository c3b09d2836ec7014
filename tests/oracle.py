"""Compare a Spark job with cross-check SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("engine_readings", "rul_file_lines", "model_predictions", "dataset_catalog", "channel_catalog", "retest_readings", "retest_truth_lines")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, key: list[str], rel: float = 1e-6, abs_: float = 1e-6) -> list[str]:
    """Differences between two result tables matched on ``key`` (empty when equal)."""
    problems = []
    if set(got.columns) != set(want.columns):
        return [f"columns differ: {sorted(got.columns)} vs {sorted(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} vs {len(want)}")
    got = got.sort_values(key).reset_index(drop=True) if key else got
    want = want.sort_values(key).reset_index(drop=True)[got.columns] if key else want[got.columns]
    if not key:
        got = got.sort_values(list(got.columns)).reset_index(drop=True)
        want = want.sort_values(list(want.columns)).reset_index(drop=True)
    for i in range(min(len(got), len(want))):
        for c in got.columns:
            a, b = _norm(got.at[i, c]), _norm(want.at[i, c])
            if a is None or b is None:
                if a is not b and not (a is None and b is None):
                    problems.append(f"row {i} {c}: {a!r} vs {b!r}")
            elif isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
                    problems.append(f"row {i} {c}: {a!r} vs {b!r}")
            elif hasattr(a, "timestamp") and hasattr(b, "timestamp"):
                if pd.Timestamp(a) != pd.Timestamp(b):
                    problems.append(f"row {i} {c}: {a!r} vs {b!r}")
            elif a != b:
                problems.append(f"row {i} {c}: {a!r} vs {b!r}")
        if len(problems) > 20:
            break
    return problems


def compare(spark_df, sql: str, folder: str, key: list[str], **tol) -> list[str]:
    got = spark_df.toPandas()
    want = duck(folder).execute(sql).df()
    return frames_equal(got, want, key, **tol)
