"""Helpers shared by the tests: envelope rows built in code and result comparison."""

from __future__ import annotations

import datetime as dt
import json
import math

import pandas as pd

from tidemark.schema import ENVELOPE_SCHEMA


def envelope(spark, rows):
    """A DataFrame with the envelope schema from (seq, id, timestamp, reason, event) tuples."""
    received = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(*r, received) for r in rows], ENVELOPE_SCHEMA)


def payload(**fields) -> str:
    return json.dumps(fields)


def canonical(df: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples with NULLs, timestamps, dates and floats normalised."""
    out = df.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            if getattr(out[c].dt, "tz", None) is not None:
                out[c] = out[c].dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = out[c].astype("datetime64[us]")

    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, float) and math.isnan(v):
            return None
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime().replace(tzinfo=None)
        if isinstance(v, dt.datetime):
            return v.replace(tzinfo=None)
        if isinstance(v, dt.date):
            return dt.datetime(v.year, v.month, v.day)
        if hasattr(v, "tolist"):
            return tuple(v.tolist())
        if isinstance(v, list):
            return tuple(v)
        if isinstance(v, float):
            return round(v, 6)
        return v

    rows = [tuple(cell(v) for v in r) for r in out.astype(object).itertuples(index=False)]
    return sorted(rows, key=repr)
