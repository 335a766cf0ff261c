"""Compare a Spark result with a DuckDB result as multisets of rows.

Both sides are reduced to plain Python values: arrays become tuples, maps
sorted item tuples, structs tuples, aware timestamps naive UTC.  Rows are
sorted on a coarse key and then compared pairwise, doubles within a small
tolerance, so that float sums computed in a different order still match.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import numpy as np

TABLES = ["product_listings", "listing_codes", "new_listings", "image_files", "class_scores", "version_splits", "listing_pictures",
          "model_runs", "training_steps", "lemma_pairs", "object_manifest"]


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each catalog table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def plain(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, np.floating):
        return plain(float(v))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((plain(k), plain(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(plain(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(plain(x) for x in v)
    return v


def _coarse(v):
    if isinstance(v, float):
        return ("f", round(v, 3))
    if isinstance(v, tuple):
        return ("t", tuple(_coarse(x) for x in v))
    if v is None:
        return ("0",)
    return (type(v).__name__, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(plain(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, columns: list[str]) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    index = [names.index(c) for c in columns if c in names]
    return [names[i] for i in index], [tuple(plain(r[i]) for i in index) for r in rows]


def diff(columns, got: list[tuple], want_columns, want: list[tuple], limit: int = 5) -> str | None:
    """None when the two row multisets match, else a short description."""
    if list(columns) != list(want_columns):
        return f"columns differ: {columns} vs {want_columns}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    g = sorted(got, key=lambda r: tuple(_coarse(v) for v in r))
    w = sorted(want, key=lambda r: tuple(_coarse(v) for v in r))
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b)]
    if not bad:
        return None
    shown = "\n".join(f"  spark {str(a)[:300]}\n  sql   {str(b)[:300]}" for a, b in bad[:limit])
    return f"{len(bad)} rows differ, e.g.\n{shown}"
