"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ("movie_lines", "tag_lines", "ratings", "rating_lines", "log_records", "history_lists",
          "movie_factors", "user_factors")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict().values())
    return v


def _coarse(v):
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "f":
        return ("f", None if v[1] is None or math.isnan(v[1]) else round(v[1], 3))
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _close(a, b, tol=1e-6) -> bool:
    if isinstance(a, tuple) and len(a) == 2 and a[0] == "f" and isinstance(b, tuple) and len(b) == 2 and b[0] == "f":
        x, y = a[1], b[1]
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _rows(values):
    out = []
    for row in values:
        out.append(tuple(_norm(float(v)) if isinstance(v, float) else _norm(v) for v in row))
    return sorted(out, key=lambda r: repr(_coarse(r)))


def compare(df, con, sql: str, tol: float = 1e-6) -> tuple[bool, str]:
    cols = df.columns
    spark_rows = _rows(tuple(r) for r in df.collect())
    quoted = ", ".join(f'"{c}"' for c in cols)
    duck_rows = _rows(con.sql(f"SELECT {quoted} FROM ({sql})").fetchall())
    if len(spark_rows) != len(duck_rows):
        return False, f"row count spark={len(spark_rows)} duckdb={len(duck_rows)}"
    for a, b in zip(spark_rows, duck_rows):
        if not _close(a, b, tol):
            return False, f"first difference: spark={a!r:.400} duckdb={b!r:.400}"
    return True, f"{len(spark_rows)} rows equal"
