"""Comparing a Spark result with a DuckDB result of reference SQL.

Rows are compared as multisets after normalising values: doubles rounded to
six places (NaN kept as its own value), timestamps as UTC, arrays as tuples.
Used by the test suite; needs the ``duckdb`` package.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

PROJECT_TABLES = ["survey_responses", "prediction_requests", "model_catalog", "model_scores",
                  "synthetic_passengers", "run_log"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str, tables=PROJECT_TABLES):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def compare(df, sql: str, data_dir: str, check_columns: bool = True) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against DuckDB SQL over ``data_dir``."""
    columns, expected = duckdb_rows(sql, data_dir)
    actual = df.collect()
    if check_columns and list(columns) != list(df.columns):
        return False, f"columns differ: spark {df.columns} vs sql {columns}"
    a, e = normalise(actual), normalise(expected)
    if a == e:
        return True, f"{len(actual)} rows equal"
    only_a = list((a - e).elements())[:5]
    only_e = list((e - a).elements())[:5]
    return False, (f"rows differ: spark {len(actual)} vs sql {len(expected)}; "
                   f"only in spark {only_a}; only in sql {only_e}")
