"""Compare a Spark result with a DuckDB query over the same Parquet tables, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["admissions", "admission_messages", "score_requests", "lineage_events"]


def tables_dir(scale: str) -> str:
    """Folder of one scale of the test tables, from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return str(f)
        return float(f"{f:.{digits}g}") + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, digits: int = 7) -> list[tuple]:
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, folder: str) -> list[str]:
    """Differences between the Spark frame and the DuckDB query (empty when they agree).

    Rows are sorted on values rounded to 4 significant digits, then compared pairwise with a
    relative and absolute tolerance of 1e-6 for floating-point values.
    """
    cols, expected = duckdb_rows(sql, folder)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return [f"columns differ: spark {got_cols} duckdb {cols}"]
    raw_got = [tuple(_norm(v, 17) for v in r) for r in spark_df.collect()]
    raw_exp = [tuple(_norm(v, 17) for v in r) for r in expected]
    if len(raw_got) != len(raw_exp):
        return [f"row count spark {len(raw_got)} duckdb {len(raw_exp)}"]

    def order(rows):
        return sorted(rows, key=lambda r: (_key(tuple(_norm(v, 4) for v in r)), _key(r)))

    bad = [(e, g) for e, g in zip(order(raw_exp), order(raw_got)) if not _close(e, g)]
    if bad:
        return [f"{len(bad)} rows differ; first duckdb {bad[0][0]} spark {bad[0][1]}"]
    return []
