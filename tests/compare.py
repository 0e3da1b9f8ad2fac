"""Compare a Spark DataFrame with DuckDB SQL over the same landing tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb
import pandas as pd

LANDING_TABLES = (
    "sales_transactions", "sales_orders", "customer_master", "customer_updates",
    "product_master", "product_updates", "fx_rates", "sales_regions", "sales_reps",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "|".join("" if x is None else str(x) for x in v)
    if hasattr(v, "asDict"):
        return str(v.asDict())
    return v


def normalised(cols: list[str], rows: list[tuple]) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df, sql: str, root: str, drop: tuple[str, ...] = ()) -> str | None:
    """None when equal as multisets of rows; otherwise a short description."""
    cols, rows = duckdb_rows(sql, root)
    keep = [c for c in spark_df.columns if c not in drop]
    if [c for c in cols if c not in drop] != keep:
        return f"columns differ: spark {keep} vs sql {[c for c in cols if c not in drop]}"
    idx = [cols.index(c) for c in keep]
    sql_rows = normalised(keep, [tuple(r[i] for i in idx) for r in rows])
    spark_rows = normalised(keep, [tuple(r[c] for c in keep) for r in spark_df.collect()])
    if sql_rows == spark_rows:
        return None
    a, b = pd.DataFrame(spark_rows, columns=keep), pd.DataFrame(sql_rows, columns=keep)
    only_spark = pd.concat([a, b, b]).drop_duplicates(keep=False)
    only_sql = pd.concat([b, a, a]).drop_duplicates(keep=False)
    return (
        f"rows spark={len(spark_rows)} sql={len(sql_rows)}\n"
        f"only in spark:\n{only_spark.head(5).to_string()}\nonly in sql:\n{only_sql.head(5).to_string()}"
    )
