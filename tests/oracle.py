"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ["trip_records", "trip_csv_lines", "weather_payloads", "zone_lookup",
          "trip_months", "station_payloads", "zone_stations"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame, digits: int = 6) -> list[tuple]:
    cols = [F.col(f.name).cast("timestamp_ntz") if isinstance(f.dataType, TimestampType)
            else F.col(f.name) for f in df.schema.fields]
    return [tuple(_norm(v, digits) for v in r) for r in df.select(*cols).collect()]


def duck_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in con.sql(sql).fetchall()]


def assert_same(df: DataFrame, con, sql: str, digits: int = 6, drop: list[str] | None = None):
    """Bag equality of the two results, ignoring order; ``drop`` removes columns."""
    if drop:
        df = df.drop(*drop)
    got = Counter(spark_rows(df, digits))
    rel = con.sql(sql)
    names = [c for c in rel.columns if not drop or c not in drop]
    want = Counter(tuple(_norm(v, digits) for v in r)
                   for r in rel.select(*[duckdb.ColumnExpression(n) for n in names]).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
