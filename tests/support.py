"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every landed table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, decimal.Decimal):
        return ("num", str(value.normalize()) if value == value else "nan")
    if isinstance(value, float):
        return ("num", str(decimal.Decimal(repr(value)).normalize()))
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", str(decimal.Decimal(value).normalize()))
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("map", tuple(sorted((k, _norm(v)) for k, v in value.items())))
    return value


def canonical_json_text(text):
    """A JSON document rendered with sorted keys and numbers by value."""
    if text is None:
        return None
    parsed = json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)

    def walk(v):
        if isinstance(v, dict):
            return {k: walk(x) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x) for x in v]
        if isinstance(v, decimal.Decimal):
            return str(v.normalize())
        return v

    return json.dumps(walk(parsed), sort_keys=True, ensure_ascii=False)


def normalise_rows(rows, json_columns=()):
    out = []
    for row in rows:
        values = list(row)
        for i in json_columns:
            values[i] = canonical_json_text(values[i])
        out.append(tuple(_norm(v) for v in values))
    return sorted(out, key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, json_columns=()):
    """(only in Spark, only in DuckDB) after normalising values."""
    a = normalise_rows(spark_result, json_columns)
    b = normalise_rows(duck_result, json_columns)
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements()), list((cb - ca).elements())
