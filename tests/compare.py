"""Order-insensitive comparison of Spark results with DuckDB results."""

import datetime as dt
import decimal
import math
import os

import duckdb

FEEDS = ("customer_feed", "product_feed", "store_feed", "sale_feed", "store_target_feed", "product_cost_feed")


def duck_rows(feeds_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in filter(lambda name: os.path.exists(f"{feeds_dir}/{name}.parquet"), FEEDS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feeds_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.quantize(decimal.Decimal("0.0001"))))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 6))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).quantize(decimal.Decimal("0.0001"))))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("s", str(v))


def sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def normalized(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=sort_key)


def assert_same(spark_df, feeds_dir: str, sql: str):
    cols, drows = duck_rows(feeds_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    srows = [tuple(r) for r in spark_df.collect()]
    a, b = normalized(srows), normalized(drows)
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if x != y]
    assert not diffs, diffs[:5]
