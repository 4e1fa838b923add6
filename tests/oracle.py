"""Running reference SQL on DuckDB and comparing rows with a Spark result."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["instruments", "trade_ticks", "vendor_bars", "lake_bars", "news_payloads", "news_items", "lake_news"]


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        v = v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
        return "T" + v.isoformat()
    if isinstance(v, dt.date):
        return "D" + v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    return str(v)


def rows_of(rows):
    return sorted((tuple(canon(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    want = rows_of(cur.fetchall())
    assert [n.lower() for n in names] == [n.lower() for n in spark_df.columns]
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set][:3]
        extra = [r for r in got if r not in want_set][:3]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only in Spark {extra}; only in SQL {missing}")
