"""Bar building and inspection against brute-force Python over the same rows."""

import datetime as dt
import random

from instants import utc
from tidemark.operators import bars as bar_ops

TICK_DDL = ("tick_id long, ticker string, ts timestamp, price double, qty long, venue string, "
            "conditions array<string>, received_at timestamp")


def make_ticks(n=600, seed=3):
    random.seed(seed)
    rows = []
    base = utc(2024, 3, 4, 14)
    for i in range(n):
        ts = base + dt.timedelta(seconds=random.randint(0, 3600), microseconds=random.choice([0, 5]))
        price = None if i % 97 == 0 else round(random.uniform(9, 11), 2)
        qty = None if i % 89 == 0 else random.randint(1, 500)
        row = (i, random.choice(["AAA", "BBB", "0731.XH"]), ts, price, qty, "V1", None, ts)
        rows.append(row)
        if i % 25 == 0:  # the same print delivered again, later
            rows.append(row[:7] + (ts + dt.timedelta(hours=3),))
    return rows


def brute_bars(rows):
    prints = {}
    for r in rows:
        prints.setdefault(r[0], r)
    groups = {}
    for tick_id, ticker, ts, price, qty, *_ in prints.values():
        if price is None:
            continue
        micros = int(ts.timestamp() * 1_000_000)
        bucket = dt.datetime.fromtimestamp((micros - micros % 120_000_000) / 1e6, dt.timezone.utc)
        groups.setdefault((ticker, bucket), []).append(((ts, tick_id), price, qty))
    out = {}
    for key, g in groups.items():
        g.sort()
        qtys = [q for _, _, q in g if q is not None]
        out[key] = (g[0][1], max(p for _, p, _ in g), min(p for _, p, _ in g), g[-1][1],
                    sum(qtys) if qtys else None)
    return out


def test_resample_matches_brute_force(spark):
    rows = make_ticks()
    df = spark.createDataFrame(rows, TICK_DDL)
    got = {(r["ticker"], r["ts"].replace(tzinfo=dt.timezone.utc)): tuple(r)[2:]
           for r in bar_ops.resample_bars(df).collect()}
    assert got == brute_bars(rows)


def test_rollup_skips_missing_values(spark):
    ddl = "ticker string, ts timestamp, open double, high double, low double, close double, volume long"
    rows = [("AAA", utc(2024, 1, 2, 14, 0), None, 11.0, 9.0, 10.0, 5),
            ("AAA", utc(2024, 1, 2, 14, 2), 10.5, None, None, 10.6, None),
            ("AAA", utc(2024, 1, 2, 14, 4), 10.7, 12.0, 8.0, float("nan"), 7),
            ("AAA", utc(2024, 1, 2, 14, 6), 10.8, 11.5, 9.5, None, None)]
    r = bar_ops.rollup_bars(spark.createDataFrame(rows, ddl)).first()
    assert (r["open"], r["high"], r["low"], r["close"], r["volume"], r["bars"]) == (10.5, 12.0, 8.0, 10.6, 12, 4)


def test_gaps_count_empty_slots(spark):
    ddl = "ticker string, ts timestamp"
    rows = [("AAA", utc(2024, 1, 2, 14, m)) for m in (0, 2, 8, 10)] + [("BBB", utc(2024, 1, 2, 1, 0))]
    got = {r["ticker"]: (r["bars"], r["missing"]) for r in bar_ops.bar_gaps(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {"AAA": (4, 2), "BBB": (1, 0)}


def test_latest_bars_and_trailing_period(spark):
    ddl = "ticker string, ts timestamp, close double"
    rows = [("AAA", utc(2024, 1, 1) + dt.timedelta(days=d), float(d)) for d in range(30)]
    df = spark.createDataFrame(rows, ddl)
    top = [(r["rn"], r["close"]) for r in bar_ops.latest_bars(df, 3).orderBy("rn").collect()]
    assert top == [(1, 29.0), (2, 28.0), (3, 27.0)]
    kept = bar_ops.trailing_period(df, utc(2024, 1, 11), 5).orderBy("ts").collect()
    assert [r["close"] for r in kept] == [6.0, 7.0, 8.0, 9.0, 10.0]
