"""Keyed gold loads and file round trips, each in a fresh folder."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from instants import utc
from tidemark.plans import lake as lake_jobs
from tidemark.schemas import GOLD_NEWS
from tidemark.sources import lake, news as news_io, prices as price_io


def fresh(name):
    return tempfile.mkdtemp(prefix=f"tidemark-{name}-")


PRICE_DDL = "ticker string, ts timestamp, open double, high double, low double, close double, volume long"


def bars(spark, rows):
    return spark.createDataFrame([(t, ts, None, None, None, c, v) for t, ts, c, v in rows], PRICE_DDL)


T1, T2, T3 = utc(2024, 1, 2, 14, 0), utc(2024, 1, 2, 14, 2), utc(2024, 1, 3, 14, 4)


def test_upsert_replaces_keys_and_keeps_history(spark):
    root = fresh("upsert")
    lake.init_lake(spark, root, prices_seed=bars(spark, [("AAA", T1, 10.0, 1), ("AAA", T2, 11.0, 1)]))
    path, _ = lake.gold_paths(root)
    incoming = bars(spark, [("AAA", T2, 12.0, 1), ("AAA", T3, 13.0, 1), ("AAA", None, 99.0, 1)])
    for _ in range(2):
        out = lake.upsert_prices(spark, incoming, path)
        got = sorted((r["ts"].day, r["ts"].minute, r["close"]) for r in lake.read_gold_prices(spark, path).collect())
        assert got == [(2, 0, 10.0), (2, 2, 12.0), (3, 4, 13.0)]
        assert out["rejects"].count() == 1


def test_upsert_newest_download_wins_then_values(spark):
    root = fresh("winner")
    path, _ = lake.gold_paths(root)
    ddl = "ticker string, ts timestamp, open double, high double, low double, close double, volume long, " \
          "downloaded_at timestamp"
    rows = [("AAA", T1, None, None, None, 10.0, 5, utc(2024, 2, 1)),
            ("AAA", T1, None, None, None, 9.0, 7, utc(2024, 2, 2)),
            ("AAA", T1, None, None, None, 9.5, 3, utc(2024, 2, 2)),
            ("AAA", T1, None, None, None, 9.9, None, utc(2024, 2, 2))]
    lake.upsert_prices(spark, spark.createDataFrame(rows, ddl), path)
    r = lake.read_gold_prices(spark, path).first()
    assert (r["close"], r["volume"]) == (9.0, 7)
    # An older download loaded later does not overwrite the newer one.
    lake.upsert_prices(spark, spark.createDataFrame([rows[0]], ddl), path)
    assert lake.read_gold_prices(spark, path).first()["close"] == 9.0


def test_unique_news_stored_rows_win(spark):
    root = fresh("news")
    seed = spark.createDataFrame([("AAA", T1, "same", "w1")], GOLD_NEWS)
    lake.init_lake(spark, root, news_seed=seed)
    _, path = lake.gold_paths(root)
    batch = spark.createDataFrame([("AAA", T2, "same", "replay"), ("BBB", T3, "same", "w2"),
                                   ("BBB", T2, "same", "w3"), ("CCC", None, "x", None), ("CCC", T1, "x", "z"),
                                   (None, T1, "t", "s"), ("DDD", T1, None, "s"), ("DDD", T1, "", "s")],
                                  "ticker string, ts timestamp, title string, source string")
    assert lake.insert_unique_news(spark, batch, path) == 3
    assert lake.insert_unique_news(spark, batch, path) == 0
    got = sorted((r["ticker"], r["title"], r["source"]) for r in lake.read_gold_news(spark, path).collect())
    assert got == [("AAA", "same", "w1"), ("BBB", "same", "w3"), ("CCC", "x", "z"), ("DDD", "", "s")]


def test_prices_csv_keeps_text_null_and_empty(spark):
    folder = os.path.join(fresh("csv"), "bronze")
    ddl = "batch_id long, ticker string, timestamp string, close string, volume string"
    a = spark.createDataFrame([(1, "0700", " 2024-01-02 ", "", None), (1, "A-B", "x,y", '"q"', "1200.0")], ddl)
    assert price_io.write_prices_csv(a, folder)
    assert not price_io.write_prices_csv(a.where(F.lit(False)), folder)
    got = sorted(tuple(r) for r in price_io.read_price_lines(spark, folder).collect())
    assert got == sorted(tuple(r) for r in a.collect())


def test_silver_keeps_awkward_tickers_as_text(spark):
    folder = os.path.join(fresh("silver"), "silver")
    bronze = spark.createDataFrame([(t, "2024-01-02T14:30:00Z", "1.5", "1.5", "1.5", "1.5", "10", 1, None)
                                    for t in ("A-B", "C.MI", "0700", "00731.XH")],
                                   "ticker string, timestamp string, open string, high string, low string, "
                                   "close string, volume string, batch_id long, downloaded_at timestamp")
    silver = price_io.parse_prices(bronze)
    price_io.write_silver_prices(silver, folder)
    price_io.write_silver_prices(silver, folder)
    back = price_io.read_silver_prices(spark, folder)
    assert sorted(r["ticker"] for r in back.collect()) == ["00731.XH", "0700", "A-B", "C.MI"]
    folders = sorted(n for n in os.listdir(folder) if os.path.isdir(os.path.join(folder, n)))
    assert folders == [f"ticker={t}" for t in ("00731.XH", "0700", "A-B", "C.MI")]


def test_broken_news_file_is_one_corrupt_row(spark):
    folder = fresh("json")
    with open(os.path.join(folder, "good.json"), "w") as f:
        f.write('[\n  {"ticker": "AAA", "title": "Zürich", "publisher": null, "link": null, '
                '"publish_time": "", "type": "STORY", "ingestion_date": "2024-01-02T00:00:00"}\n]\n')
    with open(os.path.join(folder, "cut.json"), "w") as f:
        f.write('[\n  {"ticker": "AAA", "title": "x"},\n  {"tick')
    df = news_io.read_news_json(spark, folder)
    assert news_io.count_corrupt(df) == 1
    rows = df.collect()
    assert len(rows) == 2
    good = [r for r in rows if r["_corrupt_record"] is None][0]
    assert (good["title"], good["publisher"], good["publish_time"]) == ("Zürich", None, "")


def test_news_json_lines_keep_null_fields(spark):
    folder = os.path.join(fresh("jsonl"), "bronze")
    df = spark.createDataFrame([("AAA", " t ", None, None, "", None, "2024-01-02T00:00:00")], news_io.BRONZE_NEWS)
    assert news_io.write_news_json(df, folder)
    assert not news_io.write_news_json(df.where(F.lit(False)), folder)
    text = "".join(open(os.path.join(folder, p)).read() for p in os.listdir(folder) if p.endswith(".json"))
    assert '"publisher":null' in text and text.count("\n") == 1
    assert [tuple(r) for r in news_io.read_news_json(spark, folder, multiline=False).drop("_corrupt_record")
            .collect()] == [tuple(r) for r in df.collect()]


def test_clustered_storage_laws(spark):
    folder = os.path.join(fresh("clustered"), "bars")
    rows = [(t, utc(2024, 1, 1 + d, 14, 2 * m), None, None, None, 1.0, 1)
            for t in ("AAA", "BBB", "CCC") for d in range(3) for m in range(5)]
    lake.write_clustered_bars(spark.createDataFrame(rows, PRICE_DDL).repartition(5), folder)
    for name in os.listdir(folder):
        if not name.endswith(".parquet"):
            continue
        part = [tuple(r) for r in spark.read.parquet(os.path.join(folder, name)).select("ticker", "ts").collect()]
        tickers = [t for t, _ in part]
        assert tickers == sorted(tickers)
        for t in set(tickers):
            times = [ts for tk, ts in part if tk == t]
            assert times == sorted(times, reverse=True)


def test_interrupted_publish_is_finished_by_the_next_load(spark):
    import shutil
    from tidemark.sources.keyed import _write_marker
    root = fresh("crash")
    seed = bars(spark, [("AAA", T1, 10.0, 1), ("BBB", T3, 30.0, 3)])
    lake.init_lake(spark, root, prices_seed=seed)
    path, _ = lake.gold_paths(root)
    # A complete staged copy of the table, then a publish that died after removing a partition.
    staged = os.path.join(fresh("staged"), "copy")
    lake.read_gold_prices(spark, path, with_load=True).write.parquet(staged)
    _write_marker(spark, os.path.join(path, "_publishing", "crashed"), staged)
    shutil.rmtree(os.path.join(path, "date=2024-01-03"))
    lake.upsert_prices(spark, bars(spark, [("AAA", T2, 11.0, 2)]), path)
    got = sorted((r["ticker"], r["close"]) for r in lake.read_gold_prices(spark, path).collect())
    assert got == [("AAA", 10.0), ("AAA", 11.0), ("BBB", 30.0)]
    assert os.path.exists(os.path.join(path, "_published", "crashed"))


def test_clustered_news_files_are_newest_first_and_disjoint(spark):
    folder = os.path.join(fresh("clustered-news"), "news")
    rows = [("T%d" % (i % 7), utc(2024, 1, 1 + i % 20, i % 24), "title %d" % i, None) for i in range(300)]
    rows += [("T1", None, "untimed %d" % i, "s") for i in range(5)]
    lake.write_clustered_news(spark.createDataFrame(rows, GOLD_NEWS).repartition(7), folder)
    ranges = []
    for name in sorted(os.listdir(folder)):
        if not name.endswith(".parquet"):
            continue
        ts = [r[0] for r in spark.read.parquet(os.path.join(folder, name)).select("ts").collect()]
        timed = [t for t in ts if t is not None]
        assert ts == timed + [None] * (len(ts) - len(timed))
        assert timed == sorted(timed, reverse=True)
        if timed:
            ranges.append((min(timed), max(timed)))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert lake.read_gold_news(spark, folder).count() == len(rows)


def test_rejects_hold_each_line_once_after_repeated_loads(spark, sf001, tmp_path):
    root = str(tmp_path / "lake")
    alone = lake_jobs.price_rejects(spark, sf001, root).count()
    for _ in range(2):
        status = {r.table_name: r["rows"] for r in lake_jobs.refresh_lake(spark, sf001, root).collect()}
    assert status["price_rejects"] == alone > 0
    assert len(spark.read.parquet(f"{root}/gold/prices_rejects").collect()) == alone


def test_ingest_follows_the_time_of_its_run(spark, tmp_path):
    # One made-up bar and headline dated after the default time.
    tables = str(tmp_path)
    row = (9, "ABCD", "2027-01-04T14:30:00Z", *["1.0"] * 4, "5", dt.datetime(2027, 1, 5, tzinfo=dt.timezone.utc))
    spark.createDataFrame([row], "batch_id long, ticker string, timestamp string, open string, high string, low string, "
                          "close string, volume string, downloaded_at timestamp").write.parquet(f"{tables}/vendor_bars.parquet")
    spark.createDataFrame([("ABCD", True, True)], "symbol string, watch_prices boolean, watch_news boolean"
                          ).write.parquet(f"{tables}/instruments.parquet")
    payload = '[{"id": "1", "content": {"title": "Up", "pubDate": "2027-01-04T15:00:00Z"}}]'
    spark.createDataFrame([(1, "ABCD", row[-1], payload)], "fetch_id long, ticker string, fetched_at timestamp, payload string"
                          ).write.parquet(f"{tables}/news_payloads.parquet")
    assert [r.ticker for r in lake_jobs.ingest_prices(spark, tables, as_of="2027-01-05T00:00:00Z", days=7).collect()] == ["ABCD"]
    assert [r.ingestion_date for r in lake_jobs.ingest_news(spark, tables, ingested_at="2027-01-05T06:07:08Z").collect()] == ["2027-01-05T06:07:08"]


def test_a_busy_ticker_is_split_by_time(spark, tmp_path):
    start = dt.datetime(2026, 1, 1)
    rows = [("HOT" if i % 10 else "COLD", start + dt.timedelta(minutes=i), 1.0, 1.0, 1.0, 1.0, 1) for i in range(4000)]
    bars = spark.createDataFrame(rows, "ticker string, ts timestamp, open double, high double, low double, close double, volume long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lake.write_clustered_bars(bars, str(tmp_path / "bars"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    files = (spark.read.parquet(str(tmp_path / "bars")).where("ticker = 'HOT'").groupBy(F.input_file_name().alias("f"))
             .agg(F.min("ts").alias("a"), F.max("ts").alias("b")).orderBy("a").collect())
    assert len(files) > 1 and all(x.b < y.a for x, y in zip(files, files[1:]))


def test_news_loads_agree_with_and_without_broadcast(spark, monkeypatch):
    ddl = "ticker string, ts timestamp, title string, source string"
    old = spark.createDataFrame([("AAA", T1, "kept", "first"), ("BBB", None, "kept", None)], ddl)
    new = spark.createDataFrame([("AAA", T2, "kept", "second"), ("AAA", T2, "new", "w"), ("AAA", T1, "new", "w"), (None, T1, "lost", "w"),
                                 ("BBB", T1, None, "w")], ddl)
    for limit in (0, 100):
        monkeypatch.setattr(lake, "BROADCAST_HEADLINES", limit)
        path = tempfile.mkdtemp(prefix="tidemark-news-") + "/gold"
        lake.write_gold_news(old, path)
        assert [lake.insert_unique_news(spark, new, path) for _ in range(2)] == [1, 0]
        rows = {tuple(r) for r in lake.read_gold_news(spark, path).collect()}
        assert {(t, h, s) for t, _, h, s in rows} == {("AAA", "kept", "first"), ("BBB", "kept", None), ("AAA", "new", "w")}


def test_undone_run_leaves_gold_as_if_never_loaded(spark):
    ddl = PRICE_DDL + ", downloaded_at timestamp, batch_id long"

    def delivery(ticker, ts, close, run):
        return (ticker, ts, None, None, None, close, 1, utc(2024, 2, run), run)

    seed = bars(spark, [("AAA", T1, 1.0, 1), ("BBB", T1, 1.5, 1)])
    runs = [delivery("AAA", T1, 2.0, 1), delivery("AAA", T1, 3.0, 2), delivery("AAA", T2, 3.0, 2), delivery("BBB", T1, 3.5, 2),
            delivery("AAA", T3, 3.0, 2), delivery("BBB", T1, 4.5, 3)]  # T3 lies on a date that only run 2 brought
    loads = spark.createDataFrame(runs, ddl)
    path = fresh("undo") + "/gold"
    lake.write_gold_prices(seed, path)

    def closes():
        return {(r["ticker"], r["ts"].replace(tzinfo=None)): r["close"] for r in lake.read_gold_prices(spark, path).collect()}

    lake.upsert_prices(spark, loads, path)
    loaded = closes()
    others = loads.where("batch_id <> 2").unionByName(seed, allowMissingColumns=True)
    for _ in range(2):
        assert lake.undo_deliveries(spark, loads.where("batch_id = 2"), others, path) == 2
        assert closes() == {("AAA", T1.replace(tzinfo=None)): 2.0, ("BBB", T1.replace(tzinfo=None)): 4.5}
    lake.upsert_prices(spark, loads, path)
    assert closes() == loaded and len(loaded) == 4


def test_missing_bars_are_added_once_and_stored_ones_stay(spark):
    path = fresh("backfill") + "/gold"
    lake.write_gold_prices(bars(spark, [("AAA", T1, None, 1)]), path)
    built = bars(spark, [("AAA", T1, 9.0, 9), ("AAA", T2, 2.0, 2), (" AAA", T1, 3.0, 3), ("AAA", T3, 4.0, 4)])
    assert [lake.add_missing_prices(spark, built, path) for _ in range(2)] == [3, 0]
    rows = {(r["ticker"], r["close"]) for r in lake.read_gold_prices(spark, path).collect()}
    assert rows == {("AAA", None), ("AAA", 2.0), (" AAA", 3.0), ("AAA", 4.0)}
