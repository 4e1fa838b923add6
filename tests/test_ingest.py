"""Vendor payloads and price frames on made-up inputs with every defect the feeds show."""

import json

from pyspark.sql import functions as F

from instants import utc
from tidemark.operators import ingest

PAYLOAD_DDL = "fetch_id long, ticker string, fetched_at timestamp, payload string"

# Made-up vendor payloads for the test.
ITEMS = [
    {"id": "1", "content": {"title": "Zürich – “up”", "publisher": "w1", "pubDate": "2024-01-02T14:30:00Z",
                            "contentType": "STORY", "clickThroughUrl": {"url": "u1"}, "canonicalUrl": "c1"}},
    {"id": "2"},
    {"id": "3", "content": None},
    {"id": "4", "content": {}},
    {"id": "5", "content": "text"},
    {"id": "6", "content": {"other": 1}},
    {"id": "7", "content": [1, 2]},
    {"id": "8", "content": {"title": " padded ", "pubDate": "", "canonicalUrl": {"url": "c8"}}},
]


def payloads(spark):
    rows = [(1, "AAA", utc(2024, 1, 2), json.dumps(ITEMS, ensure_ascii=False)),
            (2, "AAA", utc(2024, 1, 2), "[]"),
            (3, "BBB", utc(2024, 1, 3), None),
            (4, "BBB", utc(2024, 1, 3), '[{"content": {"title": "cut'),
            (5, "CCC", utc(2024, 1, 3), '{"content": {}}')]
    return spark.createDataFrame(rows, PAYLOAD_DDL)


def test_explode_keeps_each_element_as_json(spark):
    got = {(r["fetch_id"], r["position"]): json.loads(r["item"]) for r in ingest.explode_news(payloads(spark)).collect()}
    assert got == {(1, i): item for i, item in enumerate(ITEMS)}


def test_quarantine_reasons(spark):
    got = sorted((r["fetch_id"], r["position"] if r["position"] is not None else -1, r["reason"])
                 for r in ingest.quarantine_news_items(payloads(spark)).collect())
    assert got == [(1, 1, "content missing"), (1, 2, "content null"), (1, 3, "content empty"),
                   (1, 4, "content not an object"), (1, 6, "content not an object"),
                   (3, -1, "null payload"), (4, -1, "invalid payload"), (5, -1, "invalid payload")]


def test_flatten_keeps_usable_items_with_fallbacks(spark):
    out = ingest.flatten_news(payloads(spark), "2024-02-01T00:00:00").collect()
    got = sorted((r["title"] or "", r["publisher"], r["link"], r["publish_time"], r["type"]) for r in out)
    assert got == [("", None, None, "2024-02-01T00:00:00", None),
                   (" padded ", None, "c8", "2024-02-01T00:00:00", None),
                   ("Zürich – “up”", "w1", "u1", "2024-01-02T14:30:00Z", "STORY")]
    assert {r["ingestion_date"] for r in out} == {"2024-02-01T00:00:00"}


def test_watch_list_is_exact_and_counts_feeds(spark):
    instruments = spark.createDataFrame([("AAA", True), ("bbb", True), ("CCC", False)],
                                        "symbol string, watch_news boolean")
    kept = ingest.ingest_news(payloads(spark), instruments, "T").select("ticker").distinct().collect()
    assert [r[0] for r in kept] == ["AAA"]
    items = {r["fetch_id"]: r["items"] for r in ingest.items_per_payload(payloads(spark)).collect()}
    assert items == {1: 8, 2: 0, 3: 0, 4: 0, 5: 0}


def test_vendor_frames_flatten_and_normalise(spark):
    frame = spark.createDataFrame([("2024-01-02 09:30:00-05:00", 10.0, 11.0, 9.0, 10.5, 100)],
                                  "Datetime string, Open double, High double, Low double, Close double, "
                                  "Volume long")
    two_level = frame.select("Datetime", *[F.struct(F.col(c).alias("AAA")).alias(c)
                                           for c in ("Open", "High", "Low", "Close", "Volume")])
    flat = ingest.normalize_columns(ingest.flatten_price_columns(two_level))
    assert flat.columns == ["timestamp", "open", "high", "low", "close", "volume"]
    assert tuple(flat.first()) == ("2024-01-02 09:30:00-05:00", 10.0, 11.0, 9.0, 10.5, 100)
    assert ingest.normalize_columns(frame).columns == flat.columns
    try:
        ingest.normalize_columns(frame.withColumn("date", F.lit(1)))
        raise AssertionError("colliding names must raise")
    except ValueError:
        pass


def test_frames_of_several_tickers_become_rows(spark):
    ddl = "Datetime string, Close struct<AAA: double, BBB: double, CCC: double>, Volume struct<AAA: long, BBB: long, CCC: long>"
    wide = spark.createDataFrame([("t1", (1.5, 2.5, None), (10, None, None)), ("t2", (None, 3.5, None), (None, 7, None))], ddl)
    want = {("t1", 1.5, 10, "AAA"), ("t1", 2.5, None, "BBB"), ("t2", 3.5, 7, "BBB")}
    assert set(map(tuple, ingest.unpivot_tickers(wide).collect())) == want
    mapped = spark.createDataFrame([("t1", {"AAA": 1.5, "DDD": None}, {"AAA": 10}), ("t2", None, {"AAA": 3})],
                                   "Datetime string, Close map<string, double>, Volume map<string, long>")
    assert set(map(tuple, ingest.unpivot_tickers(mapped).collect())) == {("t1", 1.5, 10, "AAA"), ("t1", None, None, "DDD"), ("t2", None, 3, "AAA")}
    flat = spark.createDataFrame([("t1", 1.0)], "Datetime string, Close double")
    assert ingest.unpivot_tickers(flat) is flat
