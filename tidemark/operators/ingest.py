"""Ingestion: vendor price frames and vendor news payloads into bronze lines."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from tidemark.functions import (
    is_nonempty_object, json_kind, json_string, parse_iso_timestamp, resolve_link, resolve_publish_time,
)
from tidemark.schemas import BRONZE_NEWS


# ------------------------------------------------------------------ universe

def filter_universe(df: DataFrame, symbols: DataFrame, column: str = "ticker") -> DataFrame:
    """Rows whose ``column`` equals, exactly, a symbol of ``symbols`` (a one-column frame).

    A semi-join: every row survives at most once, whatever the symbol list holds,
    and a short watch list is broadcast by adaptive execution from its measured size.
    """
    keys = symbols.select(F.col(symbols.columns[0]).alias("_symbol")).distinct()
    return df.join(keys, F.col(column) == F.col("_symbol"), "left_semi")


def watched(instruments: DataFrame, flag: str) -> DataFrame:
    """Symbols whose ``flag`` (watch_prices or watch_news) is true."""
    return instruments.where(F.col(flag)).select("symbol")


# -------------------------------------------------------------------- prices

def normalize_columns(df: DataFrame) -> DataFrame:
    """Lower-case column names and rename ``datetime`` or ``date`` to ``timestamp``.

    Raises when two columns would end up with the same name.
    """
    names = []
    for name in df.columns:
        low = name.lower()
        names.append("timestamp" if low in ("datetime", "date") else low)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"columns collide after normalising: {dupes}")
    return df.toDF(*names)


def flatten_price_columns(df: DataFrame) -> DataFrame:
    """Cut two-level (field, ticker) headers down to the field name.

    A two-level header arrives as a struct column per field whose inner fields
    are tickers (``Close: struct<KZQ: double>``); each becomes its one inner
    value under the outer name. Flat columns, the bar time among them, pass
    through unchanged.
    """
    out = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "struct":
            inner = field.dataType.fields
            if len(inner) != 1:
                raise ValueError(f"column {field.name} holds {len(inner)} tickers; split the frame first")
            out.append(F.col(field.name).getField(inner[0].name).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def unpivot_tickers(df: DataFrame) -> DataFrame:
    """Rows per ticker from a frame whose fields hold one value for each ticker.

    Such a download has two-level (field, ticker) headers: a struct or a map per
    field, keyed by ticker (``Close: struct<KZQ: double, MVL: double>``). All are
    read in one scan. ``ticker`` labels the rows; tickers that a row's maps do not
    name, or whose struct fields are all null, are left out. Flat columns, the bar
    time among them, repeat, and a frame without such fields passes through.
    """
    def by_ticker(field) -> Column:
        if field.dataType.typeName() == "map":
            return F.col(field.name)
        made = F.create_map(*[x for inner in field.dataType.fields for x in (F.lit(inner.name), F.col(field.name).getField(inner.name))])
        return F.map_filter(made, lambda _, value: value.isNotNull())

    fields = [f for f in df.schema.fields if f.dataType.typeName() in ("struct", "map")]
    if not fields:
        return df
    flat = [c for c in df.columns if c not in {f.name for f in fields}]
    levels = df.select(*flat, *(by_ticker(f).alias(f.name) for f in fields))
    named = F.array_distinct(F.flatten(F.array_compact(F.array(*(F.map_keys(f.name) for f in fields)))))
    rows = levels.withColumn("ticker", F.explode(named))
    return rows.select(*flat, *(F.try_element_at(f.name, F.col("ticker")).alias(f.name) for f in fields), "ticker")


def tag_ticker(df: DataFrame, ticker: str) -> DataFrame:
    """Label every row with the symbol of its feed."""
    return df.withColumn("ticker", F.lit(ticker))


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """Concatenate feeds by column name; duplicates stay, missing columns are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def within_lookback(df: DataFrame, as_of: dt.datetime, days: int = 60, text_column: str = "timestamp") -> DataFrame:
    """Rows whose time text parses to an instant in ``(as_of - days, as_of]``."""
    t = parse_iso_timestamp(text_column)
    start = as_of - dt.timedelta(days=days)
    return df.where((t > F.lit(start)) & (t <= F.lit(as_of)))


def ingest_prices(vendor_bars: DataFrame, instruments: DataFrame, as_of: dt.datetime, days: int = 60) -> DataFrame:
    """Landed vendor bars to bronze price lines.

    Keeps rows of price-watched tickers (exact match) whose bar time parses and
    lies in the look-back; every kept value stays the text it arrived as, and
    repeated lines stay repeated.
    """
    kept = within_lookback(filter_universe(vendor_bars, watched(instruments, "watch_prices")), as_of, days)
    extra = [c for c in ("downloaded_at",) if c in vendor_bars.columns]
    return kept.select("batch_id", "ticker", "timestamp", "open", "high", "low", "close", "volume", *extra)


# ---------------------------------------------------------------------- news

def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``_items``: the payload as an array of JSON values, null when the payload
    is null, not JSON, or not an array."""
    v = F.try_parse_json("payload")
    return payloads.withColumn("_items", F.when(json_kind(v).startswith("ARRAY<"), v.try_cast("array<variant>")))


def explode_news(payloads: DataFrame) -> DataFrame:
    """One row per element of each payload array, before any content check.

    Columns: fetch_id, ticker, fetched_at, position (0-based), item (the element
    as JSON text). Empty, null and broken payloads yield no rows.
    """
    return (parse_payloads(payloads)
            .select("fetch_id", "ticker", "fetched_at", F.posexplode("_items").alias("position", "_item"))
            .select("fetch_id", "ticker", "fetched_at", F.col("position").cast("int"),
                    F.to_json("_item").alias("item")))


def items_per_payload(payloads: DataFrame) -> DataFrame:
    """Each payload with ``items``, its number of array elements (0 if unusable)."""
    return (parse_payloads(payloads)
            .select("fetch_id", "ticker", "fetched_at",
                    F.coalesce(F.size("_items"), F.lit(0)).cast("bigint").alias("items")))


def filter_valid_content(items: DataFrame, item: str = "_item") -> DataFrame:
    """Items whose ``content`` is a JSON object with at least one key."""
    return items.where(is_nonempty_object(F.col(item), "$.content"))


def drop_incomplete_news(news: DataFrame) -> DataFrame:
    """Rows with both a ticker and a title; empty strings and a null ts stay."""
    return news.where(F.col("ticker").isNotNull() & F.col("title").isNotNull())


def content_problem(item):
    """Why an item's ``content`` is unusable, or null when it is a non-empty object."""
    kind = json_kind(item, "$.content")
    return (F.when(kind.isNull(), "content missing")
            .when(kind == "VOID", "content null")
            .when(kind == "OBJECT<>", "content empty")
            .when(~kind.startswith("OBJECT<"), "content not an object"))


def judge_news_items(payloads: DataFrame, ingest_text: str | Column) -> DataFrame:
    """Every payload item as a bronze news line, with the reason if it cannot be used.

    ``fetch_id``, ``position`` and ``reason`` come before the seven text fields.
    A null payload or one that is not a JSON array has one row without a position.
    title, publisher and type come from the content when they are strings;
    publish_time is pubDate when non-empty, else ``ingest_text``; the link falls
    back from clickThroughUrl to canonicalUrl. Repeats stay. ``ingest_text`` is one
    text for all, or a column of ``payloads``.
    """
    whole = F.when(F.col("payload").isNull(), "null payload").when(F.col("_items").isNull(), "invalid payload")
    items = (parse_payloads(payloads)
             .select("fetch_id", "ticker", F.lit(ingest_text).alias("_stamp"), whole.alias("_whole"), F.posexplode_outer("_items").alias("position", "_item"))
             .where("position is not null or _whole is not null")
             .withColumn("_c", F.try_variant_get("_item", "$.content", "variant")))
    return items.select(
        "fetch_id", F.col("position").cast("int"), F.coalesce("_whole", content_problem(F.col("_item"))).alias("reason"),
        "ticker",
        json_string("_c", "$.title").alias("title"),
        json_string("_c", "$.publisher").alias("publisher"),
        resolve_link("_c").alias("link"),
        resolve_publish_time("_c", F.col("_stamp")).alias("publish_time"),
        json_string("_c", "$.contentType").alias("type"),
        F.col("_stamp").alias("ingestion_date"))


def skipped_news(judged: DataFrame) -> DataFrame:
    """What ingestion skips, with the reason: unusable payloads (position null) and items."""
    return judged.where("reason is not null").select("fetch_id", "ticker", "position", "reason")


def usable_news(judged: DataFrame) -> DataFrame:
    """The bronze news lines (seven text fields) of usable items."""
    return judged.where("reason is null").select(*[f.name for f in BRONZE_NEWS.fields])


def quarantine_news_items(payloads: DataFrame) -> DataFrame:
    """Vendor news that ingestion skips, with the reason."""
    return skipped_news(judge_news_items(payloads, ""))


def flatten_news(payloads: DataFrame, ingest_text: str | Column) -> DataFrame:
    """Usable payload items as bronze news lines."""
    return usable_news(judge_news_items(payloads, ingest_text))


def ingest_news(payloads: DataFrame, instruments: DataFrame, ingest_text: str) -> DataFrame:
    """Vendor payloads of news-watched tickers (exact match) to bronze news lines.

    A null or broken payload yields nothing and stops no other.
    """
    return flatten_news(filter_universe(payloads, watched(instruments, "watch_news")), ingest_text)


def parse_news(bronze: DataFrame, *more: str) -> DataFrame:
    """Bronze news lines to gold-shaped rows: ticker, ts (parsed ISO time), title,
    source (the publisher), and any columns named. Nothing is trimmed or dropped."""
    return bronze.select("ticker", parse_iso_timestamp("publish_time").alias("ts"), "title",
                         F.col("publisher").alias("source"), *more)
