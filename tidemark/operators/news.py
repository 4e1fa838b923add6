"""Operators over stored headlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import trim_ticker, upper_ascii, utc_date


def headline_counts(news: DataFrame) -> DataFrame:
    """Headlines and distinct non-null sources per trimmed ticker and UTC date of ts."""
    return (news.where(F.col("ts").isNotNull())
            .select(trim_ticker("ticker").alias("ticker"), utc_date("ts").alias("date"), "source")
            .groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("headlines"), F.count_distinct("source").alias("sources")))


def latest_news(news: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest headlines: ts descending (null last), then ticker and title."""
    return (news.orderBy(F.desc_nulls_last("ts"), F.asc("ticker"), F.asc("title")).limit(n)
            .select("ticker", "ts", "title", "source"))


def news_without_bars(news: DataFrame, bars: DataFrame) -> DataFrame:
    """Headlines the signal job cannot judge, with the reason.

    'no time' for a null ts, 'no bars that day' when the trimmed ticker has bars
    on other dates only, 'unknown ticker' when it has no bars at all.
    """
    bar_days = (bars.select(trim_ticker("ticker").alias("_t"), utc_date("ts").alias("_d"))
                .distinct().withColumn("_day_hit", F.lit(True)))
    bar_tickers = bar_days.select("_t").distinct().withColumn("_ticker_hit", F.lit(True))
    keyed = news.select("ticker", "ts", "title", "source",
                        trim_ticker("ticker").alias("_t"), utc_date("ts").alias("_d"))
    joined = (keyed.join(bar_days, ["_t", "_d"], "left")
              .join(bar_tickers, ["_t"], "left"))
    reason = (F.when(F.col("ts").isNull(), "no time")
              .when(F.col("_day_hit").isNull() & F.col("_ticker_hit").isNotNull(), "no bars that day")
              .when(F.col("_ticker_hit").isNull(), "unknown ticker"))
    return (joined.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("ticker", "ts", "title", "source", "reason"))


def refile_tickers(news: DataFrame, symbols: DataFrame) -> DataFrame:
    """News under listed symbols where its ticker is one but for outer spaces or ASCII case.

    A ticker that is a symbol as it stands keeps it, and so does one that
    matches none. ``symbols`` has one column.
    """
    listed = symbols.select(F.col(symbols.columns[0]).alias("symbol")).distinct()
    cleaned = upper_ascii(trim_ticker("ticker"))
    known = listed.select(F.col("symbol").alias("exact"))
    found = news.join(known, F.col("ticker") == F.col("exact"), "left").join(listed, cleaned == F.col("symbol"), "left")
    return found.withColumn("ticker", F.coalesce("exact", "symbol", "ticker")).select(news.columns)
