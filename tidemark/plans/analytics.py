"""Analytics over the stored gold tables and the trade prints.

Each job reads its tables from ``tables`` (a folder of ``<name>.parquet``) and
returns a lazy DataFrame; only ``daily_poc`` and its reports run a small query
first, to fetch the five newest dates as a scan filter.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.operators import approx, backtest, bars as bar_ops, news as news_ops, profile, quality, trend
from tidemark.operators.ingest import items_per_payload, parse_news
from tidemark.sources.lake import as_of_utc
from tidemark.sources.prices import parse_prices
from tidemark.sources.tables import read_table
from tidemark.session import configure, stage

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, tables, n) for n in names]


# ------------------------------------------------------------- news signal

def news_signals(spark: SparkSession, tables: str) -> DataFrame:
    """Stored headlines judged against the 21-bar trend of every bar of their day."""
    news, bars = _tables(spark, tables, "lake_news", "lake_bars")
    return trend.news_signals(news, bars)


def news_signal_report(spark: SparkSession, tables: str) -> DataFrame:
    """The first 20 news signals by newest date, long titles shortened."""
    return trend.signal_report(news_signals(spark, tables))


def moving_average(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored bar with the mean close of it and the 20 bars before it."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return trend.moving_average(bars)


def join_news_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Every headline paired with every bar of its ticker on its UTC date."""
    news, bars = _tables(spark, tables, "lake_news", "lake_bars")
    return trend.join_news_bars(news, bars)


def news_without_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Headlines the signal job cannot judge, with the reason."""
    news, bars = _tables(spark, tables, "lake_news", "lake_bars")
    return news_ops.news_without_bars(news, bars)


def _judged_days(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Stored headlines, and the judged bars of days that have any."""
    news, bars = _tables(spark, tables, "lake_news", "lake_bars")
    return news, trend.label_bars(bars, only_days=trend.headline_days(news).select("ticker", "date"))


def signal_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per ticker and date: headlines judged and verdict counts."""
    return trend.signal_summary(*_judged_days(spark, tables))


def split_verdict_headlines(spark: SparkSession, tables: str) -> DataFrame:
    """Headlines judged both ways because their day's bars disagree."""
    return trend.split_verdicts(*_judged_days(spark, tables))


def sma_frame_flips(spark: SparkSession, tables: str) -> DataFrame:
    """Bars whose verdict changes between a 21-bar and a 20-bar average."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return trend.frame_flips(bars)


def headline_trend_at_publication(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored headline judged against the latest bar at or before its publication."""
    news, bars = _tables(spark, tables, "lake_news", "lake_bars")
    return trend.trend_at_publication(news, bars)


def signal_backtest(spark: SparkSession, tables: str) -> DataFrame:
    """What each stored headline's advice at publication would have earned by the day's close.

    Logs the number of headlines and their mean return per advice.
    """
    news, bars = _tables(spark, tables, "lake_news", "lake_bars")
    result = stage(spark, backtest.signal_backtest(news, bars), "backtest")
    for advice, n, mean in result.groupBy("entry_advice").agg(F.count("*"), F.avg("return_rate")).collect():
        log.warning("%s: %d headlines, mean return %.6f", advice, n, mean)
    return result


def signals_from_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """The news signal judged against bars built from trade prints."""
    news, ticks = _tables(spark, tables, "lake_news", "trade_ticks")
    return trend.news_signals(news, stage(spark, bar_ops.resample_bars(ticks), "tick-bars"))


# ------------------------------------------------------- point of control

def volume_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Volume per ticker, UTC date and 0.1 price level over all stored bars."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return profile.volume_profile(bars)


def daily_poc(spark: SparkSession, tables: str) -> DataFrame:
    """Point of control per ticker on the five newest trading dates."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return profile.daily_poc(bars)


def poc_report(spark: SparkSession, tables: str) -> DataFrame:
    """The first 25 daily POC rows by ticker, newest date first."""
    return profile.poc_report(daily_poc(spark, tables))


def poc_all_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Point of control per ticker for every date with bars."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return profile.point_of_control(profile.volume_profile(bars))


def poc_retests(spark: SparkSession, tables: str) -> DataFrame:
    """The first return to every day's point of control, or none so far."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return profile.poc_retests(bars)


def poc_value_area(spark: SparkSession, tables: str) -> DataFrame:
    """The 70% value area around the POC per ticker and date, over all stored bars."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return profile.value_area(profile.volume_profile(bars))


def poc_tie_days(spark: SparkSession, tables: str) -> DataFrame:
    """Ticker-days whose POC is decided by the lowest-level tie rule."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return profile.poc_tie_days(profile.volume_profile(bars))


def poc_from_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Daily POC on the five newest dates of bars built from trade prints."""
    (ticks,) = _tables(spark, tables, "trade_ticks")
    return profile.daily_poc(stage(spark, bar_ops.resample_bars(ticks), "tick-bars"))


# --------------------------------------------------------------- bars

def trading_dates(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct UTC dates with any stored bar."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return bar_ops.trading_dates(bars)


def latest_dates(spark: SparkSession, tables: str) -> DataFrame:
    """The five newest UTC dates with stored bars."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return bar_ops.latest_dates(bars, 5)


def latest_bars(spark: SparkSession, tables: str) -> DataFrame:
    """The ten newest stored bars of every ticker."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return bar_ops.latest_bars(bars, 10)


TRAILING_AS_OF = "2026-09-15T00:00:00Z"


def trailing_bars(spark: SparkSession, tables: str, as_of: str = TRAILING_AS_OF, days: int = 60) -> DataFrame:
    """Stored bars inside the 60-day look-back ending at ``as_of``."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return bar_ops.trailing_period(bars, as_of_utc(as_of), days)


def bar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Empty two-minute slots per ticker and day between its first and last bar."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return bar_ops.bar_gaps(bars)


def resample_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Two-minute bars built from trade prints."""
    (ticks,) = _tables(spark, tables, "trade_ticks")
    return bar_ops.resample_bars(ticks)


def rollup_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Daily bars rolled up from stored two-minute bars."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return bar_ops.rollup_bars(bars)


def approx_close_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated median and 90th percentile close per ticker and day."""
    (bars,) = _tables(spark, tables, "lake_bars")
    return approx.approx_close_quantiles(bars)


# --------------------------------------------------------------- news

def headline_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Headlines and distinct publishers per ticker and UTC date."""
    (news,) = _tables(spark, tables, "lake_news")
    return news_ops.headline_counts(news)


def latest_news(spark: SparkSession, tables: str) -> DataFrame:
    """The fifty newest stored headlines."""
    (news,) = _tables(spark, tables, "lake_news")
    return news_ops.latest_news(news, 50)


def approx_distinct_headlines(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct headlines per ticker and UTC date in landed news."""
    (items,) = _tables(spark, tables, "news_items")
    return approx.approx_distinct_titles(parse_news(items))


# ------------------------------------------------------------ quality

def coverage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Stored price and news history per active watched symbol."""
    instruments, bars, news = _tables(spark, tables, "instruments", "lake_bars", "lake_news")
    return quality.coverage_report(instruments, bars, news)


def unlisted_news_tickers(spark: SparkSession, tables: str) -> DataFrame:
    """News ticker values matching no active instrument, and what they would match."""
    items, instruments = _tables(spark, tables, "news_items", "instruments")
    return quality.unlisted_news_tickers(items, instruments)


def duplicate_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Trade prints delivered more than once."""
    (ticks,) = _tables(spark, tables, "trade_ticks")
    return quality.duplicate_ticks(ticks)


def late_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Prints arriving over two minutes late, per ticker and trade date."""
    (ticks,) = _tables(spark, tables, "trade_ticks")
    return quality.late_ticks(ticks)


def revised_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Vendor bars delivered more than once with different values."""
    (vendor,) = _tables(spark, tables, "vendor_bars")
    return quality.revised_bars(parse_prices(vendor))


def price_feed_status(spark: SparkSession, tables: str) -> DataFrame:
    """Bars per download run and watched ticker, with empty feeds flagged."""
    vendor, instruments = _tables(spark, tables, "vendor_bars", "instruments")
    return quality.price_feed_status(vendor, instruments)


def news_feed_status(spark: SparkSession, tables: str) -> DataFrame:
    """News items per watched ticker and fetch date, with empty feeds flagged."""
    payloads, instruments = _tables(spark, tables, "news_payloads", "instruments")
    return quality.news_feed_status(items_per_payload(payloads), instruments)


def gold_load_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per gold table and ticker: landed keys, those missing from gold, and outdated bars."""
    vendor, items, bars, news = _tables(spark, tables, "vendor_bars", "news_items", "lake_bars", "lake_news")
    return quality.audit_prices(parse_prices(vendor), bars).unionByName(quality.audit_news(items, news))
