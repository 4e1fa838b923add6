"""Loads that move data through the lake: vendor feeds to bronze, bronze to
silver, silver and bronze news to gold, and the daily cycle around them.

Each job reads its inputs from ``tables`` (a folder of ``<name>.parquet``) and
writes into ``lake_root``; without one, a fresh folder below the session's
checkpoint folder is used. Results are returned as read back from storage.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F

from tidemark.functions.text import trim_ticker
from tidemark.functions.time import iso_text
from tidemark.operators import ingest
from tidemark.operators.bars import resample_bars
from tidemark.operators.news import refile_tickers
from tidemark.operators.profile import daily_poc, poc_report, point_of_control, volume_profile
from tidemark.operators.trend import label_bars, news_signals, signal_report, signal_summary
from tidemark.session import configure, stage, staged, work_dir
from tidemark.sources import lake, news as news_io, prices as price_io
from tidemark.sources.keyed import path_exists
from tidemark.sources.tables import read_table

log = logging.getLogger(__name__)

# Defaults of the ingest jobs: the instant at which the look-back ends and with
# which ingested news is stamped, and the length of the look-back. A daily run
# passes its own time.
AS_OF = "2026-10-01T00:00:00Z"
LOOKBACK_DAYS = 60


class LakePaths:
    """Folder layout of one lake."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.bronze_prices = f"{self.root}/bronze/prices"
        self.bronze_news = f"{self.root}/bronze/news"
        self.news_quarantine = f"{self.root}/bronze/news_quarantine"
        self.silver_prices = f"{self.root}/silver/prices"
        self.gold_prices, self.gold_news = lake.gold_paths(self.root)
        self.price_rejects = f"{self.root}/gold/prices_rejects"
        self.reports = f"{self.root}/reports"
        self.daily_features = f"{self.root}/features/daily"


def _paths(spark: SparkSession, lake_root: str | None) -> LakePaths:
    return LakePaths(lake_root or work_dir(spark, "lake"))


def _tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    configure(spark)
    return [read_table(spark, tables, n) for n in names]


# ------------------------------------------------------------------ bronze

def land_prices(spark: SparkSession, vendor_bars: DataFrame, instruments: DataFrame,
                paths: LakePaths, as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Write the bronze price lines of a download and return the bronze folder's rows."""
    bronze = ingest.ingest_prices(vendor_bars, instruments, lake.as_of_utc(as_of), days)
    if "downloaded_at" in bronze.columns:
        bronze = bronze.withColumn("downloaded_at",
                                   F.date_format("downloaded_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if not price_io.write_prices_csv(bronze, paths.bronze_prices):
        log.info("empty price batch: bronze prices left as they were")
    return price_io.read_prices_csv(spark, paths.bronze_prices)


def ingest_prices(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                  as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Vendor downloads of price-watched tickers within ``days`` before ``as_of`` to bronze CSV."""
    vendor, instruments = _tables(spark, tables, "vendor_bars", "instruments")
    paths = _paths(spark, lake_root)
    land_prices(spark, vendor.drop("downloaded_at"), instruments, paths, as_of, days)
    if not path_exists(spark, paths.bronze_prices):
        return ingest.ingest_prices(vendor, instruments, lake.as_of_utc(as_of), days).drop("downloaded_at")
    back = price_io.read_prices_csv(spark, paths.bronze_prices)
    return back.select(F.col("batch_id").cast("bigint"), "ticker", "timestamp", "open", "high", "low", "close",
                       "volume")


def _stamp(ingested_at: str) -> Column:
    """The text that marks when news was ingested."""
    return iso_text(F.lit(lake.as_of_utc(ingested_at)))


@contextmanager
def _judged_news(spark: SparkSession, payloads: DataFrame, instruments: DataFrame, paths: LakePaths, stamp: Column) -> Iterator[tuple[DataFrame, int]]:
    """The items of watched payloads, staged, and how many payloads cannot be parsed.

    Every payload is parsed once; the counts are taken while its items are staged.
    What cannot be used goes to the quarantine.
    """
    watched = ingest.filter_universe(payloads, ingest.watched(instruments, "watch_news"))
    counts = Observation("news items")
    whole = F.col("position").isNull()
    judged = ingest.judge_news_items(watched, stamp).observe(
        counts, F.count_if(whole).alias("payloads"), F.count_if(~whole & F.col("reason").isNotNull()).alias("items"))
    with staged(spark, judged, "news-items") as items:
        log.warning("%d news payloads could not be parsed, %d items have no usable content", counts.get["payloads"], counts.get["items"])
        ingest.skipped_news(items).write.mode("overwrite").parquet(paths.news_quarantine)
        yield items, counts.get["payloads"]


def land_news(spark: SparkSession, payloads: DataFrame, instruments: DataFrame, paths: LakePaths,
              ingested_at: str = AS_OF) -> int:
    """Write bronze news lines and the quarantine of skipped items; return the
    number of unparseable payloads."""
    with _judged_news(spark, payloads, instruments, paths, _stamp(ingested_at)) as (items, bad):
        if not news_io.write_news_json(ingest.usable_news(items), paths.bronze_news):
            log.info("empty news batch: bronze news left as they were")
    return bad


def ingest_news(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                ingested_at: str = AS_OF) -> DataFrame:
    """Vendor payloads of news-watched tickers to bronze news JSON lines, stamped with ``ingested_at``."""
    payloads, instruments = _tables(spark, tables, "news_payloads", "instruments")
    paths = _paths(spark, lake_root)
    land_news(spark, payloads, instruments, paths, ingested_at)
    if not path_exists(spark, paths.bronze_news):
        return ingest.ingest_news(payloads, instruments, _stamp(ingested_at))
    return news_io.read_news_json(spark, paths.bronze_news, multiline=False).drop(news_io.CORRUPT)


def explode_news(spark: SparkSession, tables: str) -> DataFrame:
    """One row per element of every vendor news payload, as JSON text."""
    (payloads,) = _tables(spark, tables, "news_payloads")
    return ingest.explode_news(payloads)


def quarantine_news_items(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Vendor news that ingestion skips, with the reason; written beside bronze news."""
    (payloads,) = _tables(spark, tables, "news_payloads")
    paths = _paths(spark, lake_root)
    ingest.quarantine_news_items(payloads).write.mode("overwrite").parquet(paths.news_quarantine)
    return spark.read.parquet(paths.news_quarantine)


# ------------------------------------------------------------------ silver

def refresh_silver_prices(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Bronze prices (the landed vendor bars) parsed by column name into silver."""
    (vendor,) = _tables(spark, tables, "vendor_bars")
    paths = _paths(spark, lake_root)
    price_io.write_silver_prices(price_io.parse_prices(vendor), paths.silver_prices)
    return price_io.read_silver_prices(spark, paths.silver_prices)


def read_silver_prices(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """The silver table written from the landed vendor bars and read back by its
    declared schema, so tickers come back from folder names as the same text."""
    return refresh_silver_prices(spark, tables, lake_root)


def write_silver_prices(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Silver written twice in a row; the second write replaces the first."""
    (vendor,) = _tables(spark, tables, "vendor_bars")
    paths = _paths(spark, lake_root)
    silver = price_io.parse_prices(vendor)
    price_io.write_silver_prices(silver, paths.silver_prices)
    price_io.write_silver_prices(silver, paths.silver_prices)
    return price_io.read_silver_prices(spark, paths.silver_prices)


# -------------------------------------------------------------------- gold

def price_rejects(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Vendor bar lines whose time cannot be parsed; written beside gold prices."""
    (vendor,) = _tables(spark, tables, "vendor_bars")
    paths = _paths(spark, lake_root)
    lake.replace_price_rejects(vendor, paths.price_rejects)
    return spark.read.schema(vendor.schema).parquet(paths.price_rejects).select(vendor.columns)


def load_gold_prices(spark: SparkSession, silver: DataFrame, paths: LakePaths, bronze: DataFrame) -> int:
    """Upsert parsed bars into gold prices; the ``bronze`` lines without a time go to the rejects."""
    touched = lake.upsert_prices(spark, silver, paths.gold_prices)["touched_dates"]
    lake.replace_price_rejects(bronze, paths.price_rejects)
    return touched


def refresh_gold_prices(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Vendor bars parsed and upserted into gold prices seeded with the stored bars."""
    bars, vendor = _tables(spark, tables, "lake_bars", "vendor_bars")
    paths = _paths(spark, lake_root)
    lake.init_lake(spark, paths.root, prices_seed=bars)
    load_gold_prices(spark, price_io.parse_prices(vendor), paths, vendor)
    return lake.read_gold_prices(spark, paths.gold_prices)


def load_gold_news(spark: SparkSession, bronze_news: DataFrame, paths: LakePaths) -> int:
    """Add unseen (ticker, title) pairs of bronze news to gold news; return how many."""
    parsed = ingest.parse_news(bronze_news)
    counts = Observation("news rows")
    parsed = parsed.observe(counts, F.count_if(F.col("ticker").isNull() | F.col("title").isNull()).alias("incomplete"))
    added = lake.insert_unique_news(spark, parsed, paths.gold_news)
    log.warning("%d news rows lack a ticker or a title", counts.get["incomplete"])
    return added


def refresh_gold_news(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Landed news lines inserted into gold news seeded with the stored headlines."""
    news, items = _tables(spark, tables, "lake_news", "news_items")
    paths = _paths(spark, lake_root)
    lake.init_lake(spark, paths.root, news_seed=news)
    load_gold_news(spark, items, paths)
    return lake.read_gold_news(spark, paths.gold_news)


def undo_price_run(spark: SparkSession, tables: str, lake_root: str | None = None, *, run: int | None = None) -> DataFrame:
    """Gold prices refreshed, then one download run taken back out, by default the last but one."""
    bars, vendor = _tables(spark, tables, "lake_bars", "vendor_bars")
    paths = _paths(spark, lake_root)
    refresh_gold_prices(spark, tables, paths.root)
    if run is None:
        newest = vendor.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()
        if not newest:
            return lake.read_gold_prices(spark, paths.gold_prices)
        run = newest[-1]["batch_id"]
    parsed = price_io.parse_prices(vendor)
    others = parsed.where(~F.col("batch_id").eqNullSafe(run)).unionByName(bars, allowMissingColumns=True)
    lake.undo_deliveries(spark, parsed.where(F.col("batch_id") == run), others, paths.gold_prices)
    return lake.read_gold_prices(spark, paths.gold_prices)


def backfill_gold_from_ticks(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Gold prices with bars built from trade prints wherever no bar was stored."""
    bars, ticks = _tables(spark, tables, "lake_bars", "trade_ticks")
    paths = _paths(spark, lake_root)
    lake.init_lake(spark, paths.root, prices_seed=bars)
    added = lake.add_missing_prices(spark, resample_bars(ticks), paths.gold_prices)
    log.info("%d missing bars added to gold prices", added)
    return lake.read_gold_prices(spark, paths.gold_prices)


def rebuild_gold_prices(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                        days: int = LOOKBACK_DAYS) -> DataFrame:
    """Gold prices written anew from all landed downloads, each with the look-back of its own time."""
    vendor, instruments = _tables(spark, tables, "vendor_bars", "instruments")
    paths = _paths(spark, lake_root)
    bars = price_io.parse_prices(ingest.filter_universe(vendor, ingest.watched(instruments, "watch_prices")))
    loaded = F.col("downloaded_at")
    replayed = bars.where((F.col("ts") <= loaded) & (F.col("ts") > loaded - F.make_dt_interval(F.lit(days))))
    with staged(spark, lake.select_winners(replayed), "replayed-prices") as winners:
        lake.write_gold_prices(winners, paths.gold_prices)
    return lake.read_gold_prices(spark, paths.gold_prices)


def rebuild_gold_news(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Gold news written anew from all vendor fetches, each stamped with its own time; the first fetch of a headline holds."""
    payloads, instruments = _tables(spark, tables, "news_payloads", "instruments")
    paths = _paths(spark, lake_root)
    fetched = F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    with _judged_news(spark, payloads, instruments, paths, fetched) as (items, _):
        bronze = ingest.usable_news(items)
        news_io.write_news_json(bronze, paths.bronze_news)
        rows = ingest.drop_incomplete_news(ingest.parse_news(bronze, "ingestion_date"))
        lake.write_gold_news(lake.first_per_headline(rows, "ingestion_date"), paths.gold_news)
    return lake.read_gold_news(spark, paths.gold_news)


def repair_news_tickers(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Gold news refreshed, then refiled under listed symbols; headlines that now coincide merge."""
    (instruments,) = _tables(spark, tables, "instruments")
    paths = _paths(spark, lake_root)
    news = refresh_gold_news(spark, tables, paths.root)
    repaired = lake.first_per_headline(refile_tickers(news, instruments.select("symbol")))
    # Staged before the table it reads is replaced; the staged copy stays, should the write be cut short.
    lake.write_gold_news(stage(spark, repaired, "repaired-news"), paths.gold_news)
    return lake.read_gold_news(spark, paths.gold_news)


def daily_features(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Per ticker and date: close, volume, trend, point of control and news verdicts, written to the lake."""
    bars, news = _tables(spark, tables, "lake_bars", "lake_news")
    return write_daily_features(spark, bars, news, _paths(spark, lake_root).daily_features)


def write_daily_features(spark: SparkSession, bars: DataFrame, news: DataFrame, path: str) -> DataFrame:
    """Replace the features table at ``path`` by the features of these bars and headlines."""
    labelled = stage(spark, label_bars(bars), "judged-bars")
    latest = F.struct("ts", "raw_ticker")
    usable = F.col("close").isNotNull() & ~F.isnan("close")
    trend = labelled.groupBy("ticker", "date").agg(
        F.max_by("close", F.when(usable, latest)).alias("close"), F.max_by("sma_20", latest).alias("sma_20"))
    profile = stage(spark, volume_profile(bars.withColumn("ticker", trim_ticker("ticker"))), "profile")
    volume = profile.groupBy("ticker", "date").agg(F.sum("total_volume_at_level").alias("volume"))
    key = ["ticker", "date"]
    features = (trend.join(volume, key).join(point_of_control(profile), key).join(signal_summary(news, labelled), key, "left")
                .fillna(0, ["headlines", "approve", "reject"])
                .select(*key, "close", "volume", "sma_20", "POC_Price", "total_volume_at_level", "headlines", "approve", "reject"))
    features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def init_lake(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Create both gold tables from the stored history when absent; return their layout."""
    bars, news = _tables(spark, tables, "lake_bars", "lake_news")
    paths = _paths(spark, lake_root)
    layout = lake.init_lake(spark, paths.root, prices_seed=bars, news_seed=news)
    return spark.createDataFrame(layout, lake.LAYOUT_SCHEMA)


def write_clustered_bars(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Stored bars written clustered by ticker, newest first, and read back."""
    (bars,) = _tables(spark, tables, "lake_bars")
    path = f"{_paths(spark, lake_root).root}/clustered/prices"
    lake.write_clustered_bars(bars, path)
    return spark.read.schema(lake.GOLD_PRICES).parquet(path)


def write_clustered_news(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Stored headlines written newest first in disjoint ts ranges, and read back."""
    (news,) = _tables(spark, tables, "lake_news")
    path = f"{_paths(spark, lake_root).root}/clustered/news"
    lake.write_clustered_news(news, path)
    return lake.read_gold_news(spark, path)


# --------------------------------------------------------- end-to-end runs

def downloads_to_gold_prices(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                             as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Vendor downloads through bronze and silver into gold prices in one run."""
    vendor, instruments, bars = _tables(spark, tables, "vendor_bars", "instruments", "lake_bars")
    paths = _paths(spark, lake_root)
    lake.init_lake(spark, paths.root, prices_seed=bars)
    bronze = land_prices(spark, vendor, instruments, paths, as_of, days)
    price_io.write_silver_prices(price_io.parse_prices(bronze), paths.silver_prices)
    load_gold_prices(spark, price_io.read_silver_prices(spark, paths.silver_prices), paths, bronze)
    return lake.read_gold_prices(spark, paths.gold_prices)


def payloads_to_gold_news(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                          ingested_at: str = AS_OF) -> DataFrame:
    """Vendor news payloads through bronze into gold news in one run."""
    payloads, instruments, news = _tables(spark, tables, "news_payloads", "instruments", "lake_news")
    paths = _paths(spark, lake_root)
    lake.init_lake(spark, paths.root, news_seed=news)
    land_news(spark, payloads, instruments, paths, ingested_at)
    if path_exists(spark, paths.bronze_news):
        bronze = news_io.read_news_json(spark, paths.bronze_news, multiline=False).drop(news_io.CORRUPT)
        load_gold_news(spark, bronze, paths)
    return lake.read_gold_news(spark, paths.gold_news)


def _status(spark: SparkSession, paths: LakePaths) -> DataFrame:
    """Row counts of the lake's tables after a run."""
    parts = [
        lake.read_gold_prices(spark, paths.gold_prices).select(F.lit("gold_prices").alias("table_name")),
        lake.read_gold_news(spark, paths.gold_news).select(F.lit("gold_news").alias("table_name")),
        price_io.read_silver_prices(spark, paths.silver_prices).select(F.lit("silver_prices").alias("table_name")),
    ]
    if path_exists(spark, paths.price_rejects):
        parts.append(spark.read.parquet(paths.price_rejects).select(F.lit("price_rejects").alias("table_name")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))


def refresh_lake(spark: SparkSession, tables: str, lake_root: str | None = None) -> DataFrame:
    """Landed bronze prices and news through silver into gold; returns table row counts."""
    vendor, items, bars, news = _tables(spark, tables, "vendor_bars", "news_items", "lake_bars", "lake_news")
    paths = _paths(spark, lake_root)
    lake.init_lake(spark, paths.root, prices_seed=bars, news_seed=news)
    price_io.write_silver_prices(price_io.parse_prices(vendor), paths.silver_prices)
    load_gold_prices(spark, price_io.read_silver_prices(spark, paths.silver_prices), paths, vendor)
    load_gold_news(spark, items, paths)
    return _status(spark, paths)


def daily_cycle(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """One day end to end: ingest prices and news, refresh the lake, then report.

    The POC report is written under ``reports``; the signal report is returned.
    """
    instruments, vendor, payloads, items, bars, news = _tables(
        spark, tables, "instruments", "vendor_bars", "news_payloads", "news_items", "lake_bars", "lake_news")
    paths = _paths(spark, lake_root)
    lake.init_lake(spark, paths.root, prices_seed=bars, news_seed=news)
    bronze_prices = land_prices(spark, vendor, instruments, paths, as_of, days)
    land_news(spark, payloads, instruments, paths, as_of)
    price_io.write_silver_prices(price_io.parse_prices(bronze_prices), paths.silver_prices)
    load_gold_prices(spark, price_io.read_silver_prices(spark, paths.silver_prices), paths, bronze_prices)
    load_gold_news(spark, items, paths)
    if path_exists(spark, paths.bronze_news):
        load_gold_news(spark, news_io.read_news_json(spark, paths.bronze_news, multiline=False)
                       .drop(news_io.CORRUPT), paths)
    gold_bars = lake.read_gold_prices(spark, paths.gold_prices)
    gold_news = lake.read_gold_news(spark, paths.gold_news)
    dated_bars = lake.read_gold_prices(spark, paths.gold_prices, with_load=True)
    poc_report(daily_poc(dated_bars)).write.mode("overwrite").parquet(f"{paths.reports}/poc")
    signal_report(news_signals(gold_news, gold_bars)).write.mode("overwrite").parquet(f"{paths.reports}/signals")
    return spark.read.parquet(f"{paths.reports}/signals")


def downloads_to_signals(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                         as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Load price downloads and news payloads into gold, then judge all gold headlines.

    New and revised bars count in the averages of the bars after them. A second
    run on the same lake returns the same rows.
    """
    bars, news = _tables(spark, tables, "lake_bars", "lake_news")
    root = _paths(spark, lake_root).root
    lake.init_lake(spark, root, prices_seed=bars, news_seed=news)
    gold_bars = downloads_to_gold_prices(spark, tables, root, as_of=as_of, days=days)
    return news_signals(payloads_to_gold_news(spark, tables, root, ingested_at=as_of), gold_bars)


def downloads_to_poc(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                     as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Load price downloads into gold, then find the point of control on gold's five latest dates.

    The report reads only the date folders it needs.
    """
    paths = _paths(spark, lake_root)
    downloads_to_gold_prices(spark, tables, paths.root, as_of=as_of, days=days)
    return daily_poc(lake.read_gold_prices(spark, paths.gold_prices, with_load=True))


def downloads_to_features(spark: SparkSession, tables: str, lake_root: str | None = None, *,
                          as_of: str = AS_OF, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Load price downloads and news payloads into gold, then bring the features table up to date.

    Features are computed from all of gold, since a revised bar also changes the
    averages and verdicts of later days. A second run changes nothing.
    """
    bars, news = _tables(spark, tables, "lake_bars", "lake_news")
    root = _paths(spark, lake_root).root
    lake.init_lake(spark, root, prices_seed=bars, news_seed=news)
    gold_bars = downloads_to_gold_prices(spark, tables, root, as_of=as_of, days=days)
    gold_news = payloads_to_gold_news(spark, tables, root, ingested_at=as_of)
    return write_daily_features(spark, gold_bars, gold_news, LakePaths(root).daily_features)
