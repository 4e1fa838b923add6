"""Operators over price bars: building, rolling up, trimming and inspecting them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions import utc_date

_MICROS_PER_MINUTE = 60_000_000
BAR_COLUMNS = ("ticker", "ts", "open", "high", "low", "close", "volume")
# What makes a trade print: a print delivered again repeats all of these and
# differs at most in its arrival time.
PRINT_IDENTITY = ("tick_id", "ticker", "ts", "price", "qty", "venue", "conditions")


def print_identity(ticks: DataFrame) -> list[str]:
    """The identity columns a tick table carries."""
    return [c for c in PRINT_IDENTITY if c in ticks.columns]


def bucket_start(ts, minutes: int = 2):
    """Start of the half-open, epoch-aligned bucket of ``minutes`` holding ``ts``."""
    micros = F.unix_micros(ts if not isinstance(ts, str) else F.col(ts))
    width = F.lit(minutes * _MICROS_PER_MINUTE)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def resample_bars(ticks: DataFrame, minutes: int = 2) -> DataFrame:
    """Open, high, low, close and volume per ticker and ``minutes`` bucket of trade prints.

    Rows equal in every column but the arrival time are one print delivered
    more than once, so a print counts once however often it arrived, and late
    prints land in the bucket of their trade time. Prints without a price are
    ignored; a bucket without prints has no bar. Open and close are the first
    and last print by ``(ts, tick_id)``, then by price.

    One shuffle: prints are hash-partitioned by (ticker, bucket), which serves
    both the per-print de-duplication and the per-bucket aggregate. A bucket
    spans two minutes, so even the busiest ticker spreads over many tasks.
    """
    identity = print_identity(ticks)
    prints = (ticks.where(F.col("price").isNotNull())
              .select(bucket_start(F.col("ts"), minutes).alias("bucket"), *identity)
              .repartition("ticker", "bucket")
              .dropDuplicates(["bucket", *identity]))
    order = F.struct("ts", "tick_id", "price")
    return (prints.groupBy("ticker", "bucket")
            .agg(F.min_by("price", order).alias("open"),
                 F.max("price").alias("high"),
                 F.min("price").alias("low"),
                 F.max_by("price", order).alias("close"),
                 F.sum("qty").alias("volume"))
            .withColumnRenamed("bucket", "ts")
            .select(*BAR_COLUMNS))


def rollup_bars(bars: DataFrame) -> DataFrame:
    """One daily bar per ticker and UTC date.

    open is the open of the earliest bar that has one, close the close of the
    latest bar with a usable (non-null, non-NaN) close; high, low and volume
    skip nulls; ``bars`` counts every stored bar of the day.
    """
    good_close = F.col("close").isNotNull() & ~F.isnan("close")
    return (bars.select("ticker", utc_date("ts").alias("date"), "ts", "open", "high", "low", "close", "volume")
            .groupBy("ticker", "date")
            .agg(F.min_by("open", F.when(F.col("open").isNotNull(), F.col("ts"))).alias("open"),
                 F.max("high").alias("high"),
                 F.min("low").alias("low"),
                 F.max_by("close", F.when(good_close, F.col("ts"))).alias("close"),
                 F.sum("volume").alias("volume"),
                 F.count(F.lit(1)).alias("bars")))


def bar_gaps(bars: DataFrame, minutes: int = 2) -> DataFrame:
    """Per ticker and UTC date: first and last bar, bar count, and the empty slots between."""
    slot = F.lit(minutes * _MICROS_PER_MINUTE)
    return (bars.select("ticker", utc_date("ts").alias("date"), "ts")
            .groupBy("ticker", "date")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("bars"))
            .withColumn("missing",
                        ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / slot).cast("bigint")
                        + 1 - F.col("bars")))


def trailing_period(bars: DataFrame, as_of: dt.datetime, days: int = 60) -> DataFrame:
    """Bars with ``as_of - days < ts <= as_of`` (days of 24 hours).

    Both bounds are literals, so the filter reaches the Parquet scan.
    """
    start = as_of - dt.timedelta(days=days)
    return bars.where((F.col("ts") > F.lit(start)) & (F.col("ts") <= F.lit(as_of)))


def latest_bars(bars: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` bars of every ticker, with ``rn`` = 1 for the newest.

    Filtering on the row number lets Spark cut each task's rows to ``n`` per
    ticker before the shuffle, so a busy ticker costs no more than a quiet one.
    """
    w = Window.partitionBy("ticker").orderBy(F.desc("ts"))
    return (bars.withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") <= n))


def trading_dates(bars: DataFrame) -> DataFrame:
    """The distinct UTC dates on which any ticker has a bar.

    Bars read from the gold table carry their ``date`` partition column, which
    is used directly; otherwise the date is derived from ``ts``.
    """
    date = F.col("date") if "date" in bars.columns else utc_date("ts")
    return bars.select(date.alias("date")).distinct()


def latest_dates(bars: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest dates present in the data (all, if fewer)."""
    return trading_dates(bars).orderBy(F.desc("date")).limit(n)


def restrict_to_dates(bars: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Bars whose UTC date is one of ``dates``.

    ``dates`` is a short, bounded list. It is turned into a ``ts`` range, which the
    Parquet scan can use to skip row groups, and an exact ``isin`` on the date.
    """
    if not dates:
        return bars.where(F.lit(False))
    if "date" in bars.columns:
        # A partition column: only the chosen date folders are listed and read.
        return bars.where(F.col("date").isin(list(dates)))
    lo = dt.datetime.combine(min(dates), dt.time(0), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(max(dates) + dt.timedelta(days=1), dt.time(0), tzinfo=dt.timezone.utc)
    return (bars.where((F.col("ts") >= F.lit(lo)) & (F.col("ts") < F.lit(hi)))
            .where(utc_date("ts").isin(list(dates))))


def collect_latest_dates(bars: DataFrame, n: int = 5) -> list[dt.date]:
    """Fetch the ``n`` newest dates to the driver; at most ``n`` values travel."""
    return [r["date"] for r in latest_dates(bars, n).collect()]
