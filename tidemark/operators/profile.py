"""Volume profiles and the point of control (POC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tidemark.functions import price_level, utc_date
from tidemark.operators.bars import collect_latest_dates, restrict_to_dates


def volume_profile(bars: DataFrame, decimals: int = 1) -> DataFrame:
    """Volume per ticker, UTC date and price level; a bar's whole volume goes to its close.

    The level is the close rounded half-up to ``decimals`` (null for a null or
    NaN close). ``total_volume_at_level`` sums non-null volumes (null if none).
    A partial aggregate runs before the shuffle, so only one row per level and
    task crosses the network.
    """
    return (bars.select("ticker", utc_date("ts").alias("date"),
                        price_level("close", decimals).alias("price_level"), "volume")
            .groupBy("ticker", "date", "price_level")
            .agg(F.sum("volume").alias("total_volume_at_level")))


def _rank_key(level: str, total: str):
    # Greatest total first, then the lowest level; null totals and null levels last.
    return F.struct(F.col(total).isNull(), -F.col(total), F.col(level).isNull(), F.col(level))


def point_of_control(profile: DataFrame) -> DataFrame:
    """The level with the most volume per ticker and date, as ``POC_Price``.

    Ties go to the lowest level. Computed as an aggregate (``min_by`` on a rank
    key) rather than a window, so it combines partially before its shuffle and
    needs no sort.
    """
    best = F.min_by(F.struct(F.col("price_level").alias("POC_Price"), "total_volume_at_level"),
                    _rank_key("price_level", "total_volume_at_level"))
    return (profile.groupBy("ticker", "date").agg(best.alias("_best"))
            .select("date", "ticker", "_best.POC_Price", "_best.total_volume_at_level"))


def daily_poc(bars: DataFrame, days: int = 5, decimals: int = 1) -> DataFrame:
    """The POC per ticker on each of the ``days`` newest dates across all tickers.

    The dates come from the data, not the clock; a ticker without bars on a
    chosen date has no row for it. The date list is bounded by ``days`` and is
    applied as a scan filter, so only those dates' bars are read and binned.
    """
    dates = collect_latest_dates(bars, days)
    return point_of_control(volume_profile(restrict_to_dates(bars, dates), decimals))


def poc_report(poc: DataFrame, n: int = 25) -> DataFrame:
    """The first ``n`` POC rows by ticker ascending, then date descending."""
    return poc.orderBy(F.asc("ticker"), F.desc("date")).limit(n)


def poc_tie_days(profile: DataFrame) -> DataFrame:
    """Ticker-days where two or more non-null levels share the greatest non-null total."""
    ranked = profile.where(F.col("price_level").isNotNull() & F.col("total_volume_at_level").isNotNull())
    per_day = ranked.groupBy("ticker", "date").agg(F.max("total_volume_at_level").alias("top"))
    # Count the levels at the top total and take the lowest of them.
    at_top = (ranked.join(per_day, ["ticker", "date"])
              .where(F.col("total_volume_at_level") == F.col("top")))
    return (at_top.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("tied_levels"),
                 F.min("price_level").alias("POC_Price"),
                 F.max("top").alias("total_volume_at_level"))
            .where(F.col("tied_levels") >= 2)
            .select("ticker", "date", "tied_levels", "POC_Price", "total_volume_at_level"))


def value_area(profile: DataFrame, share: float = 0.7) -> DataFrame:
    """The price range around the POC that holds ``share`` of the day's volume.

    Starting at the POC, the area grows one level at a time to the neighbouring
    level (next level with bars) above or below that holds more volume, the
    upper one on a tie, until it holds at least ``share`` of the day's volume.
    Null levels are left out and a null total counts as 0.

    That greedy walk is a merge of the two sides, and a merge by larger head is
    the same as ordering each side's levels by the running minimum of volume
    outward from the POC. So the walk becomes two windows per (ticker, date),
    whose size is the number of levels a day trades at, however many bars it has.

    Columns: ticker, date, POC_Price, value_area_low, value_area_high,
    value_area_volume, total_volume.
    """
    levels = (profile.where(F.col("price_level").isNotNull())
              .select("ticker", "date", "price_level",
                      F.coalesce("total_volume_at_level", F.lit(0).cast("bigint")).alias("v")))
    best = F.min_by(F.struct("price_level", "v"), _rank_key("price_level", "v"))
    days = (levels.groupBy("ticker", "date")
            .agg(best.alias("_poc"), F.sum("v").alias("total_volume"))
            .select("ticker", "date", F.col("_poc.price_level").alias("POC_Price"),
                    F.col("_poc.v").alias("poc_volume"), "total_volume"))
    x = levels.join(days, ["ticker", "date"])
    side = F.when(F.col("price_level") > F.col("POC_Price"), 1).otherwise(-1)
    others = (x.where(F.col("price_level") != F.col("POC_Price"))
              .withColumn("_side", side)
              .withColumn("_dist", F.abs(F.col("price_level") - F.col("POC_Price"))))
    outward = (Window.partitionBy("ticker", "date", "_side").orderBy("_dist")
               .rowsBetween(Window.unboundedPreceding, 0))
    walk = Window.partitionBy("ticker", "date").orderBy(F.desc("_prio"), F.desc("_side"), "_dist")
    before = F.coalesce(F.sum("v").over(walk.rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0).cast("bigint"))
    taken = (others.withColumn("_prio", F.min("v").over(outward))
             .withColumn("_before", before)
             .where(F.col("poc_volume") + F.col("_before") < F.lit(share) * F.col("total_volume")))
    grown = (taken.groupBy("ticker", "date")
             .agg(F.min("price_level").alias("_low"), F.max("price_level").alias("_high"),
                  F.sum("v").alias("_added")))
    zero = F.lit(0).cast("bigint")
    return (days.join(grown, ["ticker", "date"], "left")
            .select("ticker", "date", "POC_Price",
                    F.least(F.col("POC_Price"), F.coalesce("_low", "POC_Price")).alias("value_area_low"),
                    F.greatest(F.col("POC_Price"), F.coalesce("_high", "POC_Price")).alias("value_area_high"),
                    (F.col("poc_volume") + F.coalesce("_added", zero)).alias("value_area_volume"),
                    "total_volume"))


def poc_retests(bars: DataFrame) -> DataFrame:
    """When the price first came back to each day's point of control.

    A bar tests a level when its low and high, as price levels, enclose it on a
    later UTC date. ``retest_ts`` is the first such bar's time, null while the
    level is untested; ``trading_days`` counts the ticker's dates up to then, or
    up to its last one. Each bar is only compared with its ticker's own levels,
    at most one per date, and the next test comes from one pass over the dates of
    each level.
    """
    dated = bars.withColumn("date", utc_date("ts"))
    ticker_days = Window.partitionBy("ticker")
    poc = (point_of_control(volume_profile(bars)).select("ticker", "date", "POC_Price")
           .withColumn("day", F.row_number().over(ticker_days.orderBy("date")))
           .withColumn("last_day", F.count(F.lit(1)).over(ticker_days)))
    levels = poc.groupBy("ticker").agg(F.collect_set("POC_Price").alias("levels"))
    finite = [~F.abs(c).isin(float("inf"), float("nan")) for c in ("low", "high")]
    tests = (dated.where(finite[0] & finite[1])
             .select("ticker", "date", "ts", price_level("low").alias("low"), price_level("high").alias("high"))
             .join(levels, "ticker")
             .select("ticker", "date", "ts", F.explode(F.filter("levels", lambda x: (x >= F.col("low")) & (x <= F.col("high")))).alias("POC_Price"))
             .groupBy("ticker", "POC_Price", "date").agg(F.min("ts").alias("tested")))
    # Newest first, the last test seen is the next one in time.
    later = Window.partitionBy("ticker", "POC_Price").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, -1)
    found = (poc.where("POC_Price is not null").select("ticker", "POC_Price", "date", "day", "last_day")
             .join(tests, ["ticker", "POC_Price", "date"], "full")
             .withColumn("retest_ts", F.last("tested", ignorenulls=True).over(later)).where("day is not null"))
    reached = poc.select("ticker", F.col("date").alias("_date"), F.col("day").alias("_day"))
    return (found.withColumn("_date", utc_date("retest_ts")).join(reached, ["ticker", "_date"], "left")
            .select("ticker", "date", "POC_Price", "retest_ts", (F.coalesce("_day", "last_day") - F.col("day")).cast("bigint").alias("trading_days")))
