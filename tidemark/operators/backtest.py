"""What a headline's advice would have earned, judged without looking ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemark.functions import trim_ticker, utc_date
from tidemark.operators.trend import DEFAULT_PRECEDING, label_bars

BAR_MINUTES = 2


def nearest_bars(heads: DataFrame, bars: DataFrame, name: str, *, after: bool) -> DataFrame:
    """``heads`` with ``name``: each row's last bar at or before its time, or the first at or after it.

    ``heads`` has ``ticker`` and ``at``; ``bars`` has ``ticker``, ``at``,
    ``raw_ticker`` (which orders bars of one instant) and the struct ``bar``.
    Rows without such a bar are left out.

    Both sides are interleaved per (ticker, UTC day), so no window holds a whole
    ticker. A row whose own day has no such bar takes that of the nearest day
    that has bars, found over one summary row per day.
    """
    way = F.desc if after else F.asc
    bars = bars.select("ticker", utc_date("at").alias("day"), "at", "raw_ticker", "bar")
    kind = bars.schema["bar"].dataType
    row = F.struct(*heads.columns)
    asked = heads.select("ticker", utc_date("at").alias("day"), "at", row.alias("head"))
    no_head = F.lit(None).cast(asked.schema["head"].dataType)
    no_bar = F.lit(None).cast(kind)

    in_day = (Window.partitionBy("ticker", "day").orderBy(way("at"), "is_head", way("raw_ticker"))
              .rowsBetween(Window.unboundedPreceding, 0))
    found = (bars.withColumns({"head": no_head, "is_head": F.lit(0)})
             .unionByName(asked.withColumns({"raw_ticker": F.lit(None).cast("string"), "bar": no_bar, "is_head": F.lit(1)}))
             .withColumn("bar", F.last("bar", ignorenulls=True).over(in_day)).where("is_head = 1"))

    # Days with rows sort before bars of the same day, so they see bars of other days only.
    best = F.min_by if after else F.max_by
    days = (bars.groupBy("ticker", "day").agg(best("bar", F.struct("at", "raw_ticker")).alias("carried")).withColumn("is_bar", F.lit(1))
            .unionByName(asked.select("ticker", "day").distinct().withColumns({"carried": no_bar, "is_bar": F.lit(0)})))
    by_day = Window.partitionBy("ticker").orderBy(way("day"), "is_bar").rowsBetween(Window.unboundedPreceding, 0)
    carried = (days.withColumn("carried", F.last("carried", ignorenulls=True).over(by_day))
               .where("is_bar = 0").select("ticker", "day", "carried"))
    return (found.join(carried, ["ticker", "day"], "left")
            .select("head.*", F.coalesce("bar", "carried").alias(name)).where(F.col(name).isNotNull()))


def _usable(price: str) -> Column:
    """Finite and above zero."""
    return (F.col(price) > 0) & (F.col(price) < float("inf"))


def signal_backtest(news: DataFrame, bars: DataFrame, preceding: int = DEFAULT_PRECEDING) -> DataFrame:
    """Each headline's advice at publication, and the move from then to the day's close.

    The advice is the verdict of the last bar that had ended by the headline's
    time. The entry is the open of the first bar starting then or later, the exit
    the last close of the entry's UTC date; both prices must be finite and above
    zero. Headlines without a time, or without one of these bars, are left out.
    """
    heads = news.where("ts is not null").select(
        trim_ticker("ticker").alias("ticker"), F.col("ts").alias("at"), F.col("ticker").alias("stored_ticker"), "title")
    judged = (label_bars(bars, preceding)
              .select("ticker", (F.col("ts") + F.make_dt_interval(mins=F.lit(BAR_MINUTES))).alias("at"), "raw_ticker",
                      F.struct("entry_advice").alias("bar")))
    prices = bars.select(trim_ticker("ticker").alias("ticker"), F.col("ts").alias("at"), F.col("ticker").alias("raw_ticker"), "open", "close")
    entries = prices.where(_usable("open")).withColumn("bar", F.struct("at", "raw_ticker", "open"))
    exits = (prices.where(_usable("close")).groupBy("ticker", utc_date("at").alias("day"))
             .agg(F.max(F.struct("at", "raw_ticker", "close")).alias("exit")))

    placed = nearest_bars(nearest_bars(heads, judged, "advice", after=False), entries, "entry", after=True)
    order = [F.struct(f"{side}.at", f"{side}.raw_ticker") for side in ("exit", "entry")]
    return (placed.withColumn("day", utc_date("entry.at")).join(exits, ["ticker", "day"]).where(order[0] >= order[1])
            .select(F.col("stored_ticker").alias("ticker"), "title", F.col("at").alias("ts"), "advice.entry_advice",
                    F.col("entry.at").alias("entry_ts"), F.col("entry.open").alias("entry_price"),
                    F.col("exit.at").alias("exit_ts"), F.col("exit.close").alias("exit_price"),
                    (F.col("exit.close") / F.col("entry.open") - 1).alias("return_rate")))
