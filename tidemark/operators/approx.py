"""Approximate aggregates: bounded-memory sketches that combine before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tidemark.functions import trim_ticker, utc_date


def approx_distinct_titles(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per trimmed ticker and UTC date (HyperLogLog++).

    ``news`` has parsed ``ts``; rows without ticker, title or ts are left out.
    """
    return (news.where(F.col("ticker").isNotNull() & F.col("title").isNotNull() & F.col("ts").isNotNull())
            .select(trim_ticker("ticker").alias("ticker"), utc_date("ts").alias("date"), "title")
            .groupBy("ticker", "date")
            .agg(F.approx_count_distinct("title", rsd).alias("distinct_titles")))


def approx_close_quantiles(bars: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of usable closes per ticker and UTC date."""
    good = bars.where(F.col("close").isNotNull() & ~F.isnan("close"))
    q = F.percentile_approx("close", [0.5, 0.9], accuracy)
    return (good.select("ticker", utc_date("ts").alias("date"), "close")
            .groupBy("ticker", "date").agg(q.alias("_q"))
            .select("ticker", "date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))
