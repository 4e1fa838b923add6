"""Declared schemas of every stored table, so no job ever infers types."""

from pyspark.sql import types as T

# Gold prices: one row per (ticker, ts).
GOLD_PRICES = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("ts", T.TimestampType(), False),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])
GOLD_PRICES_KEY = ("ticker", "ts")

# Gold news: one row per (ticker, title).
GOLD_NEWS = T.StructType([
    T.StructField("ticker", T.StringType(), False),
    T.StructField("ts", T.TimestampType()),
    T.StructField("title", T.StringType(), False),
    T.StructField("source", T.StringType()),
])
GOLD_NEWS_KEY = ("ticker", "title")

# Bronze price lines: every value is text as the vendor sent it.
BRONZE_PRICE_COLUMNS = ("batch_id", "ticker", "timestamp", "open", "high", "low", "close", "volume")
PRICE_TEXT_COLUMNS = ("ticker", "timestamp", "open", "high", "low", "close", "volume")

# Bronze news lines: seven text fields.
BRONZE_NEWS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("ticker", "title", "publisher", "link", "publish_time", "type", "ingestion_date")
])

# Silver prices: bronze parsed by column name, one folder per ticker.
SILVER_PRICES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("downloaded_at", T.TimestampType()),
])

# Output of the news signal job.
SIGNALS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("sma_20", T.DoubleType()),
    T.StructField("entry_advice", T.StringType()),
])
