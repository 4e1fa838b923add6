"""Bronze price files (CSV) and the silver price table (Parquet by ticker)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tidemark.functions import parse_decimal_text, parse_iso_timestamp, parse_whole_number
from tidemark.schemas import SILVER_PRICES

# CSV options that keep text exactly as written: no trimming, null written as an
# unquoted empty field and the empty string as a quoted one ("").
_CSV_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "escape": '"',
}
# On read, a quoted empty field is first marked with this character, which no
# vendor text holds, and then restored to the empty string; an unquoted empty
# field stays null.
_QUOTED_EMPTY = "\u0000"


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed price CSV files with a header, every value as text.

    No types are inferred (that would cost a pass and turn '0700' into 700);
    columns are bound by the header names of the files, which must share one
    header. Callers cast by name.
    """
    raw = (spark.read.options(**_CSV_TEXT).option("inferSchema", "false")
           .option("emptyValue", _QUOTED_EMPTY).csv(path))
    return raw.select(*[F.when(F.col(c) == _QUOTED_EMPTY, F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in raw.columns])


def read_price_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed price CSV with ``batch_id`` as bigint and ``downloaded_at`` as an
    instant (when present); every vendor field stays text."""
    raw = read_prices_csv(spark, path)
    cols = []
    for c in raw.columns:
        if c == "batch_id":
            cols.append(F.col(c).try_cast("bigint").alias(c))
        elif c == "downloaded_at":
            cols.append(parse_iso_timestamp(c).alias(c))
        else:
            cols.append(F.col(c))
    return raw.select(*cols)


def write_prices_csv(df: DataFrame, path: str) -> bool:
    """Replace the bronze price folder with ``df`` as CSV with a header.

    An empty batch leaves the previous files in place and returns False.
    Values are written untrimmed; null and the empty string stay distinct.
    """
    if df.isEmpty():
        return False
    df.write.mode("overwrite").options(**_CSV_TEXT).option("emptyValue", '""').csv(path)
    return True


def parse_prices(bronze: DataFrame) -> DataFrame:
    """Bronze text to typed silver rows, by column name; no row is removed.

    ts is the ISO-8601 bar time (null when unparseable); prices are decimal text
    as doubles (null for empty, 'nan' or junk); volume is whole-number text
    ('1200' or '1200.0'). ticker, batch_id and downloaded_at pass through.
    """
    cols = bronze.columns
    batch = F.col("batch_id").cast("bigint") if "batch_id" in cols else F.lit(None).cast("bigint")
    loaded = (F.col("downloaded_at").cast("timestamp") if "downloaded_at" in cols
              else F.lit(None).cast("timestamp"))
    return bronze.select(
        F.col("ticker"),
        parse_iso_timestamp("timestamp").alias("ts"),
        parse_decimal_text("open").alias("open"),
        parse_decimal_text("high").alias("high"),
        parse_decimal_text("low").alias("low"),
        parse_decimal_text("close").alias("close"),
        parse_whole_number("volume").alias("volume"),
        batch.alias("batch_id"),
        loaded.alias("downloaded_at"),
    )


def write_silver_prices(df: DataFrame, path: str) -> None:
    """Replace the whole silver table, one folder per ticker.

    The overwrite is static whatever the session says, so no earlier ticker
    folder survives. Rows are range-partitioned by (ticker, ts) before the
    write: each ticker folder gets few files, and a very busy ticker is
    written by several tasks rather than one.
    """
    (df.select(*[f.name for f in SILVER_PRICES.fields])
       .repartitionByRange("ticker", "ts")
       .write.mode("overwrite").option("partitionOverwriteMode", "static")
       .partitionBy("ticker").parquet(path))


def read_silver_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read the silver table with its declared schema.

    Declaring the schema keeps the ticker recovered from folder names as text,
    so '00731.XH' and '0700' are never read as numbers.
    """
    return (spark.read.schema(SILVER_PRICES).parquet(path)
            .select(*[f.name for f in SILVER_PRICES.fields]))
