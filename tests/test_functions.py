"""Column builders on small hand-made rows, odd values included."""

from pyspark.sql import functions as F

from instants import utc
from tidemark.functions import (
     fixed_micros, iso_text, parse_decimal_text, parse_iso_timestamp,
    parse_whole_number, price_level, trim_ticker, truncate_title,
    upper_ascii, utc_date,
)


def col_values(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_iso_timestamps_with_offsets_and_junk(spark):
    got = col_values(spark, ["2024-01-02 09:30:00-05:00", "2024-01-02T14:30:00Z", "2024-01-02T14:30:00",
                             "2024-01-02T14:30:00.250000", "junk", "", None, "n/a", "2024-01-02",
                             "2024-01-02T14:30:00+00:00"], parse_iso_timestamp)
    want = [utc(2024, 1, 2, 14, 30), utc(2024, 1, 2, 14, 30), utc(2024, 1, 2, 14, 30),
            utc(2024, 1, 2, 14, 30, 0, 250000), None, None, None, None, None, utc(2024, 1, 2, 14, 30)]
    assert [None if g is None else g.replace(tzinfo=dt_utc()) for g in got] == want


def dt_utc():
    import datetime as dt
    return dt.timezone.utc


def test_utc_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(utc(2024, 1, 2, 1, 0),), (utc(2024, 1, 1, 23, 59, 59),)], "ts timestamp")
        got = [r[0].isoformat() for r in df.select(utc_date("ts")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2024-01-02", "2024-01-01"]


def test_decimal_text(spark):
    got = col_values(spark, ["101.23", "101.23000000000013", "", "nan", "NaN", "Infinity", None, "1e3",
                             " 12", "12a"], parse_decimal_text)
    assert got == [101.23, 101.23000000000013, None, None, None, None, None, 1000.0, None, None]


def test_whole_number_text(spark):
    got = col_values(spark, ["1200", "1200.0", "1200.00", "12.5", "", None, "abc", "-3"], parse_whole_number)
    assert got == [1200, 1200, 1200, None, None, None, None, -3]


def test_price_level_is_half_up_on_shortest_text(spark):
    got = col_values(spark, [10.25, 10.04, 10.05, 10.14, float("nan"), None], price_level, "v double")
    assert got == [10.3, 10.0, 10.1, 10.1, None, None]


def test_fixed_micros(spark):
    got = col_values(spark, [10.1, 101.23000000000013, float("nan"), None], fixed_micros, "v double")
    assert got == [10_100_000, 101_230_000, None, None]


def test_truncate_title_counts_code_points(spark):
    long = "Zürich – “quoted” " + "x" * 40
    got = col_values(spark, ["short", "y" * 50, "y" * 51, long, None], truncate_title)
    assert got == ["short", "y" * 50, "y" * 47 + "...", long[:47] + "...", None]


def test_ticker_text_helpers(spark):
    assert col_values(spark, [" KZQ ", "\tKZQ", "kzq"], trim_ticker) == ["KZQ", "\tKZQ", "kzq"]
    assert col_values(spark, ["kzq.xm", "zürich"], upper_ascii) == ["KZQ.XM", "ZüRICH"]


def test_iso_text(spark):
    df = spark.createDataFrame([(utc(2026, 10, 1),)], "ts timestamp")
    assert df.select(iso_text("ts")).first()[0] == "2026-10-01T00:00:00"


def _content(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    return df.select(F.try_parse_json("v").alias("c"))
