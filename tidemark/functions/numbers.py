"""Numeric parsing and price arithmetic."""

from pyspark.sql import Column, functions as F

from tidemark.functions._col import as_col

# Plain decimal text, optionally signed, optionally with an exponent.
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# A whole number, optionally written with a zero fraction ('1200' or '1200.0').
WHOLE_TEXT = r"^[+-]?\d+(\.0*)?$"


def parse_decimal_text(text) -> Column:
    """Decimal text as a double; empty, 'nan', 'inf' or other text gives null."""
    c = as_col(text)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def parse_whole_number(text) -> Column:
    """Whole-number text as a bigint; '1200.0' gives 1200, '12.5' gives null."""
    c = as_col(text)
    return F.when(c.rlike(WHOLE_TEXT), F.regexp_extract(c, r"^([+-]?\d+)", 1).try_cast("bigint"))


def valid_close(close) -> Column:
    """A price that is usable in arithmetic: NaN becomes null."""
    c = as_col(close)
    return F.when(~F.isnan(c), c)


def price_level(close, decimals: int = 1) -> Column:
    """The price level of a close: rounded half-up on its shortest decimal text.

    10.25 gives 10.3 and 10.04 gives 10.0; a null or NaN close has no level.
    """
    return F.round(valid_close(close), decimals)


def fixed_micros(close) -> Column:
    """A close taken to six decimals, as an exact count of millionths (bigint).

    Sums and comparisons of these are exact, so a flat price never looks
    above its own average because of binary rounding.
    """
    dec = valid_close(close).try_cast("decimal(18,6)")
    return (dec * F.lit(1_000_000)).cast("bigint")
