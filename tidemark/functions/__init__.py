"""Column builders shared by every job. Each returns a Spark Column expression,
so it runs inside whole-stage code generation on the executors."""

from tidemark.functions.text import trim_ticker, truncate_title, upper_ascii
from tidemark.functions.time import ISO_DATETIME, parse_iso_timestamp, utc_date, iso_text
from tidemark.functions.numbers import (
    parse_decimal_text,
    parse_whole_number,
    valid_close,
    price_level,
    fixed_micros,
)

__all__ = [
    "trim_ticker", "truncate_title", "upper_ascii",
    "ISO_DATETIME", "parse_iso_timestamp", "utc_date", "iso_text",
    "parse_decimal_text", "parse_whole_number", "valid_close", "price_level", "fixed_micros",
    
    
]
