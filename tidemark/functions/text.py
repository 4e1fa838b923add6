"""Text helpers."""

from pyspark.sql import Column, functions as F

from tidemark.functions._col import as_col

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_ticker(c) -> Column:
    """Strip outer spaces (only spaces; tabs and newlines stay)."""
    return F.trim(as_col(c))


def upper_ascii(c) -> Column:
    """Upper-case ASCII letters only; other characters are left as they are."""
    return F.translate(as_col(c), _LOWER, _UPPER)


def truncate_title(c, width: int = 50) -> Column:
    """Text longer than ``width`` characters becomes its first ``width - 3`` and '...'."""
    col = as_col(c)
    return F.when(F.char_length(col) > width,
                  F.concat(F.substring(col, 1, width - 3), F.lit("..."))).otherwise(col)
