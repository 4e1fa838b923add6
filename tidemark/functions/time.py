"""Time parsing and calendar helpers."""

from pyspark.sql import Column, functions as F

from tidemark.functions._col import as_col

# ISO-8601 date-time: date, space or 'T', time to the second, optional fraction,
# optional 'Z' or +-HH:MM offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"
_MICROS_PER_DAY = 86_400_000_000


def parse_iso_timestamp(text) -> Column:
    """Parse ISO-8601 text to an instant; text without an offset is UTC.

    Anything else (empty, 'n/a', a bare date, junk) gives null, never an error,
    whatever the session's ANSI setting or time zone.
    """
    c = as_col(text)
    zoned = F.when(c.rlike(_HAS_ZONE), c).otherwise(F.concat(c, F.lit("Z")))
    return F.when(c.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    micros = F.unix_micros(as_col(ts))
    days = ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def iso_text(ts) -> Column:
    """An instant as naive ISO-8601 text in UTC (``2026-10-01T00:00:00``)."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), as_col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")
