"""Building UTC instants for hand-made test rows."""

import datetime as dt


def utc(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=dt.timezone.utc)
