"""Timestamp parsing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``yyyy-MM-dd HH:mm:ss`` with every field present.
ISO_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fields(s: Column) -> list[Column]:
    """Year, month, day, hour, minute, second of text already known to match
    ``ISO_SECONDS``, taken by position (one pattern check per value)."""
    return [F.substring(s, start, length).cast("int")
            for start, length in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]


def parse_iso_ntz(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp without zone; NULL if not a real time."""
    s = _col(c)
    f = _fields(s)
    return F.when(s.rlike(ISO_SECONDS), F.try_make_timestamp_ntz(*f))


def parse_iso_hour_ntz(c: str | Column) -> Column:
    """The hour (minutes and seconds zeroed) of ``yyyy-MM-dd HH:mm:ss`` text, as a
    timestamp without zone; NULL if the text is not a real time."""
    s = _col(c)
    f = _fields(s)
    whole = F.try_make_timestamp_ntz(*f)
    hour = F.try_make_timestamp_ntz(f[0], f[1], f[2], f[3], F.lit(0), F.lit(0))
    return F.when(s.rlike(ISO_SECONDS) & whole.isNotNull(), hour)


def parse_iso_utc(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session
    time zone; NULL if not a real time. Useful as event time for watermarks."""
    s = _col(c)
    f = _fields(s)
    return F.when(s.rlike(ISO_SECONDS), F.try_make_timestamp(*f, F.lit("UTC")))

