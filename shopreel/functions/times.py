"""Event-time parsing and calendar parts.

Valid event-time text is ``YYYY-MM-DD`` + ``T`` or a space + ``HH:MM:SS`` with an optional
fraction, then optionally ``Z`` or ``±HH:MM``; no zone means UTC. Everything else (a bare
``19:30``, ``N/A``, an impossible date, empty text, NULL) is unparsable and yields NULL.
"""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an acceptable event time; the cast below then rejects impossible dates.
EVENT_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: str | Column) -> Column:
    """Parse event-time text to a UTC timestamp; NULL when the text is unparsable.

    The shape check runs first because Spark's cast would accept a bare clock time and
    attach today's date to it. The session time zone must be UTC.
    """
    t = col_of(text)
    return F.when(t.rlike(EVENT_TIME_SHAPE), t.try_cast("timestamp"))


def date_key(ts: str | Column) -> Column:
    """yyyyMMdd of a timestamp as an int (UTC)."""
    return F.date_format(col_of(ts), "yyyyMMdd").cast("int")


def delay_seconds(arrival: str | Column, event: str | Column) -> Column:
    """Whole seconds from event to arrival, truncated toward zero."""
    micros = F.unix_micros(col_of(arrival)) - F.unix_micros(col_of(event))
    return (micros / F.lit(1_000_000)).cast("long")


def delay_micros(arrival: str | Column, event: str | Column) -> Column:
    return F.unix_micros(col_of(arrival)) - F.unix_micros(col_of(event))


HOUR_MICROS = 3_600_000_000


def as_timestamp(value: str) -> Column:
    """A literal UTC timestamp from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp")


def as_date(value: str) -> Column:
    return F.lit(value).cast("date")
