"""Event-time and calendar expressions.

Activity timestamps are ISO-8601 text such as ``2024-02-19T20:40:51Z``, sometimes with a zone
offset (``+05:30``) or fractional seconds, and sometimes null, empty or not a real date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 instant: date, 'T', time, optional fraction, then 'Z' or a +hh:mm / -hh:mm offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

# A date at the start of a text value, as written.
LEADING_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(created_at: str | Column) -> Column:
    """The instant in ``created_at`` as a ``TIMESTAMP``; null unless it is a valid ISO-8601 instant.

    Streaming watermarks and windows need this type; windows of whole hours or days are
    aligned to UTC.
    """
    c = _col(created_at)
    return F.when(c.rlike(ISO_INSTANT_PATTERN), c.try_cast("timestamp"))


def utc_wall_time(instant: str | Column) -> Column:
    """A ``TIMESTAMP`` instant as UTC wall time (``TIMESTAMP_NTZ``), whatever the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), _col(instant).cast("timestamp_ntz"))


def event_time_utc(created_at: str | Column) -> Column:
    """The instant in ``created_at`` as a UTC ``TIMESTAMP_NTZ``; null unless it is a valid instant.

    The text is cast to an instant (so the offset is honoured) and then expressed as UTC wall
    time, independent of the session time zone. Impossible dates such as Feb 30 give null.
    """
    return utc_wall_time(event_instant(created_at))


def date_as_written(text: str | Column) -> Column:
    """The ``yyyy-MM-dd`` that begins ``text``, as a DATE; null when there is no valid date there.

    Time of day and zone offset are ignored, so the date never moves between days.
    """
    c = _col(text)
    return F.when(c.rlike(LEADING_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


def calendar_columns(date: Column, day_column: str = "dayofmonth") -> dict[str, Column]:
    """``year``, ``month`` and the day-of-month column derived from a DATE expression."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        day_column: F.dayofmonth(date),
    }


def hour_start(ts: str | Column) -> Column:
    """Start of the hour holding a ``TIMESTAMP_NTZ`` value, as ``TIMESTAMP_NTZ``.

    Built from the wall-clock fields, so it does not depend on the session time zone.
    """
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))
