"""Date and time column functions for listing timestamps and run dates.

All of them are plain Catalyst expressions, so they stay inside whole-stage codegen. None depends
on the session time zone: instants are reduced through epoch arithmetic, and zone-less listing
text is read as UTC explicitly.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_ZONE_SUFFIX = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_timestamp_text(c: Column | str) -> Column:
    """Turn every upper-case ``T`` into a space and drop every upper-case ``Z``."""
    return F.translate(_col(c), "TZ", " ")


def listing_date(c: Column | str) -> Column:
    """Calendar date of a listing: the cleaned text before its first space, as a DATE.

    The text is cut, not converted, so ``2024-03-05T23:30:00-05:00`` stays on 2024-03-05.
    Anything that is not a valid ``yyyy-mm-dd`` date gives NULL.
    """
    head = F.substring_index(clean_timestamp_text(c), " ", 1)
    return F.when(head.rlike(_DATE_ONLY), head.try_cast("date"))


def listing_instant(c: Column | str) -> Column:
    """The instant a listing's text names, reading a missing zone as UTC and a bare date as midnight."""
    text = _col(c)
    utc_text = (
        F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(_ZONE_SUFFIX), text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return utc_text.try_cast("timestamp")


def utc_time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` of an instant in UTC, fractional seconds dropped."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / 1_000_000), F.lit(86_400))
    text = F.format_string(
        "%02d:%02d:%02d",
        (secs / 3600).cast("int"),
        ((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )
    return F.when(ts.isNotNull(), text)


def listing_time(c: Column | str) -> Column:
    """UTC time of day of a listing as ``HH:mm:ss`` text; NULL when the text is not a timestamp."""
    return utc_time_of_day(listing_instant(c))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def run_date_stamp(fetched_at: Column | str) -> Column:
    """Run date a fetch belongs to: the UTC day before the moment it ran."""
    return F.date_sub(utc_date(fetched_at), 1)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def calendar_year(c: Column | str) -> Column:
    """Calendar year of a date."""
    return F.year(_col(c))


def as_date(value: str | _dt.date) -> _dt.date:
    """Accept ``yyyy-mm-dd`` text or a date and return a date."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def yesterday_utc(now: _dt.datetime | None = None) -> _dt.date:
    """The default run date: the UTC day before ``now``, fixed once by the caller."""
    now = now or _dt.datetime.now(_dt.timezone.utc)
    return (now.astimezone(_dt.timezone.utc) - _dt.timedelta(days=1)).date()


def day_range(start: str | _dt.date, end: str | _dt.date) -> list[_dt.date]:
    """Every day from ``start`` to ``end`` inclusive, ascending."""
    s, e = as_date(start), as_date(end)
    return [s + _dt.timedelta(days=i) for i in range((e - s).days + 1)]
