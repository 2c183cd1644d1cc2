"""Date and time expressions: parsing, windows and elapsed time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable enrolment time: a full YYYY-MM-DD date (year 0001 or later),
# optionally 'T' or a space and HH:MM:SS with an optional fraction, then
# optionally 'Z' or a +HH:MM / -HH:MM offset. Nothing around it.
_TIMESTAMP_SHAPE = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)
_ISO_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_COMPACT_DATE_SHAPE = r"\A[0-9]{8}\z"


def parse_enrolment_time(c: Column) -> Column:
    """Text to a UTC timestamp, or NULL when it cannot be read.

    Accepts 'YYYY-MM-DDTHH:MM:SS', the same with a space, a bare date (midnight),
    fractions (cut to the microsecond), and a 'Z' or +HH:MM suffix (converted to UTC).
    Texts without a zone are UTC. Impossible dates such as 02-30, dd/MM/yyyy,
    time only, year only, padded or empty text give NULL.
    """
    shaped = F.when(c.rlike(_TIMESTAMP_SHAPE), c)
    date_part = F.substring(shaped, 1, 10)
    rest = shaped.substr(F.lit(12), F.length(shaped))
    zone_at = F.greatest(F.instr(rest, "Z"), F.instr(rest, "+"), F.instr(rest, "-"))
    clock = F.when(F.length(rest) == 0, F.lit("00:00:00")).when(
        zone_at > 0, rest.substr(F.lit(1), zone_at - 1)).otherwise(rest)
    zone = F.when(zone_at > 0, rest.substr(zone_at, F.lit(6))).otherwise(F.lit("Z"))
    text = F.concat(date_part, F.lit(" "), F.substring(clock, 1, len("HH:MM:SS.ffffff")), zone)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))


def try_event_date(c: Column) -> Column:
    """Export date text to a date: ISO 'YYYY-MM-DD', else strict 'yyyyMMdd'; NULL for any other text."""
    iso = F.when(c.rlike(_ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
    compact = F.when(c.rlike(_COMPACT_DATE_SHAPE), F.try_to_date(c, "yyyyMMdd"))
    return F.coalesce(iso, compact)


def refuse_event_date(malformed: Column, date: Column) -> Column:
    """``date``, but a row with a ``malformed`` text fails the job."""
    return F.when(
        malformed.isNotNull(),
        F.raise_error(F.concat(F.lit("malformed event_date: "), malformed)),
    ).otherwise(date).cast("date")


def parse_event_date(c: Column) -> Column:
    """Export date text to a date as :func:`try_event_date` reads it.

    A text that it cannot read fails the job, whatever the session's ANSI setting;
    NULL stays NULL.
    """
    parsed = try_event_date(c)
    return refuse_event_date(F.when(parsed.isNull(), c), parsed)


def from_micros(c: Column) -> Column:
    """Microseconds since 1970 UTC to a timestamp."""
    return F.timestamp_micros(c)


def utc_date(c: Column) -> Column:
    return F.to_date(c)


def shard_suffix(d: dt.date) -> str:
    """Date to the yyyyMMdd suffix of its daily shard."""
    return d.strftime("%Y%m%d")


def days_before(d: dt.date, n: int) -> dt.date:
    return d - dt.timedelta(days=n)


def epoch_day(c: Column) -> Column:
    """Date to its day number since 1970-01-01, for value-based window frames."""
    return F.unix_date(c)


def seconds_between(start: Column, end: Column) -> Column:
    """Whole elapsed seconds from start to end, fraction dropped."""
    return F.timestamp_diff("SECOND", start, end)


def hours_between(start: Column, end: Column) -> Column:
    """Whole elapsed seconds divided by 3600, as a double."""
    return seconds_between(start, end).cast("double") / F.lit(3600.0)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
