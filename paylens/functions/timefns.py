"""Zone-less time expressions.

All timestamps in this package are ``TIMESTAMP_NTZ`` (UTC by convention).
Several Spark built-ins convert such values through the session time zone
(``date_trunc``, ``date_format``, ``timestampdiff``, ``timestampadd``), which
moves or drops wall-clock hours on daylight-saving days.  The helpers below
only use field extraction, ``make_timestamp_ntz``, casts to string and
interval subtraction, which are independent of the session zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, optionally followed by T or a space and an
# hour, minutes, seconds and a 3- or 6-digit fraction (ISO-8601 without zone).
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{3}(\d{3})?)?)?)?)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts: Column | str) -> Column:
    """Truncate a zone-less timestamp to the start of its hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def minute_bucket_start(ts: Column | str, minutes: int) -> Column:
    """Truncate to a multiple of ``minutes`` counted from midnight."""
    t = _col(ts)
    m = F.floor(F.minute(t) / minutes) * minutes
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), m.cast("int"), F.lit(0))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as DECIMAL(20,6): exact to the microsecond, signed."""
    delta = _col(end) - _col(start)
    return delta.cast("interval second").cast("decimal(20,6)")


def micros(ts: Column | str) -> Column:
    """Microseconds since 1970 of a zone-less timestamp, as BIGINT."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (seconds_between(epoch, ts) * 1000000).cast("bigint")


def from_micros(value: Column | str) -> Column:
    """The zone-less timestamp that ``micros`` turned into a number."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (_col(value).cast("decimal(18,0)") / 1000000).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def event_clock(ts: Column | str) -> Column:
    """A zone-less timestamp as a point in time (taken as UTC), which watermarks need."""
    return F.timestamp_micros(micros(ts))


def time_then_id(ts: Column | str, row_id: Column | str) -> Column:
    """One number that orders rows by time, then by id.

    Aggregates such as ``min_by`` keep a number in a hash table, while they
    would have to sort all rows to order them by a struct.
    """
    return micros(ts).cast("decimal(18,0)") * F.lit("1" + "0" * 19).cast("decimal(20,0)") + _col(row_id)


def latency_seconds(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds as a double (microsecond precision)."""
    return seconds_between(start, end).cast("double")


def later_than(start: Column | str, end: Column | str, seconds: int) -> Column:
    """True when ``end - start`` is strictly greater than ``seconds``; null only if an input is null."""
    return (_col(end) - _col(start)) > F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def iso_seconds(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of a zone-less timestamp (fraction dropped)."""
    return F.regexp_replace(F.substring(_col(ts).cast("string"), 1, 19), " ", "T")


def iso_micros(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS`` text; the fraction is left out when it is zero."""
    t = _col(ts)
    sec = F.extract(F.lit("SECOND"), t)
    frac = ((sec - F.floor(sec)) * 1000000).cast("int")
    return F.concat(
        iso_seconds(t),
        F.when(frac == 0, F.lit("")).otherwise(F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))),
    )


def iso_micros_always(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS`` text with all six fraction digits."""
    t = _col(ts)
    sec = F.extract(F.lit("SECOND"), t)
    frac = ((sec - F.floor(sec)) * 1000000).cast("int")
    return F.concat(iso_seconds(t), F.lit("."), F.lpad(frac.cast("string"), 6, "0"))


def parse_local_iso(text: Column | str) -> Column:
    """Parse ISO-8601 local date-time text; null unless it matches the pattern and is a real date-time.

    Spark's own cast is more lenient (it accepts ``2024``, ``2024-1-1`` and
    zone offsets), so the pattern is checked first.
    """
    s = _col(text)
    return F.when(s.rlike(ISO_LOCAL_PATTERN), s.try_cast("timestamp_ntz"))


def to_ntz(text: Column | str) -> Column:
    """Read a zone-less timestamp written as text (``T`` or space, with or without fraction)."""
    return _col(text).try_cast("timestamp_ntz")


def ntz_lit(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal for a naive ``datetime``, independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
