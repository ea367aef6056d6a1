"""Log stamps and record times.

Access lines start with a local wall-clock stamp written ``yyyy-MM-ddHH:mm:ss``,
with no gap before the hour.  The stamp is checked strictly (an impossible
date is null, never rolled over) and turned into a ``timestamp_ntz`` plus the
epoch milliseconds of that wall-clock time in the producers' zone.

Record timestamps (``kafka_ts``) are instants.  Day and hour buckets of them
are computed from epoch microseconds, so they are UTC buckets whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Shanghai"

_STAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_UTC_TEXT_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def leading_token(text: Column) -> Column:
    """The text before the first space or tab (all of it when there is none)."""
    return F.regexp_extract(text, r"^[^ \t]*", 0)


def parse_stamp(daystr: Column) -> Column:
    """``yyyy-MM-ddHH:mm:ss`` as ``timestamp_ntz``; null unless exact and real."""
    spaced = F.concat(F.substring(daystr, 1, 10), F.lit(" "), F.substring(daystr, 11, 8))
    return F.when(daystr.rlike(_STAMP_SHAPE), spaced.try_cast("timestamp_ntz"))


def epoch_ms_in_zone(local_ts: Column, zone: str) -> Column:
    """Epoch milliseconds of a wall-clock time read in ``zone``.

    A time inside a daylight-saving gap moves forward by the gap and an
    ambiguous one takes the earlier instant, as ``java.time`` resolves them.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local_ts)
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), utc)


def utc_text_instant(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC wall-clock time, as an instant."""
    ntz = F.when(text.rlike(_UTC_TEXT_SHAPE), text.try_cast("timestamp_ntz"))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), ntz))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """The instant starting the UTC hour that holds ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def floor_div(a: Column, b: int) -> Column:
    """Integer division rounding toward minus infinity (exact for any long)."""
    exact = (a - F.pmod(a, F.lit(b))).cast("decimal(38,0)") / F.lit(b)
    return exact.cast("long")
