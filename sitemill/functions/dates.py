"""Lastmod handling: missing values, mixed text dates and W3C output.

The rules follow what sites export from old databases: a value of digits
only is epoch seconds (so ``20140101`` is a time in August 1970, not a day),
a few ISO-like forms are parsed, and anything else becomes the epoch. A
missing value (null, ``''`` or exactly ``'0'``) means "now", the one run time
chosen for the whole build. Everything is a built-in column expression, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest epoch second that is still in the year 9999.
MAX_EPOCH_SECONDS = 253402300799

ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ssxxx"
DAY_PATTERN = "yyyy-MM-dd"
DATE_FORMATS = {"iso8601": ISO_PATTERN, "Y-m-d": DAY_PATTERN}



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00+00:00").cast("timestamp")


# Accepted text forms, each with the pattern that reads it once an explicit
# UTC offset has been added where the text has none.
_DAY = r"^\d{4}-\d{2}-\d{2}\z"
_SPACED = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
_ISO_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"


def date_pattern(kind: str) -> str:
    """Spark datetime pattern for a date format option (iso8601 or Y-m-d)."""
    return DATE_FORMATS["iso8601" if kind == "iso8601" else "Y-m-d"]


def to_utc_literal(now: dt.datetime) -> Column:
    """A timestamp literal for an aware (or UTC-naive) datetime."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    text = now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S+00:00")
    return F.lit(text).cast("timestamp")


def _parse_epoch_digits(s: Column) -> Column:
    stripped = F.regexp_replace(s, r"^0+(?=\d)", "")
    seconds = F.when(F.length(stripped) <= 12, stripped.try_cast("bigint"))
    return F.when(seconds <= MAX_EPOCH_SECONDS, F.timestamp_seconds(seconds)).otherwise(_epoch())


def _parse_known_forms(s: Column) -> Column:
    """The instant of a text in one of the accepted forms, else null."""
    t = F.regexp_replace(s, r"^\s+|\s+$", "")
    return (
        F.when(t.rlike(_DAY), F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .when(t.rlike(_SPACED), F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))
        .when(t.rlike(_ISO_LOCAL), F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
        .when(t.rlike(_ISO_OFFSET), F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")))
    )


def _is_epoch_digits(s: Column) -> Column:
    return s.rlike(r"^[0-9]+\z")


def parse_lastmod_text(raw: Column) -> Column:
    """Text to timestamp: digits are epoch seconds, known forms are parsed,
    anything else is the epoch. Null stays null."""
    s = raw.cast("string")
    parsed = _parse_known_forms(s)
    return (
        F.when(s.isNull(), F.lit(None).cast("timestamp"))
        .when(_is_epoch_digits(s), _parse_epoch_digits(s))
        .otherwise(F.coalesce(parsed, _epoch()))
    )


def lastmod_text_is_unreadable(raw: Column) -> Column:
    """True for text that is not missing, not digits, and fits none of the
    accepted forms, so that it is published as the epoch."""
    s = raw.cast("string")
    missing = s.isNull() | (s == "") | (s == "0")
    return ~missing & ~_is_epoch_digits(s) & _parse_known_forms(s).isNull()


def is_missing_lastmod(raw: Column, data_type: T.DataType) -> Column:
    """Null, and for text ``''`` or exactly ``'0'``; for numbers 0."""
    if isinstance(data_type, T.StringType):
        return raw.isNull() | (raw == "") | (raw == "0")
    if isinstance(data_type, T.NumericType):
        return raw.isNull() | (raw == 0)
    return raw.isNull()


def to_timestamp_any(raw: Column, data_type: T.DataType) -> Column:
    """Read a lastmod column of any type as a timestamp.

    Wall-clock values (timestamp without zone, date) are read in the session
    time zone; integers are epoch seconds; text goes through
    :func:`parse_lastmod_text`.
    """
    if isinstance(data_type, T.TimestampType):
        return raw
    if isinstance(data_type, (T.TimestampNTZType, T.DateType)):
        return raw.cast("timestamp")
    if isinstance(data_type, T.IntegralType):
        return _parse_epoch_digits(raw.cast("string"))
    return parse_lastmod_text(raw)


def lastmod_with_default(raw: Column, data_type: T.DataType, now: dt.datetime) -> Column:
    """The run time where the value is missing, else the parsed value.

    The missing test comes before parsing, so ``'0'`` is "now" while
    ``'00'`` is the epoch.
    """
    return F.when(is_missing_lastmod(raw, data_type), to_utc_literal(now)).otherwise(
        to_timestamp_any(raw, data_type)
    )


def format_lastmod(ts: Column, kind: str = "iso8601") -> Column:
    """W3C date text: ``2004-12-23T18:00:15+00:00`` or ``2004-12-23``.

    The offset is that of the session time zone and is always written as
    ``+HH:MM``, never ``Z``.
    """
    return F.date_format(ts, date_pattern(kind))


def format_day(now: dt.datetime) -> str:
    """The run date as yyyy-MM-dd in UTC, for the sitemap index."""
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
