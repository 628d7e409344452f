"""Section attributes as they are printed: changefreq and priority."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

from pyspark.sql import Column
from pyspark.sql import functions as F

# The change frequencies of the sitemap protocol.
CHANGEFREQS = ("always", "hourly", "daily", "weekly", "monthly", "yearly", "never")

DEFAULT_PRIORITY = "0.5"
DEFAULT_CHANGEFREQ = "never"


class OptionError(ValueError):
    """An invalid section option, such as a priority outside 0..1."""


def parse_priority(value) -> Decimal | None:
    """The priority as a decimal, or None when it is not a number in 0..1."""
    try:
        d = Decimal(str(value).strip())
    except (InvalidOperation, ValueError):
        return None
    if not d.is_finite() or d < 0 or d > 1:
        return None
    return d


def format_priority(value) -> str | None:
    """Printed priority: no trailing zeros or point, None for 0 or empty.

    ``None`` (option absent) gives the default 0.5. A value that is not a
    number from 0 to 1 raises.
    """
    if value is None:
        return DEFAULT_PRIORITY
    if isinstance(value, str) and value.strip() == "":
        return None
    d = parse_priority(value)
    if d is None:
        raise OptionError(f"priority must be a number from 0 to 1, got {value!r}")
    if d == 0:
        return None
    text = format(d.normalize(), "f")
    return text


def format_changefreq(value: str | None) -> str | None:
    """Printed change frequency: None for empty, 'never' when absent."""
    if value is None:
        return DEFAULT_CHANGEFREQ
    if value == "":
        return None
    if value not in CHANGEFREQS:
        raise OptionError(f"unknown changefreq {value!r}")
    return value


def changefreq_is_valid(value: str | None) -> bool:
    return value is None or value == "" or value in CHANGEFREQS


def checked_changefreq(col: Column) -> Column:
    """A per-row change frequency; an unknown value fails the job."""
    return F.when(col.isNull() | col.isin(*CHANGEFREQS), col).otherwise(
        F.raise_error(F.concat(F.lit("unknown changefreq: "), col))
    )


def checked_priority(col: Column) -> Column:
    """A per-row priority printed without trailing zeros; 0 gives null and a
    value outside 0..1 fails the job."""
    d = col.cast("string").try_cast("decimal(10,4)")
    text = F.regexp_replace(F.regexp_replace(d.cast("string"), r"0+$", ""), r"\.$", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("string"))
        .when(d.isNull() | (d < 0) | (d > 1), F.raise_error(F.concat(F.lit("bad priority: "), col.cast("string"))))
        .when(d == 0, F.lit(None).cast("string"))
        .otherwise(text)
    )
