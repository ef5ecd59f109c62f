"""Date and timestamp expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_DMY2 = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"
_DMY4 = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict_date(text: Column) -> Column:
    """yyyy-MM-dd text to a date; null when it is not a real calendar date. A cast reads it
    several times faster than a date pattern does."""
    return text.try_cast("date")


def iso_date(c: Column | str) -> Column:
    """The date of a ``yyyy-MM-dd`` string, null for any other text or an impossible date."""
    c = _col(c)
    return F.when(c.rlike(_ISO), _strict_date(c))


def dmy2_date(c: Column | str) -> Column:
    """The date of a ``dd/MM/yy`` string; two-digit years below 50 are 20yy, else 19yy."""
    c = _col(c)
    yy = F.substring(c, 7, 2).cast("int")
    year = F.when(yy < 50, yy + 2000).otherwise(yy + 1900)
    text = F.concat_ws(
        "-", F.lpad(year.cast("string"), 4, "0"), F.substring(c, 4, 2), F.substring(c, 1, 2)
    )
    return F.when(c.rlike(_DMY2), _strict_date(text))


def dmy4_date(c: Column | str) -> Column:
    """The date of a ``dd/MM/yyyy`` string, null otherwise."""
    c = _col(c)
    text = F.concat_ws("-", F.substring(c, 7, 4), F.substring(c, 4, 2), F.substring(c, 1, 2))
    return F.when(c.rlike(_DMY4), _strict_date(text))


def match_date(c: Column | str) -> Column:
    """Parse a feed ``Date``: ``yyyy-MM-dd`` or ``dd/MM/yy``; null when neither is valid."""
    return F.coalesce(iso_date(c), dmy2_date(c))


def date_format_name(c: Column | str) -> Column:
    """``iso``, ``dmy`` or ``none``: which feed date format a raw value validly uses."""
    return (
        F.when(iso_date(c).isNotNull(), F.lit("iso"))
        .when(dmy2_date(c).isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("none"))
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def season_of(d: Column | str) -> Column:
    """Season containing a date: season S runs from 1 August of S to 31 July of S+1."""
    d = _col(d)
    return F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1)
