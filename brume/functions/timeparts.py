"""Time expressions: epoch conversion, text formats, calendar parts and names.

All of them assume a UTC session (see :func:`brume.session.ensure_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Compact UTC stamp used in raw file names and snapshot provenance, e.g. 20260801T060000Z.
COMPACT = "yyyyMMdd'T'HHmmss'Z'"
# ISO text with a Z suffix, used by the clean CSV, e.g. 2026-08-01T06:00:04Z.
ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"
# ISO text with an explicit UTC offset, used in provenance ranges, e.g. 2026-08-01T06:00:00+00:00.
ISO_OFFSET = "yyyy-MM-dd'T'HH:mm:ss'+00:00'"
DAY = "yyyyMMdd"
HH_MM = "HH:mm"

# Lower-case, unaccented French weekday names, Monday first.
DAY_NAMES = ["lundi", "mardi", "mercredi", "jeudi", "vendredi", "samedi", "dimanche"]
# Lower-case, unaccented French month names, January first.
MONTH_NAMES = ["janvier", "fevrier", "mars", "avril", "mai", "juin", "juillet", "aout",
               "septembre", "octobre", "novembre", "decembre"]

# Periods of the day by UTC hour: 0-5, 6-11, 12-17, 18-23.
PERIODS = [(6, "nuit"), (12, "matin"), (18, "apres-midi"), (24, "soiree")]


def from_epoch(seconds: Column) -> Column:
    """Epoch seconds to a timestamp."""
    return F.timestamp_seconds(seconds)


def to_epoch(ts: Column) -> Column:
    """Timestamp to epoch seconds."""
    return F.unix_seconds(ts)


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hhmm(ts: Column) -> Column:
    """Time of day as HH:mm text; seconds are dropped."""
    return F.date_format(ts, HH_MM)


def weekday_monday0(d: Column) -> Column:
    """Weekday number with Monday = 0 and Sunday = 6."""
    return F.weekday(d)


def day_name(d: Column, legacy: bool = False) -> Column:
    """French weekday name of a date.

    ``legacy=True`` reproduces the historical loader, which named each date
    after the day before it (a Saturday became ``vendredi``).
    """
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    idx = F.weekday(d)
    if legacy:
        idx = F.pmod(idx - 1, F.lit(7))
    return F.element_at(names, idx + 1)


def month_name(d: Column) -> Column:
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.element_at(names, F.month(d))


def period_of_day(hour: Column) -> Column:
    """Period of the day of a UTC hour."""
    expr = None
    for upper, name in PERIODS:
        expr = F.when(hour < upper, F.lit(name)) if expr is None else expr.when(hour < upper, F.lit(name))
    return expr


def hhmm_hour(hhmm: Column) -> Column:
    return F.substring(hhmm, 1, 2).cast("smallint")


def hhmm_minute(hhmm: Column) -> Column:
    return F.substring(hhmm, 4, 2).cast("smallint")
