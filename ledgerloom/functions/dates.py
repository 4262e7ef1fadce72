"""Zone-free dates and times.

All timestamps in the jobs are ``timestamp_ntz`` (wall-clock, no zone). The
run clock ``as_of`` is always an argument, never ``current_timestamp()``, so
a rerun of the same day gives the same answer.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names a delivery value may start with, as in
# "Saturday, April 17, 2021".
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# Layouts a delivery date may use: the text's exact shape, and the Spark
# pattern that reads it. Single pattern letters accept one or two digits, so
# leading zeros are optional; a layout without a time gives midnight.
DELIVERY_LAYOUTS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", "yyyy-M-d'T'H:m:s"),
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$", "yyyy-M-d H:m:s"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2} [AaPp][Mm]$", "M/d/yyyy h:m:s a"),
    (r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$", "MMMM d, yyyy"),
)
DELIVERY_FORMATS = tuple(f for _, f in DELIVERY_LAYOUTS)

# Earliest value a SQL Server ``datetime`` column accepts; earlier readings
# count as unreadable.
EARLIEST_DATETIME = datetime(1753, 1, 1)


def as_datetime(value: datetime | date | str) -> datetime:
    if isinstance(value, datetime):
        return value
    if isinstance(value, date):
        return datetime.combine(value, time())
    return datetime.fromisoformat(value)


def ts_lit(value: datetime | date | str) -> Column:
    """A ``timestamp_ntz`` literal, built from text so no zone is involved."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def date_lit(value: datetime | date | str) -> Column:
    return F.lit(as_datetime(value).date())


def midnight(as_of: datetime | date | str) -> datetime:
    return datetime.combine(as_datetime(as_of).date(), time())


def days_before(as_of: datetime | date | str, days: int) -> datetime:
    """Midnight ``days`` calendar days before ``as_of``'s date."""
    return midnight(as_of) - timedelta(days=days)


def strip_weekday(text: Column) -> Column:
    """Drop a leading English weekday and its comma, in any letter case."""
    names = "|".join(WEEKDAYS)
    return F.regexp_replace(text, rf"^(?i)({names})\s*,\s*", "")


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_datetime(text: Column, layouts=DELIVERY_LAYOUTS,
                   earliest: datetime | None = EARLIEST_DATETIME) -> Column:
    """Read ``text`` by the first matching layout; unreadable text gives null.

    White space around the text and a leading weekday are ignored. Readings
    before ``earliest`` are treated as unreadable. The result is
    ``timestamp_ntz``, whatever the session's zone.
    """
    return keep_from(parse_cleaned(clean_date_text(text), layouts), earliest)


def clean_date_text(text: Column) -> Column:
    """Trimmed text without a leading weekday, ready for :func:`parse_cleaned`."""
    return strip_weekday(trim_space(text))


def parse_cleaned(cleaned: Column, layouts=DELIVERY_LAYOUTS) -> Column:
    """Read ``cleaned`` by the layout whose shape it has, as ``timestamp_ntz``; null otherwise.

    The shape test picks the one pattern worth trying, so a value is parsed
    at most once instead of failing through every layout.
    """
    parsed = None
    for shape, pattern in layouts:
        attempt = F.try_to_timestamp(F.concat(cleaned, F.lit(" Z")), F.lit(f"{pattern} X"))
        parsed = (F.when(cleaned.rlike(shape), attempt) if parsed is None
                  else parsed.when(cleaned.rlike(shape), attempt))
    # Read as UTC and counted from the epoch, so the session's zone and its summer time play no part.
    seconds = (F.unix_micros(parsed).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return ts_lit(datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds)


def keep_from(parsed: Column, earliest: datetime | None = EARLIEST_DATETIME) -> Column:
    """``parsed`` when on or after ``earliest``, else null."""
    if earliest is None:
        return parsed
    return F.when(parsed >= ts_lit(earliest), parsed)
