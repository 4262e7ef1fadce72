"""Row filters written as plain comparisons, so Spark pushes them into the scan.

Date rules are expressed as ranges on the stored column (``col >= bound``)
rather than as a function of the column, which keeps them pushable to Parquet
row-group statistics and partition pruning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_datetime, date_lit, days_before, ts_lit


# Ignores upper and lower case and trailing blanks, as many databases compare texts by default.
LOOSE = "UTF8_LCASE_RTRIM"


def equal_texts(collation: str | None = None, **values: str) -> Column:
    """All the named columns equal their values; null equals nothing.

    Texts compare exactly, which can be pushed into the scan, or by ``collation``.
    """
    cond = F.lit(True)
    for name, value in values.items():
        text = F.lit(value)
        cond = cond & (F.col(name) == text if collation is None else F.collate(name, collation) == F.collate(text, collation))
    return cond


def within_period(df: DataFrame, cols, begin, end) -> DataFrame:
    """Rows whose listed timestamp columns all lie in ``[begin, end]``."""
    cond = F.lit(True)
    for name in ([cols] if isinstance(cols, str) else cols):
        cond = cond & F.col(name).between(ts_lit(begin), ts_lit(end))
    return df.where(cond)


def valid_at_condition(start_col: str, end_col: str, as_of) -> Column:
    """``start <= as_of <= end``; a null bound never matches."""
    t = ts_lit(as_of)
    return (F.col(start_col) <= t) & (F.col(end_col) >= t)


def within_last_days_condition(col: str, days: int, as_of) -> Column:
    """At most ``days`` calendar days before ``as_of``'s date; later dates pass."""
    return F.col(col) >= ts_lit(days_before(as_of, days))


def due_condition(col: str, as_of, catch_up: bool = False) -> Column:
    """A ``date`` column equal to ``as_of``'s date (or on/before it with ``catch_up``)."""
    day = as_datetime(as_of).date()
    if catch_up:
        return F.col(col) <= date_lit(day)
    return F.col(col) == date_lit(day)
