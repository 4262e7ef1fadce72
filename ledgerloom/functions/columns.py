"""Small value rules shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii_case(text: Column | str) -> Column:
    """Lower-case the ASCII letters only, leaving other characters as they are."""
    return F.translate(col_of(text), UPPER, LOWER)


def adjust_or_zero(c: Column | str, delta) -> Column:
    """``ISNULL(c, 0) + delta``."""
    return F.coalesce(col_of(c), F.lit(0)) + delta


def strip_prefix(c: Column | str, n: int) -> Column:
    """Text after the first ``n`` characters; null when the text is shorter than ``n``."""
    c = col_of(c)
    return F.when(F.length(c) >= n, F.substring(c, n + 1, 1 << 30))


def append_memo(memo: Column | str, message: Column, max_len: int | None = None) -> Column:
    """``memo + message`` with the message cut to ``max_len``; a null memo stays null."""
    if max_len is not None:
        message = F.substring(message, 1, max_len)
    return F.concat(col_of(memo), message)


def flag_text(flag: Column, text: str) -> Column:
    """``text`` when ``flag`` is true, else the empty string."""
    return F.when(flag, F.lit(text)).otherwise(F.lit(""))
