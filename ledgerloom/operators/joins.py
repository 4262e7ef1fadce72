"""Existence tests as semi and anti joins.

Spark plans these as shuffled or broadcast hash joins; adaptive execution
broadcasts a side only after measuring it, so no side is broadcast blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def exclude_existing(df: DataFrame, existing: DataFrame, keys, existing_keys=None) -> DataFrame:
    """``NOT EXISTS``: rows of ``df`` with no row of ``existing`` on the keys.

    ``existing_keys`` names the matching columns of ``existing`` when they
    differ. Null keys never match, so such rows are kept.
    """
    keys = _keys(keys)
    other = _keys(existing_keys) if existing_keys else keys
    right = existing.select(*[F.col(o).alias(k) for k, o in zip(keys, other)])
    return df.join(right, on=keys, how="left_anti")


def flag_existing(df: DataFrame, existing: DataFrame, keys, flag: str) -> DataFrame:
    """Add a boolean ``flag``: true when ``existing`` has a row with the same keys.

    ``existing`` is reduced to its distinct keys first, so the join never
    multiplies rows of ``df``.
    """
    keys = _keys(keys)
    marks = existing.select(*keys).dropna().distinct().withColumn(flag, F.lit(True))
    out = df.join(marks, on=keys, how="left")
    return out.select(*df.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag))
