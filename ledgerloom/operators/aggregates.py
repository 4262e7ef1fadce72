"""Grouped aggregates. Spark aggregates partially before the shuffle, so a hot
group is reduced on every map task before it reaches one reducer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_matching(items: DataFrame, codes: DataFrame, key: str, count_col: str,
                   out: str = "n") -> DataFrame:
    """Count joined pairs with a non-null ``count_col``; a repeated code counts its items again.

    Codes are first reduced to (code, copies), so the join is many-to-one and
    the count is ``sum(copies)`` rather than an expanded row set.
    """
    copies = codes.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_copies"))
    joined = items.where(F.col(count_col).isNotNull()).select(key).join(copies, on=key, how="inner")
    return joined.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias(out))
