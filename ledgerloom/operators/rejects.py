"""Keep going past bad rows: every failing row gets a reason and a row of its own."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..sources.tables import table_path

REASON, REJECTED = "reason", "rejected"


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition holds (a failure), else null."""
    reason = F.lit(None).cast("string")
    for name, failed in reversed(checks):
        reason = F.when(F.coalesce(failed, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


@dataclass(frozen=True)
class Split:
    """A table as written, with its rejected rows apart."""

    rows: DataFrame           # all rows
    good: DataFrame
    rejects: DataFrame        # with their reason
    counts: dict[str, int]    # what was counted while the table was written


def split_rejects(df: DataFrame, reason: Column, folder: str, name: str, counts: dict[str, Column] | None = None) -> Split:
    """Write ``df`` once as table ``name`` of ``folder``, rows with a ``reason`` in a partition of their own.

    Each row is examined once: good rows and rejects are read from what was written, and ``counts``
    (the rows for which each condition holds) are gathered during the write. ``rejected`` and ``good``
    are always counted.
    """
    tagged = df.withColumn(REASON, reason).withColumn(REJECTED, F.col(REASON).isNotNull())
    counted = {"good": ~F.col(REJECTED), "rejected": F.col(REJECTED)} | (counts or {})
    seen = Observation()
    path = table_path(folder, name)
    (tagged.observe(seen, *[F.count_if(c).alias(n) for n, c in counted.items()])
     .write.partitionBy(REJECTED).parquet(path))
    written = df.sparkSession.read.schema(tagged.schema).parquet(path)
    own = [F.col(c) for c in df.columns]
    return Split(written.select(*own), written.where(~F.col(REJECTED)).select(*own),
                 written.where(REJECTED).select(*own, REASON), seen.get)
