"""Table versions that share what did not change.

A table is divided into ranges of a whole-number key, each of the same width. A new version writes only
the ranges that hold changed or new rows; for all others it names the datasets that earlier versions
wrote. So a run that changes a few rows of a large table writes a few ranges, not the table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table_path

RANGE_WIDTH = 5_000_000  # key values in a range; one task writes a range
RANGE = "key_range"


@dataclass(frozen=True)
class Version:
    """Where a table lives: one dataset for all ranges, but for those with a dataset of their own.

    ``rest`` may name a further dataset, with rows that no later version changes.
    """

    base: str
    ranges: dict[int, str] = field(default_factory=dict)
    rest: str | None = None


def range_of(key: str, width: int = RANGE_WIDTH) -> Column:
    return F.floor(F.col(key) / F.lit(width).cast("decimal(20,0)")).cast("bigint")


def within_ranges(key: str, numbers: Iterable[int], width: int = RANGE_WIDTH) -> Column:
    """Whether the key lies in one of the ranges, as comparisons that reach the Parquet scan."""
    inside, numbers = F.lit(False), sorted(numbers)
    first = 0
    for i, number in enumerate(numbers):
        # Neighbouring ranges make one comparison.
        if i + 1 == len(numbers) or numbers[i + 1] != number + 1:
            inside = inside | ((F.col(key) >= numbers[first] * width) & (F.col(key) < (number + 1) * width))
            first = i + 1
    return inside


def read_version(spark: SparkSession, version: Version, key: str, width: int = RANGE_WIDTH) -> DataFrame:
    base = spark.read.parquet(version.base)
    if version.rest:
        changing = read_version(spark, replace(version, rest=None), key, width)
        return changing.unionByName(spark.read.schema(base.schema).parquet(version.rest))
    if not version.ranges:
        return base
    kept = base.where(F.col(key).isNull() | ~within_ranges(key, version.ranges, width))
    return kept.unionByName(spark.read.schema(base.schema).parquet(*version.ranges.values()))


def changed_ranges(keys: Iterable[DataFrame], width: int = RANGE_WIDTH) -> set[int]:
    """Numbers of the ranges that hold the keys in the first column of each DataFrame."""
    found = [k.select(range_of(k.columns[0], width).alias(RANGE)) for k in keys]
    if not found:
        return set()
    numbers = found[0]
    for more in found[1:]:
        numbers = numbers.unionByName(more)
    return {r[0] for r in numbers.dropna().distinct().collect()}  # at most one for each range


def write_version(table: DataFrame, previous: Version, ranges: set[int], folder: str, name: str, key: str,
                  width: int = RANGE_WIDTH) -> Version:
    """Write the given ranges of ``table`` under ``folder``; all others stay where ``previous`` has them.

    Each range must hold a row, which is so where rows were changed or added.
    """
    if not ranges:
        return previous
    path = table_path(folder, name)
    (table.where(within_ranges(key, ranges, width)).withColumn(RANGE, range_of(key, width))
     .repartition(RANGE).write.partitionBy(RANGE).parquet(path))
    return replace(previous, ranges=previous.ranges | {n: f"{path}/{RANGE}={n}" for n in ranges})
