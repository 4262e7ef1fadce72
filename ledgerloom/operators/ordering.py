"""Ordered numbering, one row per key, and bounded runs.

``assign_ids`` gives consecutive numbers in a total order without sending
every row through a single task: rows are partitioned by key range and sorted
within each partition, and a small table of partition sizes turns a row's
position in its partition into its number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage


def _cols(cols):
    return [cols] if isinstance(cols, (str, Column)) else list(cols)


def assign_ids(df: DataFrame, order_by, id_col: str = "id", start=1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ascending ``order_by`` order.

    ``start`` may be an int or a one-value Column (for example a scalar
    subquery result joined in by the caller). The order should be total
    (unique keys), otherwise ties are numbered in an arbitrary order.
    """
    order = _cols(order_by)
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    # The generated id holds the partition above bit 33 and the row's position in it below.
    placed = cut_lineage(ranged.sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())) \
        .withColumn("_part", F.shiftright("_place", 33))
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row for each partition: the only window without a key.
    earlier = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(earlier, F.lit(0)).alias("_offset"))
    first = start if isinstance(start, Column) else F.lit(start)
    position = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.join(F.broadcast(offsets), on="_part") \
        .withColumn(id_col, position + F.col("_offset") + first.cast("bigint")).drop("_place", "_part", "_offset")


def first_per_key(df: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the row that sorts first by ``order_by`` (ascending).

    Written as ``min`` over a struct led by the order columns, so Spark
    pre-aggregates on each map task and a hot key never lands whole on one
    reducer.
    """
    keys = _cols(keys)
    order = _cols(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order + rest])).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(*df.columns)


def take_first(df: DataFrame, key: str, n: int, after=None) -> DataFrame:
    """The ``n`` rows with the smallest keys above ``after`` (null keys never count).

    Each task hands on its own first ``n`` rows at most, so select only the columns needed. With the
    largest key taken stored as the next ``after``, repeated calls go through a table once.
    """
    rest = df.where(F.col(key).isNotNull() if after is None else F.col(key) > F.lit(after))
    return rest.orderBy(key).limit(n)


def plan_batches(df: DataFrame, key: str, batch: int = 500, limit: int | None = None,
                 rank_col: str = "rank", batch_col: str = "batch_number") -> DataFrame:
    """Rank rows by ``key``, keep the run's share and label each row with its batch.

    The cap is checked before each batch, so a run moves
    ``ceil(limit / batch) * batch`` rows at most; ``limit=None`` moves all.
    Batches are only labels: the rows move in one set-based pass.
    """
    ranked = assign_ids(df, key, id_col=rank_col)
    if limit is not None:
        cap = math.ceil(limit / batch) * batch
        ranked = ranked.where(F.col(rank_col) <= cap)
    return ranked.withColumn(batch_col, (F.floor((F.col(rank_col) - 1) / batch) + 1).cast("int"))
