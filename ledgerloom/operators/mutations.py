"""Table mutations as functions from one table state to the next.

Parquet files are immutable, so ``UPDATE``, ``DELETE`` and ``MERGE`` become
joins that produce the next state, which the caller writes as a new table
version. Every operator here joins many-to-one, so no target row is ever
multiplied; update requests that repeat a key fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPDATE_PREFIX = "_u_"
MATCHED = "_matched"


def new_value(name: str) -> Column:
    """Refer to column ``name`` of the update request inside an ``assign`` expression."""
    return F.col(UPDATE_PREFIX + name)


def _keys(keys):
    return [keys] if isinstance(keys, str) else list(keys)


def _join_requests(target: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Join each target row with its request, if any; a key with several requests fails.

    The requests are grouped by the keys that they are joined on, so one shuffle serves both.
    """
    keys = _keys(keys)
    others = [F.first(c).alias(UPDATE_PREFIX + c) for c in updates.columns if c not in keys]
    named = F.concat_ws(", ", *[F.concat(F.lit(f"{k} = "), F.col(k).cast("string")) for k in keys])
    single = F.when(F.col(MATCHED) == 1, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("several update requests for "), named)))
    requests = (updates.dropna(subset=keys).groupBy(*keys).agg(F.count(F.lit(1)).alias(MATCHED), *others)
                .withColumn(MATCHED, single))
    return target.join(requests, on=keys, how="left")


def update_by_key(target: DataFrame, updates: DataFrame, keys, assign: dict[str, Column],
                  where: Column | None = None, applied: str | None = None) -> DataFrame:
    """Set ``assign`` columns on target rows matched by key (and ``where``).

    ``assign`` expressions may use the target's own columns by name and the
    request's columns through :func:`new_value`; all of them read the old
    values, like one SQL ``UPDATE``. Unmatched rows are unchanged. Requests
    that repeat a key raise an error when the result is computed. ``applied``
    names a further column that says which rows were updated.
    """
    joined = _join_requests(target, updates, keys)
    hit = F.col(MATCHED).isNotNull()
    if where is not None:
        hit = hit & F.coalesce(where, F.lit(False))
    return joined.select(*[F.when(hit, assign[c]).otherwise(F.col(c)).alias(c) if c in assign
                           else F.col(c) for c in target.columns], *([hit.alias(applied)] if applied else []))


def replace_key_groups(target: DataFrame, replacement: DataFrame, keys) -> DataFrame:
    """Swap every target row of the keys present in ``replacement`` for ``replacement``'s rows.

    Used for tables without a row key: the rows of the affected keys are
    recomputed as a group and put back whole, the others pass unchanged.
    """
    keys = _keys(keys)
    touched = replacement.select(*keys).distinct()
    kept = target.join(touched, on=keys, how="left_anti")
    return kept.unionByName(replacement.select(*target.columns))


def move_rows(live: DataFrame, history: DataFrame, selected: DataFrame, key: str):
    """``DELETE ... OUTPUT INTO``: selected rows leave ``live`` and join ``history`` once.

    Rows whose key is already in ``history`` (a run stopped between its two
    writes) are not added again, so the move is safe to repeat.
    """
    keys = selected.select(key).distinct()
    new_live = live.join(keys, on=key, how="left_anti")
    arriving = selected.select(*history.columns).join(history.select(key).distinct(), on=key,
                                                      how="left_anti")
    new_history = history.unionByName(arriving.select(*history.columns))
    return new_live, new_history


def tag_rows(df: DataFrame, col: str = "_rid") -> DataFrame:
    """Give every row a unique id, so one of several identical rows can be updated alone.

    The ids depend on the physical partitioning, so materialise the result
    (``cut_lineage``) before using it in more than one place.
    """
    return df.withColumn(col, F.monotonically_increasing_id())


def first_by(df: DataFrame, keys, order_cols, id_col: str = "_rid") -> DataFrame:
    """``keys`` and ``id_col`` of each key's first row in ``order_cols`` order (nulls first).

    A ``min`` over a struct led by the order columns, so Spark pre-aggregates
    it on every task; identical rows are told apart by ``id_col``.
    """
    keys = _keys(keys)
    order = [F.col(c) for c in order_cols] if order_cols and isinstance(order_cols[0], str) else list(order_cols)
    picked = df.groupBy(*keys).agg(F.min(F.struct(*order, F.col(id_col))).alias("_first"))
    return picked.select(*keys, F.col(f"_first.{id_col}").alias(id_col))
