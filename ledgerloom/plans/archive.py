"""Archive: move live promotion items whose code is retired into the history table.

An item is retired when its ``promotion_code`` equals a code of
``retired_codes`` exactly (case and spaces count; null never matches). Items
are taken in ascending ``transaction_number``; one run moves at most
``limit`` of them, labelled with batches of ``batch`` rows.

Instead of deleting 500 rows at a time with a pause, the run fixes the whole
moved set once and writes two new table versions: history first, then live.
History only gains rows whose number it does not hold yet, so a run stopped
between the two writes can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.aggregates import count_matching
from ..operators.filters import LOOSE
from ..operators.mutations import move_rows
from ..operators.ordering import plan_batches
from ..sources.tables import scan_table, work_folder, write_table

BATCH = 500
RUN_LIMIT = 200_000  # rows that one run of the nightly job moves at most; see plan_batches


def select_retired(items: DataFrame, retired: DataFrame, key: str = "promotion_code") -> DataFrame:
    """Items whose code is retired, each once however often the code is listed."""
    return items.join(retired.select(key), on=key, how="left_semi").select(*items.columns)


def missed_retired(items: DataFrame, retired: DataFrame, key: str = "promotion_code") -> DataFrame:
    """Items that stay live only because their code differs from a retired one in case or trailing blanks.

    ``retired_code`` is the retired code that the item's is alike to, the lowest if there are several.
    The codes are joined under a collation, so they are compared as a database with that collation would.
    """
    alike = F.collate(F.col(key), LOOSE).alias("alike")
    codes = retired.where(F.col(key).isNotNull()).select(alike, F.col(key).alias("retired_code"))
    # Spark groups by the collation too: one row for all codes that are alike.
    codes = codes.groupBy("alike").agg(F.min("retired_code").alias("retired_code"))
    left = items.join(retired.select(key), key, "left_anti").select("transaction_number", key, alike)
    return left.join(codes, "alike").select("transaction_number", key, "retired_code")


def count_retired(items: DataFrame, retired: DataFrame) -> DataFrame:
    """Pairs of (item, retired code row) with a non-null number; the job's "any work?" test."""
    return count_matching(items, retired, "promotion_code", "transaction_number")


def archive_batches(items: DataFrame, retired: DataFrame, batch: int = BATCH,
                    limit: int | None = None) -> DataFrame:
    """``(transaction_number, batch_number)`` of every item this run moves."""
    chosen = select_retired(items, retired).select("transaction_number")
    return plan_batches(chosen, "transaction_number", batch, limit).select(
        "transaction_number", "batch_number")


def moved_counts(batches: DataFrame) -> DataFrame:
    return batches.groupBy("batch_number").agg(F.count(F.lit(1)).alias("n_moved"))


def archive_retired(items: DataFrame, history: DataFrame, retired: DataFrame,
                    batch: int = BATCH, limit: int | None = None):
    """``(next_items, next_history, batches)`` for one archive run."""
    batches = archive_batches(items, retired, batch, limit)
    moved = items.join(batches.select("transaction_number"), on="transaction_number", how="left_semi")
    next_items, next_history = move_rows(items, history, moved, "transaction_number")
    return next_items, next_history, batches


def run_archive(items: DataFrame, history: DataFrame, retired: DataFrame, out_folder: str,
                batch: int = BATCH, limit: int | None = None) -> DataFrame:
    """Write one archive run under the new folder ``out_folder``; returns rows moved per batch.

    Order of writes: the moved set (``moved``) is fixed first, then
    ``promotion_items_history``, then ``promotion_items``, then the batch
    report. Every later step reads the written moved set, so all steps agree
    on it even if the inputs are re-read.
    """
    spark = items.sparkSession
    batches = archive_batches(items, retired, batch, limit)
    write_table(batches, out_folder, "moved")
    fixed = scan_table(spark, out_folder, "moved")
    moved = items.join(fixed.select("transaction_number"), on="transaction_number", how="left_semi")
    next_items, next_history = move_rows(items, history, moved, "transaction_number")
    write_table(next_history, out_folder, "promotion_items_history")
    write_table(next_items, out_folder, "promotion_items")
    report = moved_counts(fixed)
    write_table(report, out_folder, "archive_batches")
    return scan_table(spark, out_folder, "archive_batches")


def overlap_items(items: DataFrame, history: DataFrame) -> DataFrame:
    """Live items whose number is also in history, and whether some history copy is identical."""
    cols = items.columns
    numbers = history.select("transaction_number").distinct()
    both = items.join(numbers, on="transaction_number", how="left_semi")
    same = history.select(*cols).dropDuplicates().withColumn("_same", F.lit(True))
    cond = [both[c].eqNullSafe(same[c]) for c in cols]
    joined = both.join(same, on=cond, how="left")
    return joined.select(*[both[c] for c in cols],
                         F.coalesce(F.col("_same"), F.lit(False)).alias("same_values"))


def code_usage(items: DataFrame, history: DataFrame, retired: DataFrame) -> DataFrame:
    """Items per code in live and history tables, and whether the code is retired."""
    counted = (items.select("promotion_code", F.lit(1).alias("l"), F.lit(0).alias("h"))
               .unionByName(history.select("promotion_code", F.lit(0).alias("l"), F.lit(1).alias("h")))
               .groupBy("promotion_code").agg(F.sum("l").cast("bigint").alias("live_items"),
                                              F.sum("h").cast("bigint").alias("history_items")))
    marks = retired.select("promotion_code").dropna().distinct().withColumn("_r", F.lit(True))
    return counted.join(marks, on="promotion_code", how="left").select(
        "promotion_code", "live_items", "history_items",
        F.coalesce(F.col("_r"), F.lit(False)).alias("retired"))


def code_backlog(items: DataFrame, retired: DataFrame, batch: int = BATCH,
                 limit: int | None = None) -> DataFrame:
    """Per retired code with live items: how many wait, how many this run moves, and in which batches."""
    chosen = select_retired(items, retired).select("transaction_number", "promotion_code")
    planned = chosen.join(archive_batches(items, retired, batch, limit), "transaction_number", "left")
    return planned.groupBy("promotion_code").agg(
        F.count(F.lit(1)).alias("live_items"),
        F.count("batch_number").alias("moved_this_run"),
        F.min("batch_number").alias("first_batch"),
        F.max("batch_number").alias("last_batch"))


# Folder-level entry points.

def _load(spark: SparkSession, folder: str):
    return (scan_table(spark, folder, "promotion_items"),
            scan_table(spark, folder, "promotion_items_history"),
            scan_table(spark, folder, "retired_codes"))


def select_retired_items_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    items, _, retired = _load(spark, folder)
    return select_retired(items, retired)


def count_retired_items_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    items, _, retired = _load(spark, folder)
    return count_retired(items, retired)


def archive_batches_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    items, _, retired = _load(spark, folder)
    return archive_batches(items, retired, limit=RUN_LIMIT)


def archive_moved_counts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    items, _, retired = _load(spark, folder)
    return moved_counts(archive_batches(items, retired, limit=RUN_LIMIT))


def _archived(spark: SparkSession, folder: str, limit: int | None) -> str:
    """Archive the tables of ``folder`` into a new folder beside the checkpoints."""
    out = work_folder(spark, "archive")
    run_archive(*_load(spark, folder), out, limit=limit)
    return out


def archive_retired_items_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, _archived(spark, folder, RUN_LIMIT), "promotion_items_history")


def archive_live_items_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return scan_table(spark, _archived(spark, folder, RUN_LIMIT), "promotion_items")


def archive_all_retired_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all retired items, and give both written tables with the ``place`` of each row."""
    out = _archived(spark, folder, limit=None)
    live, history = (scan_table(spark, out, name).select(F.lit(place).alias("place"), "*") for place, name in
                     (("live", "promotion_items"), ("history", "promotion_items_history")))
    return live.unionByName(history)


def missed_retired_items_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    items, _, retired = _load(spark, folder)
    return missed_retired(items, retired)


def archive_overlap_items_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    items, history, _ = _load(spark, folder)
    return overlap_items(items, history)


def promotion_code_usage_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return code_usage(*_load(spark, folder))


def archive_code_backlog_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    items, _, retired = _load(spark, folder)
    return code_backlog(items, retired, limit=RUN_LIMIT)
