"""The delivery backfill as a stream over appended notice files.

The backfill is a per-row rule, so the stream needs no state: each
micro-batch is classified and its fills and rejects are written to two
tables. Both land in a folder named by the batch id and are overwritten if
the batch is replayed after a failure, so a restart never duplicates an id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.backfill import classify
from .feeds import run_until_caught_up, scratch_run, table_feed


def run_backfill_stream(feed: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = True):
    """Write ``fills`` (id, delivery_time) and ``rejects`` (id, reason) under ``out_path``."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        tagged = classify(batch).select("id", "outcome", "reason", "fill").persist()
        try:
            (tagged.where(F.col("outcome") == "filled").select("id", F.col("fill").alias("delivery_time"))
             .write.mode("overwrite").parquet(f"{out_path}/fills/batch={batch_id}"))
            (tagged.where(F.col("outcome") == "rejected").select("id", "reason")
             .write.mode("overwrite").parquet(f"{out_path}/rejects/batch={batch_id}"))
        finally:
            tagged.unpersist()

    writer = feed.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stream_output(spark: SparkSession, out_path: str, name: str = "fills") -> DataFrame:
    df = spark.read.parquet(f"{out_path}/{name}")
    return df.drop("batch")


def backfill_delivery_stream_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_run(spark, "backfill")
    run_until_caught_up(run_backfill_stream(table_feed(spark, folder, "mail_report"), run + "/out",
                                            run + "/ckpt"))
    return read_stream_output(spark, run + "/out")
