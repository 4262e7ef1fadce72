"""Streams over appended files: final answers equal the batch answers, also across a restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from ledgerloom.plans import promotion as P
from ledgerloom.plans.params import PromotionTables
from ledgerloom.sources.tables import scan_table
from ledgerloom.streaming import backfill as SB
from ledgerloom.streaming import invoices as SI
from ledgerloom.streaming.feeds import read_feed


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_into_feed(df, feed, parts, key):
    """Write ``df`` as ``parts`` files, in key order, so a stream sees them arrive one by one."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{feed}/part{i:03d}")


def test_invoice_dedup_survives_restart(spark, sf_mid, scratch):
    inv = scan_table(spark, sf_mid, "invoice")
    # Repost a slice of invoices in a later file, far from the originals.
    reposted = inv.orderBy("invoice_number").limit(50)
    feed = scratch + "/feed"
    _split_into_feed(inv, feed, 4, "invoice_number")
    files = sorted(os.listdir(feed))
    stream = read_feed(spark, feed + "/*", inv.schema, max_files_per_trigger=1)
    out, ckpt = scratch + "/out", scratch + "/ckpt"
    SI.run_invoice_dedup(stream, out, ckpt).awaitTermination()
    reposted.coalesce(1).write.parquet(f"{feed}/part999")
    stream = read_feed(spark, feed + "/*", inv.schema, max_files_per_trigger=1)
    SI.run_invoice_dedup(stream, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert len(files) == 4
    assert got.count() == got.select("invoice_number").distinct().count()
    _same(got, inv.distinct())


def test_qualifying_stream_equals_batch(spark, sf_mid, scratch):
    tables = PromotionTables.load(spark, sf_mid)
    feed = scratch + "/feed"
    _split_into_feed(tables.invoices, feed, 3, "invoice_number")
    groups = SI.merchant_groups(tables)
    stream = read_feed(spark, feed + "/*", tables.invoices.schema, max_files_per_trigger=1)
    SI.run_qualifying_stream(stream, groups, scratch + "/answer", scratch + "/ckpt").awaitTermination()
    # Restart with the same checkpoint after one more (repeated) file arrives.
    tables.invoices.limit(200).coalesce(1).write.parquet(f"{feed}/part999")
    stream = read_feed(spark, feed + "/*", tables.invoices.schema, max_files_per_trigger=1)
    SI.run_qualifying_stream(stream, groups, scratch + "/answer", scratch + "/ckpt").awaitTermination()
    _same(spark.read.parquet(scratch + "/answer"), P.qualifying_merchants_from_folder(spark, sf_mid))


@pytest.mark.parametrize("fn", [SI.invoice_stream_dedup_from_folder, SI.qualifying_merchants_stream_from_folder,
                                SB.backfill_delivery_stream_from_folder])
def test_folder_entry_points_run(spark, sf_small, fn):
    assert fn(spark, sf_small).count() >= 0
