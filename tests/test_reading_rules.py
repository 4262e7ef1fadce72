"""Payloads, dates, guides and counts that are easy to read wrongly; all inputs are made up."""

import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from ledgerloom.functions.dates import parse_datetime
from ledgerloom.functions.xlsx import _text_of
from ledgerloom.plans.reports import approx_recent_buyers
from ledgerloom.sources.tables import scan_table, write_table
from ledgerloom.streaming.feeds import run_until_caught_up, table_feed


def test_times_are_kept_when_the_session_zone_changes_its_clock(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        frame = spark.createDataFrame([("3/14/2021 2:30:00 AM",), ("1/2/1800 1:00:00 PM",), ("13/1/2021",)], "t string")
        got = [r[0] for r in frame.select(parse_datetime(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2021-03-14 02:30:00", "1800-01-02 13:00:00", None]


def test_phonetic_guides_are_left_out():
    item = ET.fromstring("<si><r><t>カナ</t></r><r><t>漢字</t></r><rPh sb='0' eb='2'><t>カナ</t></rPh></si>")
    assert _text_of(item) == "カナ漢字"


def test_small_merchants_are_counted_exactly(spark):
    contacts = spark.range(200_000).select(F.col("id").alias("customer_number"), (F.col("id") % 20_000).alias("merchant_id"))
    invoices = contacts.select("customer_number", F.expr("timestamp_ntz'2021-03-09 00:00:00'").alias("invoice_date"))
    got = approx_recent_buyers(invoices, contacts).where(F.round("buyers_estimate") != 10)
    assert got.count() == 0


def test_feed_reads_a_table_that_is_a_folder(spark, scratch):
    write_table(spark.range(50).repartition(3), scratch, "numbers")
    out = scratch + "/out"
    run_until_caught_up(table_feed(spark, scratch, "numbers").writeStream.trigger(availableNow=True)
                        .option("checkpointLocation", scratch + "/ckpt").start(out, format="parquet"))
    assert spark.read.parquet(out).count() == 50 == scan_table(spark, scratch, "numbers").count()
