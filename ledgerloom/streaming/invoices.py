"""Invoice feeds: de-duplication, and the day's qualifying merchants kept current.

Reposted invoices can arrive any time later, so de-duplication keeps every
invoice number seen in the state store (RocksDB, checkpointed with the
query); no watermark may drop them. The output is a Parquet file sink, whose
commit log makes each micro-batch land exactly once across restarts.

The qualifying-merchant stream joins each new invoice with the (static)
contacts of merchants that have a recently enrolled customer, keeps each
invoice once per merchant, and aggregates per merchant in the state store;
each micro-batch rewrites the current answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.filters import within_last_days_condition
from ..plans.params import DEFAULT_PROMOTION, QUALIFY_AS_OF, Promotion, PromotionTables
from ..plans.promotion import INVOICE_COLUMNS, enrolled_customers
from ..session import cut_lineage
from .feeds import run_until_caught_up, scratch_run, table_feed


def dedupe_invoices(feed: DataFrame) -> DataFrame:
    return feed.dropDuplicates(["invoice_number"])


def run_invoice_dedup(feed: DataFrame, out_path: str, checkpoint_path: str, available_now: bool = True):
    """Write distinct invoices from ``feed`` to the Parquet table ``out_path``.

    With ``available_now`` the query processes what is present and stops;
    starting it again with the same checkpoint resumes where it stopped.
    """
    writer = (dedupe_invoices(feed).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(out_path)


def merchant_groups(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION,
                    as_of=QUALIFY_AS_OF) -> DataFrame:
    """Contacts of merchants with a recently enrolled customer: ``(customer_number, merchant_id)``.

    The stream joins every micro-batch with this table, so callers should
    materialise it (``cut_lineage``) before starting the query.
    """
    enrolled = enrolled_customers(tables.accounts, tables.customers, tables.contacts, tables.tracker, promo)
    eligible = (enrolled.where(within_last_days_condition("enrolled_date", promo.enrol_days, as_of))
                .select("merchant_id").distinct())
    return tables.contacts.select("customer_number", "merchant_id").distinct().join(
        eligible, "merchant_id", "left_semi")


def qualifying_totals(feed: DataFrame, groups: DataFrame, promo: Promotion = DEFAULT_PROMOTION,
                      as_of=QUALIFY_AS_OF) -> DataFrame:
    """Streaming per-merchant totals of recent invoices, each invoice once per merchant."""
    recent = feed.where(within_last_days_condition("invoice_date", promo.invoice_days, as_of))
    matched = recent.select(*INVOICE_COLUMNS).join(groups, "customer_number")
    unique = matched.dropDuplicates(["merchant_id", "invoice_number"])
    return unique.groupBy("merchant_id").agg(
        F.min("invoice_number").alias("first_invoice_number"),
        F.sum("invoice_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("n_invoices"))


def run_qualifying_stream(feed: DataFrame, groups: DataFrame, answer_path: str, checkpoint_path: str,
                          promo: Promotion = DEFAULT_PROMOTION, as_of=QUALIFY_AS_OF,
                          available_now: bool = True):
    """Keep ``answer_path`` equal to the qualifying merchants of all invoices seen so far."""
    totals = qualifying_totals(feed, groups, promo, as_of)

    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.where(F.col("total_amount") > F.lit(promo.min_total))
         .select("merchant_id", "first_invoice_number", "total_amount", "n_invoices")
         .write.mode("overwrite").parquet(answer_path))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Folder-level entry points: stream the folder's table to the end, then read the result.

def invoice_stream_dedup_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_run(spark, "invoice-dedup")
    run_until_caught_up(run_invoice_dedup(table_feed(spark, folder, "invoice"), run + "/out", run + "/ckpt"))
    return spark.read.parquet(run + "/out").select(*INVOICE_COLUMNS)


def qualifying_merchants_stream_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    run = scratch_run(spark, "qualifying")
    # The static side is re-read by every micro-batch; materialise its joins once.
    groups = cut_lineage(merchant_groups(PromotionTables.load(spark, folder)))
    run_until_caught_up(run_qualifying_stream(table_feed(spark, folder, "invoice"), groups,
                                              run + "/answer", run + "/ckpt"))
    return spark.read.parquet(run + "/answer")
