"""Reports over the promotion and order tables.

All of them are single aggregations or joins that Spark pre-aggregates on the
map side; the two estimates use mergeable sketches (HyperLogLog++ for distinct
buyers, a quantile summary for percentiles), so a merchant or month with a
large share of the rows is summarised on every task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import days_before, ts_lit
from ..operators.components import connected_components
from ..sources.tables import scan_table, stored
from .params import DEFAULT_PROMOTION, QUALIFY_AS_OF, Promotion


def invoice_duplicates(invoices: DataFrame) -> DataFrame:
    """Invoice numbers posted more than once, with their buyer."""
    return (invoices.groupBy("invoice_number")
            .agg(F.min("customer_number").alias("customer_number"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") >= 2))


def merchant_invoices(invoices: DataFrame, contacts: DataFrame) -> DataFrame:
    """Each invoice once per merchant of its buyer, however often posted or listed."""
    group = contacts.select("customer_number", "merchant_id").distinct()
    unique = invoices.dropDuplicates(["invoice_number"])
    return group.join(unique, on="customer_number")


def merchant_daily_invoice_totals(invoices: DataFrame, contacts: DataFrame) -> DataFrame:
    return (merchant_invoices(invoices, contacts)
            .groupBy("merchant_id", F.to_date("invoice_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_invoices"), F.sum("invoice_amount").alias("total_amount")))


def tracker_status_summary(tracker: DataFrame) -> DataFrame:
    return tracker.groupBy("point_status", "active_date").agg(F.count(F.lit(1)).alias("n"))


def ledger_balance_by_customer(ledger: DataFrame) -> DataFrame:
    left = F.col("left_points").cast("bigint")
    return ledger.groupBy("customer_number", "country_code", "status").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("init_points").cast("bigint")).alias("init_total"),
        F.sum(left).alias("left_total"),
        F.coalesce(F.sum(F.when(left > 0, left)), F.lit(0).cast("bigint")).alias("positive_left"))


def negative_profile_balances(profile: DataFrame) -> DataFrame:
    return profile.where((F.col("pending_points") < 0) | (F.col("active_points") < 0))


def pending_points_reconciliation(profile: DataFrame, ledger: DataFrame,
                                  promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Customers whose in-country pending profile points differ from their pending courtesy rows.

    Both sides become (customer, amount) rows of one union, summed in one
    aggregation, so no outer join is needed.
    """
    prof = profile.where(F.col("country_code") == promo.country).select(
        "customer_number", F.coalesce(F.col("pending_points"), F.lit(0)).cast("bigint").alias("p"),
        F.lit(0).cast("bigint").alias("l"))
    led = ledger.where((F.col("event_type") == promo.courtesy_event) & (F.col("country_code") == promo.country)
                       & (F.col("status") == "P")).select(
        "customer_number", F.lit(0).cast("bigint").alias("p"), F.col("left_points").cast("bigint").alias("l"))
    sums = prof.unionByName(led).groupBy("customer_number").agg(
        F.sum("p").alias("profile_pending"), F.sum("l").alias("ledger_pending"))
    return (sums.where(F.col("profile_pending") != F.col("ledger_pending"))
            .withColumn("difference", F.col("profile_pending") - F.col("ledger_pending")))


def duplicate_merchant_awards(tracker: DataFrame) -> DataFrame:
    return (tracker.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("customer_number").alias("n_customers"),
        F.min("tracker_id").alias("first_tracker_id")).where(F.col("n_rows") >= 2))


def award_ledger_consistency(tracker: DataFrame, ledger: DataFrame,
                             promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Linked awards whose ledger row is missing, of another customer, not courtesy, or out of step."""
    links = tracker.where(F.col("point_trans_no").isNotNull()).select(
        "tracker_id", "customer_number", "point_trans_no", "point_status")
    rows = ledger.select(F.col("transaction_number").alias("point_trans_no"),
                         F.col("customer_number").alias("_cust"), "event_type", F.col("status").alias("_st"),
                         F.lit(True).alias("_found"))
    joined = links.join(rows, on="point_trans_no", how="left")
    problem = (F.when(F.col("_found").isNull(), F.lit("missing"))
               .when(~F.col("_cust").eqNullSafe(F.col("customer_number")), F.lit("other_customer"))
               .when(~F.col("event_type").eqNullSafe(F.lit(promo.courtesy_event)), F.lit("not_courtesy"))
               .when(((F.col("point_status") == "A") & ~F.col("_st").eqNullSafe(F.lit("A")))
                     | ((F.col("point_status") == "P") & ~F.col("_st").eqNullSafe(F.lit("P"))),
                     F.lit("state_mismatch")))
    return (joined.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("tracker_id", "point_trans_no", "problem"))


def approx_recent_buyers(invoices: DataFrame, contacts: DataFrame, as_of=QUALIFY_AS_OF,
                         days: int = 30, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct contacts per merchant who bought in the ``days`` before ``as_of``.

    Buyers are reduced to distinct customers first; each merchant's count is
    a HyperLogLog sketch of ``2 ** sketch_bits`` registers, merged across tasks
    and exact for merchants with few contacts.
    """
    buyers = (invoices.where((F.col("invoice_date") >= ts_lit(days_before(as_of, days)))
                             & (F.col("invoice_date") < ts_lit(as_of)))
              .select("customer_number").distinct())
    group = contacts.select("customer_number", "merchant_id")
    return (group.join(buyers, on="customer_number").groupBy("merchant_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_number", sketch_bits)).cast("double").alias("buyers_estimate")))


def invoice_amount_percentiles(invoices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per month: exact invoice count and approximate median, 90th and 99th percentile amounts."""
    unique = invoices.dropDuplicates(["invoice_number"])
    q = F.percentile_approx("invoice_amount", [0.5, 0.9, 0.99], accuracy)
    out = unique.groupBy(F.trunc(F.to_date("invoice_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_invoices"), q.alias("_q"))
    return out.select("month", "n_invoices", *[F.col("_q")[i].cast("decimal(19,4)").alias(n)
                                               for i, n in enumerate(["p50", "p90", "p99"])])


def promotion_return(tracker: DataFrame, contacts: DataFrame, invoices: DataFrame,
                     promo: Promotion = DEFAULT_PROMOTION, days_earlier: int = 28) -> DataFrame:
    """Per merchant, the cost of its activated awards and its contacts' purchases before and during the promotion.

    100 points cost 1. Returned invoices do not count; credits count as negative.
    """
    bought = merchant_invoices(invoices.where(F.coalesce("rma_number", F.lit(0)) == 0), contacts)
    begin, date = ts_lit(promo.begin), F.col("invoice_date")

    def total(period, name: str):
        amount = F.sum(F.when(period, F.col("invoice_amount"))).cast("decimal(29,4)")
        return F.coalesce(amount, F.lit(0).cast("decimal(29,4)")).alias(name)

    sums = bought.groupBy("merchant_id").agg(
        total((date >= ts_lit(days_before(promo.begin, days_earlier))) & (date < begin), "before_amount"),
        total((date >= begin) & (date <= ts_lit(promo.end)), "during_amount"))
    awards = tracker.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("n_awards"), F.count_if(F.col("point_status") == "A").alias("n_activated"))
    merchants = contacts.select("merchant_id").unionByName(tracker.select("merchant_id")).distinct()
    joined = merchants.join(awards, "merchant_id", "left").join(sums, "merchant_id", "left").fillna(0)
    return joined.select("merchant_id", "n_awards", "n_activated",
                         (F.col("n_activated") * F.lit(promo.points) / 100).cast("decimal(19,4)").alias("reward_cost"),
                         "before_amount", "during_amount")


def linked_merchant_awards(contacts: DataFrame, tracker: DataFrame) -> DataFrame:
    """Groups of merchants linked through shared contacts that hold several awards together.

    Each merchant is tied to the lowest merchant of every contact they share, which links the same
    groups as all pairs would, with one edge for each contact row.
    """
    pairs = contacts.select("customer_number", "merchant_id").distinct()
    lowest = pairs.groupBy("customer_number").agg(F.min("merchant_id").alias("a"), F.max("merchant_id").alias("b")) \
        .where("a < b").select("customer_number", "a")
    groups = stored(connected_components(pairs.join(lowest, "customer_number").select("a", F.col("merchant_id").alias("b")))
                    .select(F.col("node").alias("merchant_id"), F.col("component").alias("group_id")))
    awards = tracker.join(groups, "merchant_id").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("n_awards"), F.count_if(F.col("point_status") == "A").alias("n_activated")) \
        .where("n_awards > 1")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("n_merchants"))
    people = pairs.join(groups.join(awards.select("group_id"), "group_id", "left_semi"), "merchant_id").select("group_id", "customer_number").distinct().groupBy("group_id") \
        .agg(F.count(F.lit(1)).alias("n_contacts"))
    return awards.join(sizes, "group_id").join(people, "group_id").select(
        "group_id", "n_merchants", "n_contacts", "n_awards", "n_activated")


# Folder-level entry points.

def linked_merchant_awards_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return linked_merchant_awards(scan_table(spark, folder, "merchant_contact"), scan_table(spark, folder, "award_tracker"))


def promotion_return_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_return(*(scan_table(spark, folder, n) for n in ("award_tracker", "merchant_contact", "invoice")))


def invoice_duplicates_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_duplicates(scan_table(spark, folder, "invoice"))


def merchant_daily_invoice_totals_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return merchant_daily_invoice_totals(scan_table(spark, folder, "invoice"),
                                         scan_table(spark, folder, "merchant_contact"))


def tracker_status_summary_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return tracker_status_summary(scan_table(spark, folder, "award_tracker"))


def ledger_balance_by_customer_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return ledger_balance_by_customer(scan_table(spark, folder, "point_ledger"))


def negative_profile_balances_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return negative_profile_balances(scan_table(spark, folder, "customer_profile"))


def pending_points_reconciliation_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return pending_points_reconciliation(scan_table(spark, folder, "customer_profile"),
                                         scan_table(spark, folder, "point_ledger"))


def duplicate_merchant_awards_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_merchant_awards(scan_table(spark, folder, "award_tracker"))


def award_ledger_consistency_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return award_ledger_consistency(scan_table(spark, folder, "award_tracker"),
                                    scan_table(spark, folder, "point_ledger"))


def approx_recent_buyers_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return approx_recent_buyers(scan_table(spark, folder, "invoice"),
                                scan_table(spark, folder, "merchant_contact"))


def invoice_amount_percentiles_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return invoice_amount_percentiles(scan_table(spark, folder, "invoice"))


