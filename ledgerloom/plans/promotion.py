"""Qualification: which merchants earn a courtesy award today, and on which invoice.

A merchant qualifies when a customer of it registered and enrolled in the
rewards programme during the promotion period, and the merchant's contacts
together bought more than the minimum recently. Each qualifying merchant not
yet tracked gets one new award row, for the buyer of its lowest recent invoice.

The plan avoids the contact fan-out of applying the rules literally: an invoice is
counted once per merchant, and the merchants with a recently enrolled
customer are reduced to a distinct key set before contacts are joined in, so
a merchant with many contacts and many enrolments costs ``contacts +
enrolments`` rows, not their product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import ts_lit
from ..operators.filters import within_last_days_condition, within_period
from ..operators.joins import exclude_existing
from ..operators.ordering import assign_ids
from ..session import cut_lineage
from ..sources.tables import append_rows, scan_table, work_folder, write_table
from .params import DEFAULT_PROMOTION, QUALIFY_AS_OF, SETTLE_AS_OF, Promotion, PromotionTables

INVOICE_COLUMNS = ["invoice_number", "customer_number", "invoice_amount", "invoice_date",
                   "so_number", "rma_number"]
TRACKER_COLUMNS = ["tracker_id", "customer_number", "merchant_id", "entered_date", "enrolled_date",
                   "qualify_invoice_number", "invoice_date", "so_number", "country_code",
                   "point_status", "active_date", "point_trans_no", "memo", "in_date", "in_user",
                   "last_edit_date", "last_edit_user"]


def enrolled_customers(accounts: DataFrame, customers: DataFrame, contacts: DataFrame,
                       tracker: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Active in-country members who registered and enrolled in the period, not yet tracked.

    One row per distinct (customer_number, merchant_id, enrolled_date, entered_date).
    """
    members = within_period(accounts.where(promo.membership()), "in_date", promo.begin, promo.end).select(
        "customer_number", F.col("in_date").alias("enrolled_date"))
    registered = within_period(customers, "entered_date", promo.begin, promo.end).select(
        "customer_number", "entered_date")
    joined = (members.join(registered, on="customer_number")
              .join(contacts.select("customer_number", "merchant_id"), on="customer_number"))
    joined = exclude_existing(joined, tracker, "customer_number")
    return joined.select("customer_number", "merchant_id", "enrolled_date", "entered_date").distinct()


def merchant_group_members(enrolled: DataFrame, contacts: DataFrame) -> DataFrame:
    """Every contact of an enrolled customer's merchant, inheriting that customer's dates."""
    heads = enrolled.select("merchant_id", "enrolled_date", "entered_date").distinct()
    group = contacts.select("customer_number", "merchant_id").distinct()
    return group.join(heads, on="merchant_id").select(
        "customer_number", "merchant_id", "enrolled_date", "entered_date")


def recent_invoices(invoices: DataFrame, as_of=QUALIFY_AS_OF, days: int = 1) -> DataFrame:
    """Invoices dated on or after ``days`` days before the run's date; each number once."""
    return (invoices.where(within_last_days_condition("invoice_date", days, as_of))
            .dropDuplicates(["invoice_number"]))


def valid_memberships(accounts: DataFrame, as_of, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Memberships that are active, in-country and valid at ``as_of``; repeats kept."""
    t = ts_lit(as_of)
    return accounts.where(promo.membership() & (F.col("start_date") <= t) & (F.col("expiration_date") >= t))


def member_recent_invoices(invoices: DataFrame, contacts: DataFrame, enrolled: DataFrame,
                           promo: Promotion = DEFAULT_PROMOTION, as_of=QUALIFY_AS_OF) -> DataFrame:
    """Recent invoices of the contacts of merchants with a recently enrolled customer.

    One row per (merchant_id, invoice_number): contacts are distinct per
    merchant and invoices distinct per number, and an invoice has one buyer.
    """
    eligible = (enrolled.where(within_last_days_condition("enrolled_date", promo.enrol_days, as_of))
                .select("merchant_id").distinct())
    group = contacts.select("customer_number", "merchant_id").distinct().join(
        eligible, on="merchant_id", how="left_semi")
    recent = recent_invoices(invoices, as_of, promo.invoice_days).select(*INVOICE_COLUMNS)
    return group.join(recent, on="customer_number").select("merchant_id", *INVOICE_COLUMNS)


def merchant_totals(recent: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Per merchant: total, count, lowest invoice and that invoice's row (``winner``).

    Only merchants whose total is strictly above the minimum are kept. The
    winner is a ``min`` over a struct led by the invoice number, computed in
    the same aggregation, so the invoices are not read a second time.
    """
    return (recent.groupBy("merchant_id").agg(
        F.min("invoice_number").alias("first_invoice_number"),
        F.sum("invoice_amount").alias("total_amount"),
        F.count(F.lit(1)).alias("n_invoices"),
        F.min(F.struct(*[F.col(c) for c in INVOICE_COLUMNS])).alias("winner"))
        .where(F.col("total_amount") > F.lit(promo.min_total)))


def qualifying_merchants(recent: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    return merchant_totals(recent, promo).select("merchant_id", "first_invoice_number",
                                                 "total_amount", "n_invoices")


def winning_invoices(recent: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """The full row of each qualifying merchant's lowest recent invoice."""
    return merchant_totals(recent, promo).select(
        "merchant_id", *[F.col(f"winner.{c}").alias(c) for c in INVOICE_COLUMNS])


def next_id(df: DataFrame, col: str) -> int:
    """One above the largest ``col`` (1 for an empty table): a single scalar aggregate."""
    top = df.agg(F.max(col)).first()[0]
    return (top or 0) + 1


def qualify_awards(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION,
                   as_of=QUALIFY_AS_OF) -> DataFrame:
    """New award rows: one per qualifying merchant that has no award row yet.

    The buyer, invoice and dates come from the merchant's winning invoice;
    the enrolment dates are the earliest recent enrolment among the merchant's
    enrolled customers (which every contact of the merchant inherits).
    ``tracker_id`` continues the tracker's numbering in ``merchant_id`` order.
    """
    enrolled = enrolled_customers(tables.accounts, tables.customers, tables.contacts,
                                  tables.tracker, promo)
    recent = member_recent_invoices(tables.invoices, tables.contacts, enrolled, promo, as_of)
    winners = exclude_existing(merchant_totals(recent, promo), tables.tracker, "merchant_id")
    dates = (enrolled.where(within_last_days_condition("enrolled_date", promo.enrol_days, as_of))
             .groupBy("merchant_id").agg(F.min(F.struct("enrolled_date", "entered_date")).alias("d")))
    rows = winners.join(dates, on="merchant_id").select(
        F.col("winner.customer_number").alias("customer_number"), "merchant_id",
        F.col("d.entered_date").alias("entered_date"), F.col("d.enrolled_date").alias("enrolled_date"),
        F.col("winner.invoice_number").alias("qualify_invoice_number"),
        F.col("winner.invoice_date").alias("invoice_date"),
        F.col("winner.so_number").alias("so_number"),
        F.lit(promo.country).alias("country_code"),
        ts_lit(as_of).alias("in_date"), F.lit(promo.tracker_user).alias("in_user"))
    # One row per new award: materialise it once, so numbering does not rerun the joins.
    rows = cut_lineage(rows)
    if rows.isEmpty():
        return append_rows(tables.tracker.limit(0), rows).select(*TRACKER_COLUMNS)
    rows = assign_ids(rows, "merchant_id", id_col="tracker_id", start=next_id(tables.tracker, "tracker_id"))
    return append_rows(tables.tracker.limit(0), rows).select(*TRACKER_COLUMNS)


def promotion_funnel(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION,
                     as_of=QUALIFY_AS_OF) -> DataFrame:
    """One row of stage sizes: enrolled, members, recent invoices, qualifying, new awards."""
    enrolled = enrolled_customers(tables.accounts, tables.customers, tables.contacts,
                                  tables.tracker, promo)
    members = (tables.contacts.join(enrolled.select("merchant_id").distinct(), on="merchant_id",
                                    how="left_semi"))
    recent = member_recent_invoices(tables.invoices, tables.contacts, enrolled, promo, as_of)
    qualifying = merchant_totals(recent, promo)
    new_awards = exclude_existing(qualifying, tables.tracker, "merchant_id")
    parts = [
        enrolled.agg(F.count_distinct("customer_number").alias("n_enrolled")),
        members.agg(F.count_distinct("customer_number").alias("n_members")),
        recent.agg(F.count(F.lit(1)).alias("n_recent_invoices")),
        qualifying.agg(F.count(F.lit(1)).alias("n_qualifying")),
        new_awards.agg(F.count(F.lit(1)).alias("n_new_awards")),
    ]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p, allowMissingColumns=True)
    names = ["n_enrolled", "n_members", "n_recent_invoices", "n_qualifying", "n_new_awards"]
    return combined.agg(*[F.max(n).cast("bigint").alias(n) for n in names])


def literal_qualified_rows(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION,
                           as_of=QUALIFY_AS_OF) -> DataFrame:
    """Qualification by the literal rules, without removing repeated rows.

    Literally, every (enrolled row x contact row) pair is a member row, every
    matching invoice row (repeats included) is counted once per member row,
    and the insert pairs member rows with winning rows. Instead of emitting
    those products, each distinct result row carries ``copies``, the number
    of times the literal rules insert it, and the qualifying sums are weighted
    by the same multiplicities. Rows with ``copies`` expanded give exactly the
    literal multiset.
    """
    enrolled_rows = (within_period(
        tables.accounts.where(promo.membership()),
        "in_date", promo.begin, promo.end).select("customer_number", F.col("in_date").alias("enrolled_date"))
        .join(within_period(tables.customers, "entered_date", promo.begin, promo.end)
              .select("customer_number", "entered_date"), on="customer_number")
        .join(tables.contacts.select("customer_number", "merchant_id"), on="customer_number"))
    enrolled_rows = exclude_existing(enrolled_rows, tables.tracker, "customer_number")
    # Enrolled rows per (merchant, dates), with their multiplicity.
    heads = enrolled_rows.groupBy("merchant_id", "enrolled_date", "entered_date").agg(
        F.count(F.lit(1)).alias("head_n"))
    contact_n = tables.contacts.groupBy("customer_number", "merchant_id").agg(
        F.count(F.lit(1)).alias("contact_n"))
    # Member rows (customer, merchant, dates) with multiplicity head_n * contact_n.
    members = contact_n.join(heads, on="merchant_id").withColumn(
        "member_n", F.col("head_n") * F.col("contact_n"))
    recent_members = (members.where(within_last_days_condition("enrolled_date", promo.enrol_days, as_of))
                      .groupBy("customer_number", "merchant_id")
                      .agg(F.sum("member_n").alias("weight")))
    invoice_rows = (tables.invoices.where(within_last_days_condition("invoice_date", promo.invoice_days, as_of))
                    .groupBy(*INVOICE_COLUMNS).agg(F.count(F.lit(1)).alias("invoice_n")))
    all_invoice = invoice_rows.join(recent_members, on="customer_number").withColumn(
        "row_n", F.col("invoice_n") * F.col("weight"))
    mins = (all_invoice.groupBy("merchant_id")
            .agg(F.min("invoice_number").alias("invoice_number"),
                 F.sum(F.col("invoice_amount") * F.col("row_n")).alias("weighted_total"))
            .where(F.col("weighted_total") > F.lit(promo.min_total))
            .groupBy("invoice_number").agg(F.count(F.lit(1)).alias("merchants_n")))
    # Winning rows join on the invoice number only, so one that several merchants share as their
    # lowest is paired once for each of them.
    win = all_invoice.join(mins, on="invoice_number").groupBy(
        "invoice_number", "customer_number", "invoice_date", "so_number", "merchant_id").agg(
        F.sum(F.col("row_n") * F.col("merchants_n")).alias("win_n"))
    member_rows = members.groupBy("customer_number", "merchant_id", "enrolled_date", "entered_date").agg(
        F.sum("member_n").alias("member_n"))
    paired = member_rows.alias("c").join(win.alias("i"), on="customer_number")
    paired = paired.join(tables.tracker.select(F.col("merchant_id").alias("c_merchant")).distinct(),
                         on=F.col("c.merchant_id") == F.col("c_merchant"), how="left_anti")
    rows = paired.select(
        "customer_number", F.col("c.entered_date").alias("entered_date"),
        F.col("c.enrolled_date").alias("enrolled_date"),
        F.col("i.invoice_number").alias("qualify_invoice_number"),
        F.col("i.invoice_date").alias("invoice_date"), F.lit(promo.country).alias("country_code"),
        ts_lit(as_of).alias("in_date"), F.lit(promo.tracker_user).alias("in_user"),
        F.col("i.merchant_id").alias("merchant_id"), F.col("i.so_number").alias("so_number"),
        (F.col("c.member_n") * F.col("i.win_n")).alias("copies"))
    return rows.groupBy(*[c for c in rows.columns if c != "copies"]).agg(F.sum("copies").alias("copies"))


# Folder-level entry points: read the tables of ``folder`` and run one step.

def enrolled_customers_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = PromotionTables.load(spark, folder)
    return enrolled_customers(t.accounts, t.customers, t.contacts, t.tracker)


def merchant_group_members_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = PromotionTables.load(spark, folder)
    enrolled = enrolled_customers(t.accounts, t.customers, t.contacts, t.tracker)
    return merchant_group_members(enrolled, t.contacts)


def member_recent_invoices_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = PromotionTables.load(spark, folder)
    enrolled = enrolled_customers(t.accounts, t.customers, t.contacts, t.tracker)
    return member_recent_invoices(t.invoices, t.contacts, enrolled)


def qualifying_merchants_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return qualifying_merchants(member_recent_invoices_from_folder(spark, folder))


def winning_invoices_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return winning_invoices(member_recent_invoices_from_folder(spark, folder))


def qualify_awards_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tracker with the new awards as a new version, and give the rows that it gained."""
    tables = PromotionTables.load(spark, folder)
    out = work_folder(spark, "qualified")
    write_table(tables.tracker.unionByName(qualify_awards(tables)), out, "award_tracker")
    return scan_table(spark, out, "award_tracker").where(F.col("tracker_id") >= next_id(tables.tracker, "tracker_id"))


def qualify_awards_literal_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return literal_qualified_rows(PromotionTables.load(spark, folder))


def promotion_funnel_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return promotion_funnel(PromotionTables.load(spark, folder))


def recent_invoices_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = PromotionTables.load(spark, folder)
    return recent_invoices(t.invoices).select(*INVOICE_COLUMNS)


def valid_memberships_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return valid_memberships(PromotionTables.load(spark, folder).accounts, SETTLE_AS_OF)
