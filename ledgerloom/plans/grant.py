"""Granting: pending courtesy points for new awards.

New awards are tracker rows with no status yet. A customer who already holds a
pending courtesy row in the ledger is skipped (the award stays new), and a
customer is granted at most once per run, on the lowest ``tracker_id``. Each
grant appends a pending ledger row, marks the tracker row pending with its due
day, and credits the customer's pending balance, creating a profile if the
customer has none.

Rather than one award at a time, the three writes here are
three set-based joins keyed by tracker, transaction and customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import adjust_or_zero
from ..functions.dates import ts_lit
from ..operators.joins import exclude_existing
from ..operators.mutations import first_by, new_value, replace_key_groups, tag_rows, update_by_key
from ..operators.ordering import assign_ids, first_per_key
from ..session import cut_lineage
from ..sources.tables import append_rows, scan_table, stored, work_folder, write_table
from .params import DEFAULT_PROMOTION, QUALIFY_AS_OF, Promotion, PromotionTables
from .promotion import next_id

PROFILE_ORDER = ["in_date", "company_code", "pending_points", "active_points",
                 "points_last_expire_date", "in_user", "last_edit_date", "last_edit_user"]


def pending_courtesy(ledger: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Ledger rows that block a new grant: pending courtesy points in the country."""
    return ledger.where((F.col("event_type") == promo.courtesy_event) & (F.col("country_code") == promo.country)
                        & (F.col("status") == "P"))


def new_award_worklist(tracker: DataFrame, ledger: DataFrame,
                       promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Awards this run grants, numbered by ``position`` in ``tracker_id`` order."""
    fresh = tracker.where(F.col("point_status").isNull()).select(
        "tracker_id", "customer_number", "qualify_invoice_number", "invoice_date", "so_number")
    fresh = exclude_existing(fresh, pending_courtesy(ledger, promo), "customer_number")
    # One row per granted customer: materialise it once, so numbering does not rerun the joins.
    firsts = cut_lineage(first_per_key(fresh, "customer_number", "tracker_id"))
    if firsts.isEmpty():
        return firsts.withColumn("position", F.lit(None).cast("bigint"))
    return assign_ids(firsts, "tracker_id", id_col="position")


def blocked_customers(tracker: DataFrame, ledger: DataFrame,
                      promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """New awards skipped because the customer already holds pending courtesy rows."""
    blocks = pending_courtesy(ledger, promo).groupBy("customer_number").agg(
        F.min("transaction_number").alias("blocking_transaction"),
        F.count(F.lit(1)).alias("n_blocking"))
    return (tracker.where(F.col("point_status").isNull()).select("tracker_id", "customer_number")
            .join(blocks, on="customer_number").select("tracker_id", "customer_number",
                                                      "blocking_transaction", "n_blocking"))


def latest_courtesy_transaction(ledger: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Highest courtesy transaction per customer in the country, any status."""
    return (ledger.where((F.col("event_type") == promo.courtesy_event) & (F.col("country_code") == promo.country))
            .groupBy("customer_number").agg(F.max("transaction_number").alias("transaction_number"),
                                            F.count(F.lit(1)).alias("n_rows")))


def granted_awards(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """The worklist with each award's new ledger ``transaction_number``."""
    work = new_award_worklist(tables.tracker, tables.ledger, promo)
    if work.isEmpty():
        return work.withColumn("transaction_number", F.lit(None).cast("bigint"))
    start = next_id(tables.ledger, "transaction_number")
    return work.withColumn("transaction_number", F.col("position") + F.lit(start - 1))


def ledger_rows(granted: DataFrame, ledger: DataFrame, promo: Promotion = DEFAULT_PROMOTION,
                as_of=QUALIFY_AS_OF) -> DataFrame:
    """The pending courtesy rows the grants append to the ledger."""
    now = ts_lit(as_of)
    day = F.to_date("invoice_date")
    rows = granted.select(
        "transaction_number", F.lit(promo.account_id).alias("pt_acct_id"), "customer_number",
        F.lit(promo.points).alias("init_points"), F.lit(promo.points).alias("left_points"),
        "so_number", F.lit("").alias("item_number"), F.lit(0).alias("combo_id"), F.lit(0).alias("qty"),
        F.lit("P").alias("status"), now.alias("so_date"),
        F.col("qualify_invoice_number").alias("invoice_number"), day.alias("invoice_date"),
        F.lit(promo.courtesy_event).alias("event_type"), F.lit(0).alias("steps"),
        F.lit(promo.country).alias("country_code"), F.lit(promo.company).alias("company_code"),
        F.lit(promo.ledger_memo).alias("memo"),
        F.date_add(day, promo.activate_days).alias("activate_date"),
        F.date_add(day, promo.expire_days).alias("expire_date"),
        now.alias("in_date"), F.lit(promo.job_user).alias("in_user"),
        now.alias("last_edit_date"), F.lit(promo.edit_user).alias("last_edit_user"))
    return append_rows(ledger.limit(0), rows)


def tracker_after_grant(tracker: DataFrame, granted: DataFrame,
                        promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Granted rows become pending, with due day, ledger link and the grant memo."""
    updates = granted.select("tracker_id", "transaction_number", "invoice_date")
    return update_by_key(tracker, updates, "tracker_id", {
        "point_status": F.lit("P"),
        "active_date": F.date_add(F.to_date(new_value("invoice_date")), promo.activate_days),
        "point_trans_no": new_value("transaction_number"),
        "memo": F.lit(promo.grant_memo),
    })


def profile_after_grant(profile: DataFrame, granted: DataFrame, promo: Promotion = DEFAULT_PROMOTION,
                        as_of=QUALIFY_AS_OF) -> DataFrame:
    """Credit pending points on one in-country profile per granted customer, or add one.

    Only the profiles of granted customers are rewritten; among a customer's
    in-country rows the first by :data:`PROFILE_ORDER` is credited, and of
    identical rows exactly one.
    """
    now = ts_lit(as_of)
    keys = ["customer_number", "country_code"]
    customers = granted.select("customer_number").withColumn("country_code", F.lit(promo.country))
    touched = cut_lineage(tag_rows(profile.join(customers, on=keys, how="left_semi")))
    chosen = first_by(touched, keys, PROFILE_ORDER).select("_rid", F.lit(True).alias("_first"))
    marked = touched.join(chosen, on="_rid", how="left")
    first = F.col("_first").isNotNull()
    credited = marked.select(*[
        F.when(first, adjust_or_zero("pending_points", promo.points)).otherwise(F.col(c)).alias(c)
        if c == "pending_points" else
        F.when(first, now).otherwise(F.col(c)).alias(c) if c == "last_edit_date" else
        F.when(first, F.lit(promo.edit_user)).otherwise(F.col(c)).alias(c) if c == "last_edit_user" else
        F.col(c) for c in profile.columns])
    missing = customers.join(touched.select("customer_number").distinct(), on="customer_number",
                             how="left_anti")
    created = missing.select(
        "customer_number", "country_code", F.lit(promo.company).alias("company_code"),
        F.lit(promo.points).alias("pending_points"), now.alias("in_date"),
        F.lit(promo.job_user).alias("in_user"), now.alias("last_edit_date"),
        F.lit(promo.edit_user).alias("last_edit_user"))
    return append_rows(replace_key_groups(profile, credited, keys), created)


def profile_choice(tracker: DataFrame, ledger: DataFrame, profiles: DataFrame,
                   promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """The in-country profile that each granted customer's points go to, as it stands before the credit.

    It is the first by :data:`PROFILE_ORDER`, nulls first, so the order of the rows does not matter.
    ``n_profiles`` counts the customer's profiles, repeats included. Customers without one are absent.
    """
    granted = exclude_existing(tracker.where(F.col("point_status").isNull()).select("customer_number").distinct(),
                               pending_courtesy(ledger, promo), "customer_number")
    own = profiles.where(F.col("country_code") == promo.country).join(granted, "customer_number", "left_semi")
    chosen = own.groupBy("customer_number").agg(F.min(F.struct(*PROFILE_ORDER)).alias("first"),
                                                F.count(F.lit(1)).alias("n_profiles"))
    shown = [c for c in profiles.columns if c in PROFILE_ORDER]
    return chosen.select("customer_number", *[F.col("first")[c].alias(c) for c in shown], "n_profiles",
                         adjust_or_zero("first.pending_points", promo.points).alias("new_pending_points"))


def tables_after_grant(tables: PromotionTables, granted: DataFrame, promo: Promotion = DEFAULT_PROMOTION,
                       as_of=QUALIFY_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(tracker, ledger, profile)`` with the granted awards written to them."""
    return (tracker_after_grant(tables.tracker, granted, promo),
            tables.ledger.unionByName(ledger_rows(granted, tables.ledger, promo, as_of)),
            profile_after_grant(tables.profile, granted, promo, as_of))


def grant_pending(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION,
                  as_of=QUALIFY_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """``(tracker, ledger, profile, new_ledger_rows)`` after granting.

    Only the granted set (one row per grant) is materialised; the three
    tables are the old tables joined with it, written once by the caller.
    """
    granted = stored(granted_awards(tables, promo))
    new_rows = ledger_rows(granted, tables.ledger, promo, as_of)
    if granted.isEmpty():
        # Nothing to grant (for example, every new award is blocked): the tables stay as they are.
        return tables.tracker, tables.ledger, tables.profile, new_rows
    return *tables_after_grant(tables, granted, promo, as_of), new_rows


# Folder-level entry points.

def new_award_worklist_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = PromotionTables.load(spark, folder)
    return new_award_worklist(t.tracker, t.ledger).select("tracker_id", "customer_number", "position")


def grant_pending_points_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Grant, write the three tables as a new version, and give the ledger rows that it gained."""
    tables = PromotionTables.load(spark, folder)
    tracker, ledger, profile, _ = grant_pending(tables)
    out = work_folder(spark, "granted")
    for frame, name in ((ledger, "point_ledger"), (profile, "customer_profile"), (tracker, "award_tracker")):
        write_table(frame, out, name)
    first = next_id(tables.ledger, "transaction_number")
    return scan_table(spark, out, "point_ledger").where(F.col("transaction_number") >= first)


def grant_profile_choice_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    profiles = scan_table(spark, folder, "customer_profile").unionByName(
        scan_table(spark, folder, "customer_profile_import"))
    return profile_choice(scan_table(spark, folder, "award_tracker"), scan_table(spark, folder, "point_ledger"), profiles)


def grant_tracker_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return grant_pending(PromotionTables.load(spark, folder))[0]


def grant_profile_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return grant_pending(PromotionTables.load(spark, folder))[2]


def blocked_customers_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = PromotionTables.load(spark, folder)
    return blocked_customers(t.tracker, t.ledger)


def latest_courtesy_transaction_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return latest_courtesy_transaction(PromotionTables.load(spark, folder).ledger)
