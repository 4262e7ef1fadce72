"""Settling: activate or revoke pending awards on their due day.

Awards due on the run's day are re-checked: the customer must still hold a
valid membership and an invoice that was not returned. A qualified award's
ledger row becomes active with the customer's available balance, and its
points move from pending to active on one profile; an unqualified award's
ledger row is zeroed and its pending points are taken back. Each step can miss
(no matching ledger row, or no profile with enough points); the tracker row
records the outcome and a message.

The rules settle awards one at a time by due day and number, so a customer's
second award sees the first one's effects. Customers are independent of each
other, and within a customer the effects add up: running sums over the
ordered awards give the balance that each award finds, and running sums over
the ordered profiles say how many awards each profile can cover. So one pass
settles all awards, however many a customer has. It computes small sets of
changes, which the full tables are then joined with.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import adjust_or_zero, append_memo, flag_text
from ..functions.dates import date_lit, ts_lit
from ..operators.filters import due_condition, valid_at_condition
from ..operators.joins import flag_existing
from ..operators.mutations import new_value, replace_key_groups, update_by_key
from ..sources.tables import at_once, stored, work_folder, write_table
from .grant import PROFILE_ORDER
from .params import DEFAULT_PROMOTION, SETTLE_AS_OF, Promotion, PromotionTables

OUTCOME_COLUMNS = ["tracker_id", "customer_number", "qualified", "ledger_applied",
                   "profile_applied", "point_status"]
SETTLE_ORDER = ["active_date", "tracker_id"]  # in which a customer's awards are settled


def due_awards(tracker: DataFrame, as_of=SETTLE_AS_OF, catch_up: bool = False) -> DataFrame:
    """Pending awards due on the run's day (or on/before it with ``catch_up``)."""
    return tracker.where((F.col("point_status") == "P") & due_condition("active_date", as_of, catch_up))


def days_overdue(as_of) -> Column:
    return F.datediff(date_lit(as_of), F.col("active_date"))


def stranded_awards(tracker: DataFrame, as_of=SETTLE_AS_OF) -> DataFrame:
    """Pending awards whose due day has passed without a settling run."""
    return (tracker.where((F.col("point_status") == "P") & (F.col("active_date") < date_lit(as_of)))
            .select("tracker_id", "customer_number", "active_date", days_overdue(as_of).alias("days_overdue")))


def still_qualified(due: DataFrame, accounts: DataFrame, invoices: DataFrame, as_of=SETTLE_AS_OF,
                    promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Add ``qualified``: a valid membership and an invoice with no return number (null or 0).

    Both sources are reduced to the distinct due customers they contain before
    the flags are joined back, so the large invoice table is only probed.
    """
    customers = due.select("customer_number").distinct()
    members = accounts.where(promo.membership() & valid_at_condition("start_date", "expiration_date", as_of))
    members = members.select("customer_number").join(customers, "customer_number", "left_semi")
    buyers = (invoices.where(F.coalesce(F.col("rma_number"), F.lit(0)) == 0).select("customer_number")
              .distinct().join(customers, "customer_number", "left_semi"))
    flagged = flag_existing(flag_existing(due, members, "customer_number", "_member"),
                            buyers, "customer_number", "_buyer")
    return flagged.withColumn("qualified", F.col("_member") & F.col("_buyer")).drop("_member", "_buyer")


def active_balance(ledger: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """Per customer of the ledger: positive remaining points on active in-country rows (0 if none)."""
    positive = (F.col("status") == "A") & (F.col("country_code") == promo.country) & (F.col("left_points") > 0)
    return ledger.groupBy("customer_number").agg(
        F.coalesce(F.sum(F.when(positive, F.col("left_points").cast("bigint"))), F.lit(0)).alias("balance"))


@dataclass(frozen=True)
class Settlement:
    """What settling changes, each a small stored table."""

    outcomes: DataFrame        # one row per settled award, see OUTCOME_COLUMNS
    ledger_updates: DataFrame  # transaction_number, n_awards, qualified, balance
    profiles: DataFrame        # the in-country profiles of the awards' customers, as they stand afterwards


def settlement(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION, as_of=SETTLE_AS_OF,
               catch_up: bool = False, stranded: bool = False) -> Settlement:
    """Settle the due awards, or with ``stranded`` only those whose due day has passed."""
    due = due_awards(tables.tracker, as_of, catch_up or stranded) \
        .where((F.col("active_date") < date_lit(as_of)) if stranded else F.lit(True)) \
        .select("tracker_id", "customer_number", "point_trans_no", "active_date")
    due = stored(still_qualified(due, tables.accounts, tables.invoices, as_of, promo))
    hits = ledger_hits(due, tables.ledger, promo)
    profiles = covered_profiles(due, tables.profile, promo)
    room = profiles.groupBy("customer_number").agg(F.sum("_room").alias("_room"))
    turn = F.row_number().over(Window.partitionBy("customer_number").orderBy(*SETTLE_ORDER))
    applied = F.col("ledger_applied") & F.col("profile_applied")
    outcomes = (flag_existing(due.withColumn("_turn", turn), hits, "tracker_id", "ledger_applied")
                .join(room, "customer_number", "left")
                .withColumn("profile_applied", F.col("_turn") <= F.coalesce("_room", F.lit(0)))
                .withColumn("point_status", F.when(F.col("qualified") & applied, F.lit("A")).otherwise(F.lit("E"))))
    updates = hits.groupBy(F.col("point_trans_no").alias("transaction_number")).agg(
        F.count(F.lit(1)).cast("int").alias("n_awards"), F.max("qualified").alias("qualified"), F.max("balance").alias("balance"))
    following = profile_after_settling(profiles, promo, as_of).select(*tables.profile.columns)
    return Settlement(*at_once(lambda: stored(outcomes.select(*OUTCOME_COLUMNS)), lambda: stored(updates),
                               lambda: stored(following)))


def ledger_hits(due: DataFrame, ledger: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """The awards whose linked ledger row exists, with the ``balance`` that an activated one leaves.

    The row must be the customer's own, in the country, and to be activated also pending; so of
    several awards that link to one row, only the first can activate it. The balance is the award plus
    the positive points of the customer's active rows, those that earlier awards activated included.
    """
    qualified = F.col("qualified")
    domestic = ledger.where(F.col("country_code") == promo.country)
    rows = domestic.select(F.col("transaction_number").alias("point_trans_no"), "customer_number", "status", "left_points")
    first = F.row_number().over(Window.partitionBy("point_trans_no").orderBy(*SETTLE_ORDER)) == 1
    hits = (due.join(rows, ["point_trans_no", "customer_number"]).where(~qualified | (F.col("status") == "P"))
            .withColumn("_first", first).where(~qualified | F.col("_first")))
    active = (domestic.where((F.col("status") == "A") & (F.col("left_points") > 0))
              .join(due.where(qualified).select("customer_number").distinct(), "customer_number", "left_semi")
              .groupBy("customer_number").agg(F.sum(F.col("left_points").cast("bigint")).alias("_active")))
    earlier = Window.partitionBy("customer_number").orderBy(*SETTLE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    activated = F.sum(F.greatest("left_points", F.lit(0)).cast("bigint")).over(earlier)
    return hits.withColumn("_activated", activated).join(active, "customer_number", "left").select(
        "tracker_id", "point_trans_no", "qualified",
        (F.lit(promo.points) + F.coalesce("_active", F.lit(0)) + F.coalesce("_activated", F.lit(0))).alias("balance"))


def covered_profiles(due: DataFrame, profile: DataFrame, promo: Promotion = DEFAULT_PROMOTION) -> DataFrame:
    """In-country profiles of the awards' customers, with ``_room`` and ``_used``.

    ``_room`` is how many awards a profile can cover, and ``_used`` how many it covers: each award goes
    to the customer's first profile that has enough pending points left, and to activate one, active
    points that aren't negative. Equal profiles may change places without a difference.
    """
    awards = due.groupBy("customer_number").agg(F.count(F.lit(1)).alias("_awards"), F.max("qualified").alias("_qualified"))
    own = profile.where(F.col("country_code") == promo.country).join(awards, "customer_number")
    able = (adjust_or_zero("pending_points", 0) >= promo.points) & (~F.col("_qualified") | (adjust_or_zero("active_points", 0) >= 0))
    room = F.when(able, F.floor(F.col("pending_points") / promo.points)).otherwise(F.lit(0))
    earlier = Window.partitionBy("customer_number").orderBy(*PROFILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("_awards") - F.coalesce(F.sum("_room").over(earlier), F.lit(0))
    return own.withColumn("_room", room).withColumn("_used", F.greatest(F.least("_room", left), F.lit(0)).cast("int"))


def profile_after_settling(profiles: DataFrame, promo: Promotion = DEFAULT_PROMOTION, as_of=SETTLE_AS_OF) -> DataFrame:
    """The profiles with the points of the awards that they cover taken from pending, or made active."""
    now, moved, used = ts_lit(as_of), F.col("_used") * promo.points, F.col("_used") > 0
    gains = used & F.col("_qualified")
    new = {"pending_points": F.when(used, adjust_or_zero("pending_points", -moved)),
           "active_points": F.when(gains, adjust_or_zero("active_points", moved)),
           "points_last_expire_date": F.when(gains, F.timestamp_add("DAY", F.lit(promo.profile_expire_days), now)),
           "last_edit_date": F.when(used, now), "last_edit_user": F.when(used, F.lit(promo.edit_user))}
    return profiles.withColumns({name: F.coalesce(value, F.col(name)) for name, value in new.items()})


def tables_after_settling(tables: PromotionTables, change: Settlement, promo: Promotion = DEFAULT_PROMOTION,
                          as_of=SETTLE_AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(tracker, ledger, profile)`` with a settlement applied."""
    now, qualified = ts_lit(as_of), new_value("qualified")
    tracker = update_by_key(tables.tracker, change.outcomes, "tracker_id", {
        "point_status": new_value("point_status"),
        "memo": append_memo("memo", tracker_message(promo), promo.memo_len),
        "last_edit_date": now,
        "last_edit_user": F.lit(promo.edit_user),
    })
    # A row that several revoked awards link to gets the message from each of them.
    message = F.when(qualified, F.lit(promo.activate_ledger_msg)).otherwise(F.lit(promo.not_qualified_msg))
    ledger = update_by_key(tables.ledger, change.ledger_updates, "transaction_number", {
        "status": F.when(qualified, F.lit("A")).otherwise(F.col("status")),
        "left_points": F.when(qualified, F.col("left_points")).otherwise(F.lit(0)),
        "available_balance": F.when(qualified, new_value("balance")).otherwise(F.col("available_balance")),
        "memo": append_memo("memo", F.repeat(message, new_value("n_awards"))),
        "last_edit_date": now,
        "last_edit_user": F.lit(promo.ledger_edit_user),
    })
    return tracker, ledger, replace_key_groups(tables.profile, change.profiles, ["customer_number", "country_code"])


def settle(tables: PromotionTables, promo: Promotion = DEFAULT_PROMOTION, as_of=SETTLE_AS_OF,
           catch_up: bool = False, stranded: bool = False):
    """``(tracker, ledger, profile, outcomes)`` after settling the due awards."""
    change = settlement(tables, promo, as_of, catch_up, stranded)
    return *tables_after_settling(tables, change, promo, as_of), change.outcomes


def tracker_message(promo: Promotion = DEFAULT_PROMOTION) -> Column:
    """The text a settled tracker row's memo gains, from the outcome columns of the request."""
    q, led, prof = new_value("qualified"), new_value("ledger_applied"), new_value("profile_applied")
    revoked = F.concat(F.lit(promo.not_qualified_msg), flag_text(~led, promo.revoke_ledger_missed_msg),
                       flag_text(~prof, promo.revoke_profile_missed_msg))
    activated = F.when(led & prof, F.lit(promo.activated_msg)).otherwise(
        F.concat(flag_text(~led, promo.activate_ledger_missed_msg),
                 flag_text(~prof, promo.activate_profile_missed_msg)))
    return F.when(q, activated).otherwise(revoked)


def outcome_counts(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("qualified", "ledger_applied", "profile_applied").agg(F.count(F.lit(1)).alias("n"))


# Folder-level entry points.

def _tables(spark: SparkSession, folder: str) -> PromotionTables:
    return PromotionTables.load(spark, folder)


def due_awards_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return due_awards(_tables(spark, folder).tracker)


def due_awards_catch_up_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    due = due_awards(_tables(spark, folder).tracker, catch_up=True)
    return due.withColumn("days_overdue", days_overdue(SETTLE_AS_OF))


def stranded_awards_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return stranded_awards(_tables(spark, folder).tracker)


def still_qualified_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    due = due_awards(t.tracker).select("tracker_id", "customer_number")
    return still_qualified(due, t.accounts, t.invoices, SETTLE_AS_OF)


def active_balance_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return active_balance(_tables(spark, folder).ledger)


def settle_outcomes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return settle(_tables(spark, folder))[3]


def settle_catch_up_outcomes_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Settle the stranded awards, write the three tables as a new version, and give the outcomes."""
    tables = _tables(spark, folder)
    tracker, ledger, profile, outcomes = settle(tables, stranded=True)
    out = work_folder(spark, "settled")
    for frame, name in ((ledger, "point_ledger"), (profile, "customer_profile"), (tracker, "award_tracker")):
        write_table(frame, out, name)
    days = tables.tracker.select("tracker_id", "active_date")
    return outcomes.join(days, "tracker_id").select(
        "tracker_id", "customer_number", "active_date", "qualified", "ledger_applied", "profile_applied", "point_status")


def settle_outcome_counts_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return outcome_counts(settle(_tables(spark, folder))[3])


def settle_tracker_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return settle(_tables(spark, folder))[0]


def settle_ledger_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return settle(_tables(spark, folder))[1]


def settle_profile_state_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    return settle(_tables(spark, folder))[2]


